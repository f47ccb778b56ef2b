"""Exploratory rollups of the sparse weekly demand table (weeks with sales only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.functions import iso_week
from shelfcast.operators.rollups import WEEKLY_CTE


def weekly_trend(weekly: DataFrame) -> DataFrame:
    """Per week: total units, revenue and distinct selling SKUs (ids as stored)."""
    return (weekly.groupBy("week_start")
            .agg(F.sum("units_sold").alias("units_sold"),
                 F.sum("revenue").alias("revenue"),
                 F.countDistinct("sku_id").alias("active_skus")))


def approx_weekly_trend(weekly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``weekly_trend`` with a HyperLogLog++ count of selling SKUs."""
    return (weekly.groupBy("week_start")
            .agg(F.sum("units_sold").alias("units_sold"),
                 F.sum("revenue").alias("revenue"),
                 F.approx_count_distinct("sku_id", rsd).alias("active_skus")))


def sku_totals(weekly: DataFrame) -> DataFrame:
    """All-time units and revenue per SKU."""
    return (weekly.groupBy("sku_id")
            .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue")))


def top_skus(weekly: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` SKUs with the highest all-time revenue, ties by sku_id, ranked 1..n.

    The limit plans as a per-task top-n followed by a merge of ``n`` rows
    per task, so no task ever sorts all SKUs.
    """
    top = sku_totals(weekly).orderBy(F.col("revenue").desc(), F.col("sku_id").asc()).limit(n)
    rank = Window.orderBy(F.col("revenue").desc(), F.col("sku_id").asc())
    return top.withColumn("revenue_rank", F.row_number().over(rank).cast("int"))


def latest_week(weekly: DataFrame) -> "F.Column":
    """The latest week_start of the table, as a scalar subquery."""
    return weekly.select(F.max("week_start")).scalar()


def recent_weeks(weekly: DataFrame, weeks: int = 13) -> DataFrame:
    """Rows of the latest ``weeks`` weeks: week_start after (latest - 7 x weeks days)."""
    cutoff = F.date_sub(latest_week(weekly), 7 * weeks)
    return weekly.filter(F.col("week_start") > cutoff)


def recent_sku_demand(weekly: DataFrame, weeks: int = 13) -> DataFrame:
    """Units and revenue per SKU over the latest ``weeks`` weeks."""
    return (recent_weeks(weekly, weeks).groupBy("sku_id")
            .agg(F.sum("units_sold").alias("recent_units"),
                 F.sum("revenue").alias("recent_revenue")))


def slow_movers(flags: DataFrame, weekly: DataFrame, weeks: int = 13) -> DataFrame:
    """Each supplied 'SLOW_MOVER' flag row with its SKU's recent units and revenue (0 if none).

    The flag must match exactly; the flags are supplied, not detected.
    """
    slow = flags.filter(F.col("flag") == F.lit(S.FLAG_SLOW_MOVER))
    recent = recent_sku_demand(weekly, weeks)
    out = slow.join(recent, on="sku_id", how="left")
    return out.select(*flags.columns,
                      F.coalesce(F.col("recent_units"), F.lit(0.0)).alias("recent_units"),
                      F.coalesce(F.col("recent_revenue"), F.lit(0.0)).alias("recent_revenue"))


def seasonality(weekly: DataFrame) -> DataFrame:
    """Per ISO week of year: total units and mean units per selling SKU-week."""
    return (weekly.withColumn("week_of_year", iso_week(F.col("week_start")))
            .groupBy("week_of_year")
            .agg(F.sum("units_sold").alias("total_units"),
                 F.avg("units_sold").alias("avg_sku_week_units")))


# Reference SQL (DuckDB) for the exploration queries, used by the tests.
WEEKLY_TREND_SQL = f"""
WITH {WEEKLY_CTE}
SELECT week_start, sum(units_sold) AS units_sold, sum(revenue) AS revenue,
       count(DISTINCT sku_id) AS active_skus
FROM weekly GROUP BY week_start
"""

TOP_SKUS_SQL = f"""
WITH {WEEKLY_CTE}
SELECT sku_id, units_sold, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, sku_id) AS INTEGER) AS revenue_rank
FROM (SELECT sku_id, sum(units_sold) AS units_sold, sum(revenue) AS revenue
      FROM weekly GROUP BY sku_id)
QUALIFY revenue_rank <= 20
"""

RECENT_CTE = f"""
{WEEKLY_CTE},
recent AS (
  SELECT * FROM weekly
  WHERE week_start > CAST((SELECT max(week_start) FROM weekly) - INTERVAL 91 DAY AS DATE)),
recent_demand AS (
  SELECT sku_id, sum(units_sold) AS recent_units, sum(revenue) AS recent_revenue
  FROM recent GROUP BY sku_id)
"""

RECENT_WEEKS_SQL = f"WITH {RECENT_CTE} SELECT * FROM recent"

RECENT_SKU_DEMAND_SQL = f"WITH {RECENT_CTE} SELECT * FROM recent_demand"

SLOW_MOVERS_SQL = f"""
WITH {RECENT_CTE}
SELECT f.sku_id, f.flag, f.flagged_on, COALESCE(r.recent_units, 0.0) AS recent_units,
       COALESCE(r.recent_revenue, 0.0) AS recent_revenue
FROM (SELECT DISTINCT sku_id, flag, flagged_on FROM sku_inventory_flags) f
LEFT JOIN recent_demand r USING (sku_id)
WHERE f.flag = 'SLOW_MOVER'
"""

SEASONALITY_SQL = f"""
WITH {WEEKLY_CTE}
SELECT CAST(week(week_start) AS INTEGER) AS week_of_year, sum(units_sold) AS total_units,
       avg(units_sold) AS avg_sku_week_units
FROM weekly GROUP BY 1
"""
