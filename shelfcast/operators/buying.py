"""What to order, and how closely to manage each SKU."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.operators.risk import RISK_CTE
from shelfcast.session import shared_dir


def with_running_total(rows: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``position`` (from 1) in the given order, and ``before``, the sum of ``value`` over all earlier rows.

    ``order`` must leave no ties. Rows are dealt to tasks by ranges of the
    order, so each task counts its own range and only one row per range is
    summed over all of them.
    """
    shared_dir(rows.sparkSession)
    # Written once, since the ranges are drawn from a sample and may differ when computed again.
    dealt = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("_range").agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
               .select("_range", *(F.coalesce(F.sum(c).over(earlier_ranges), F.lit(0)).alias(c) for c in ("_n", "_sum"))))
    inside = Window.partitionBy("_range").orderBy(*order)
    earlier = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (dealt.withColumns({"position": F.row_number().over(inside).cast("long"), "before": earlier}).join(offsets, "_range")
            .withColumns({"position": F.col("position") + F.col("_n"), "before": F.col("before") + F.col("_sum")})
            .drop("_range", "_n", "_sum"))


def order_plan(risk: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Orders in whole packs for every SKU to reorder now, most sales at risk first, with the running cost.

    ``risk`` is the SKU risk table. An order lifts the stock to the forecast
    plus the safety stock, and to the reorder point at least. A missing pack
    size, or one below 1, is 1; of differing copies of a SKU the largest counts.
    """
    packs = sku_master.groupBy("sku_id").agg(F.max("pack_size").alias("pack_size"))
    target = F.greatest(F.col("forecast_8w_units") + F.col("safety_stock"), F.col("reorder_point"))
    size = F.when(F.col("pack_size") >= 1, F.col("pack_size")).otherwise(1)
    needed = (risk.where(F.col("action") == S.ACTION_REORDER).join(packs, "sku_id", "left")
              .withColumn("packs", F.greatest(F.ceil((target - F.col("stock_on_hand")) / size), F.lit(0)).cast("long"))
              .withColumn("order_units", F.col("packs") * size)
              .select("sku_id", "packs", "order_units", (F.col("order_units") * F.col("cost_price")).alias("order_cost"), "sales_at_risk"))
    ranked = with_running_total(needed, [F.desc("sales_at_risk"), F.asc("sku_id")], "order_cost")
    return ranked.select("sku_id", F.col("position").alias("order_rank"), "packs", "order_units", "order_cost", "sales_at_risk",
                         (F.col("before") + F.col("order_cost")).alias("cumulative_cost"))


def stock_classes(panel: DataFrame, inputs: DataFrame, latest_week, weeks: int = 52) -> DataFrame:
    """Per master SKU: its class by share of revenue and by steadiness of demand, and the money its stock ties up.

    ``panel`` is the dense panel, ``inputs`` the risk inputs. Over the latest
    ``weeks``, the SKUs that bring the first 80% of revenue are A, those up to
    95% B, the others C. Demand that varies by half its mean at most is X, by
    its mean Y, more or without sales Z.
    """
    recent = panel.where(F.col("week_start") > F.date_sub(F.lit(latest_week).cast("date"), 7 * weeks))
    sold = recent.groupBy("sku_id").agg(F.sum("revenue").alias("revenue"), F.try_divide(F.stddev_pop("units_sold"), F.avg("units_sold")).alias("demand_cv"))
    ranked = with_running_total(sold, [F.desc("revenue"), F.asc("sku_id")], "revenue")
    total = ranked.agg(F.sum("revenue").alias("_total"))
    share, cv = F.col("share_before"), F.col("demand_cv")
    held = inputs.select("sku_id", (F.col("stock_on_hand") * F.col("cost_price")).alias("stock_value"))
    return (ranked.withColumn("share_before", F.try_divide("before", total.scalar())).join(held, "sku_id", "left")
            .select("sku_id", "revenue", "share_before", F.when(share < 0.80, "A").when(share < 0.95, "B").otherwise("C").alias("abc_class"),
                    "demand_cv", F.when(cv <= 0.5, "X").when(cv <= 1.0, "Y").otherwise("Z").alias("xyz_class"), "stock_value"))


# Reference SQL (DuckDB), used by the tests.
ORDER_PLAN_SQL = f"""
WITH {RISK_CTE},
packs AS (SELECT sku_id, greatest(COALESCE(max(pack_size), 1), 1) AS size FROM sku_master GROUP BY sku_id),
needed AS (
  SELECT sku_id, size, cost_price, sales_at_risk,
         CAST(greatest(ceil((greatest(forecast_8w_units + safety_stock, reorder_point) - stock_on_hand) / size), 0) AS BIGINT) AS packs
  FROM risk JOIN packs USING (sku_id) WHERE action = 'Reorder now')
SELECT sku_id, row_number() OVER urgent AS order_rank, packs, packs * size AS order_units, packs * size * cost_price AS order_cost,
       sales_at_risk, sum(packs * size * cost_price) OVER urgent AS cumulative_cost
FROM needed WINDOW urgent AS (ORDER BY sales_at_risk DESC, sku_id ROWS UNBOUNDED PRECEDING)
"""

STOCK_CLASSES_SQL = f"""
WITH {RISK_CTE},
sold AS (
  SELECT sku_id, sum(revenue) AS revenue, CASE WHEN avg(units_sold) <> 0 THEN stddev_pop(units_sold) / avg(units_sold) END AS demand_cv
  FROM panel WHERE week_start > (SELECT max(week_start) FROM calendar) - 364 GROUP BY sku_id),
shares AS (
  SELECT *, COALESCE(sum(revenue) OVER (ORDER BY revenue DESC, sku_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            / nullif(sum(revenue) OVER (), 0) AS share_before
  FROM sold)
SELECT sku_id, revenue, share_before,
       CASE WHEN share_before < 0.80 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class, demand_cv,
       CASE WHEN demand_cv <= 0.5 THEN 'X' WHEN demand_cv <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz_class,
       stock_on_hand * cost_price AS stock_value
FROM shares JOIN inputs USING (sku_id)
"""
