"""What promotions sold, and how their products sold just before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import CLEAN_SALES_CTE


def promotion_lift(clean: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion: its own sales in its window, and all sales of its products then and in as many days before.

    Both ends of the window belong to it. ``lift`` is the units in the window
    over those before, less one; NULL when nothing was sold before. Lines of the
    promotion dated outside its window only count as ``outside_lines``. Copies of
    a promotion count once; keys are compared as stored.

    Sales shrink to totals per product and day first, so neither a very frequent
    product nor a long promotion makes a large group; the days of each window
    then join them by product and day.
    """
    windows = promotions.dropDuplicates(["promo_id"]).select("promo_id", "start_date", "end_date")
    day = F.col("date").cast("date")
    per_day = clean.groupBy("promo_id", "sku_id", day.alias("day")).agg(
        F.sum("quantity").alias("units"), F.sum("total_value").alias("revenue"), F.count("*").alias("lines"))
    own = per_day.join(windows, "promo_id").withColumn("inside", F.col("day").between(F.col("start_date"), F.col("end_date")))
    inside = lambda c: F.coalesce(F.sum(F.when(F.col("inside"), F.col(c))), F.lit(0.0))
    per_sku = own.groupBy("promo_id", "sku_id").agg(inside("units").alias("units"), inside("revenue").alias("revenue"),
                                                    F.sum(F.when(F.col("inside"), 0).otherwise(F.col("lines"))).alias("outside"), F.max("inside").alias("promoted"))
    sold = per_sku.groupBy("promo_id").agg(F.count_if("promoted").alias("promoted_skus"), F.sum("units").alias("promo_units"),
                                           F.sum("revenue").alias("promo_revenue"), F.sum("outside").alias("outside_lines"))
    length = F.datediff("end_date", "start_date") + 1
    days = per_sku.where("promoted").join(windows, "promo_id").select("promo_id", "sku_id", "start_date", F.explode(
        F.sequence(F.date_sub("start_date", length), F.col("end_date"))).alias("day"))
    totals = per_day.groupBy("sku_id", "day").agg(F.sum("units").alias("units"))
    part = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("units"))), F.lit(0.0))
    around = days.join(totals, ["sku_id", "day"]).groupBy("promo_id").agg(
        part(F.col("day") >= F.col("start_date")).alias("window_units"), part(F.col("day") < F.col("start_date")).alias("before_units"))
    return (windows.select("promo_id").join(sold, "promo_id", "left").join(around, "promo_id", "left")
            .na.fill(0, ["promoted_skus", "promo_units", "promo_revenue", "outside_lines", "window_units", "before_units"])
            .withColumn("lift", F.try_divide("window_units", "before_units") - 1))


# Reference SQL (DuckDB), used by the tests.
PROMOTION_LIFT_SQL = f"""
WITH {CLEAN_SALES_CTE},
promos AS (SELECT DISTINCT promo_id, start_date, end_date, end_date - start_date + 1 AS days FROM promotions),
own AS (
  SELECT p.promo_id, c.sku_id, quantity, total_value, CAST(date AS DATE) BETWEEN start_date AND end_date AS inside
  FROM promos p JOIN clean c ON c.promo_id = p.promo_id),
sold AS (
  SELECT promo_id, count(DISTINCT sku_id) FILTER (WHERE inside) AS promoted_skus,
         COALESCE(sum(quantity) FILTER (WHERE inside), 0) AS promo_units,
         COALESCE(sum(total_value) FILTER (WHERE inside), 0) AS promo_revenue, count(*) FILTER (WHERE NOT inside) AS outside_lines
  FROM own GROUP BY promo_id),
around AS (
  SELECT p.promo_id, COALESCE(sum(quantity) FILTER (WHERE CAST(date AS DATE) >= start_date), 0) AS window_units,
         COALESCE(sum(quantity) FILTER (WHERE CAST(date AS DATE) < start_date), 0) AS before_units
  FROM promos p JOIN (SELECT DISTINCT promo_id, sku_id FROM own WHERE inside) s ON s.promo_id = p.promo_id
  JOIN clean c ON c.sku_id = s.sku_id AND CAST(date AS DATE) BETWEEN start_date - CAST(days AS INTEGER) AND end_date
  GROUP BY p.promo_id)
SELECT promo_id, COALESCE(promoted_skus, 0) AS promoted_skus, COALESCE(promo_units, 0) AS promo_units,
       COALESCE(promo_revenue, 0) AS promo_revenue, COALESCE(outside_lines, 0) AS outside_lines,
       COALESCE(window_units, 0) AS window_units, COALESCE(before_units, 0) AS before_units,
       window_units / NULLIF(before_units, 0) - 1 AS lift
FROM promos LEFT JOIN sold USING (promo_id) LEFT JOIN around USING (promo_id)
"""
