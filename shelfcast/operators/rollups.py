"""Rollups of clean sales and stock.

Sums are hash aggregates: Spark computes them partly on the map side, so a
product selling a third of all lines still sends one partial row per task
through the shuffle. The weekly table also needs three exact distinct counts.
For these, each line is shuffled once to its week and SKU, and sorted there
to mark the first line of every value: far less than Spark's own rewrite,
which shuffles several wide rows per line. The largest group is one product's
lines of one week, and sorting spills to disk where it must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.functions import steady_mean, steady_sum
from shelfcast.operators.cleaning import CLEAN_SALES_CTE, dedupe_table

# Sketches for approximate distinct counts have up to 2**13 registers: the
# standard error is near 1.2%, well inside 5% for practically every group.
SKETCH_LOG_SIZE = 13


def _weekly_measures() -> list:
    return [
        steady_sum(F.col("quantity")).alias("units_sold"),
        steady_sum(F.col("total_value")).alias("revenue"),
        steady_mean(F.col("unit_price")).alias("avg_unit_price"),
        steady_mean(F.col("discount_pct")).alias("avg_discount_pct"),
        F.avg("promo_flag").cast("double").alias("promo_txn_share"),
    ]


def weekly_sku_demand(clean: DataFrame) -> DataFrame:
    """Weekly demand per (week_start, sku_id) of clean sales.

    Sums units and revenue; plain row means of unit price, discount and
    promotion flag; exact distinct non-NULL receipts, customers and stores.
    Equal bit for bit however the lines are ordered and partitioned.
    """
    counted = {"transactions": "receipt_id", "customers": "customer_id", "stores": "store_id"}
    lines = clean.select("week_start", "sku_id", "quantity", "total_value", "unit_price", "discount_pct", "promo_flag", *counted.values())
    return (lines.withColumns({name: _first_of_its_value(column) for name, column in counted.items()})
            .groupBy("week_start", "sku_id")
            .agg(*_weekly_measures(), *[F.count_if(F.col(name)).alias(name) for name in counted])
            .select(*S.WEEKLY_COLUMNS))


def _first_of_its_value(column: str) -> Column:
    """True for one line of each non-NULL value that the column has in a week's lines of a SKU."""
    before = F.lag(column).over(Window.partitionBy("week_start", "sku_id").orderBy(column))
    return F.col(column).isNotNull() & ~F.col(column).eqNullSafe(before)


def weekly_totals(clean: DataFrame) -> DataFrame:
    """Units and revenue per (week_start, sku_id): one small partial row per task and group."""
    return clean.groupBy("week_start", "sku_id").agg(
        steady_sum(F.col("quantity")).alias("units_sold"), steady_sum(F.col("total_value")).alias("revenue"))


def _approx_distinct(column: str, log_size: int) -> Column:
    """Distinct non-NULL values by a sketch. Hashed first, as sketches skip empty text."""
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, log_size))


def approx_weekly_sku_demand(clean: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """``weekly_sku_demand`` with HyperLogLog distinct counts.

    Sums and means stay exact; the three distinct counts become mergeable
    sketches, which need no shuffle on the distinct values. A sketch starts
    as a short list and only grows with its group, up to a fixed size, so
    the many small groups of a large table need little memory.
    """
    return (clean.groupBy("week_start", "sku_id")
            .agg(*_weekly_measures(),
                 _approx_distinct("receipt_id", log_size).alias("transactions"),
                 _approx_distinct("customer_id", log_size).alias("customers"),
                 _approx_distinct("store_id", log_size).alias("stores"))
            .select(*S.WEEKLY_COLUMNS))


def store_weekly_demand(clean: DataFrame) -> DataFrame:
    """Weekly demand per (week_start, store_id, sku_id) of clean sales.

    The store-level view behind replenishment: stock is held per store, so
    this is the demand each store's shelf saw. Lines without a store form
    their own NULL-store group. Sums units and revenue; exact distinct
    receipts.
    """
    return (clean.groupBy("week_start", "store_id", "sku_id")
            .agg(steady_sum(F.col("quantity")).alias("units_sold"),
                 steady_sum(F.col("total_value")).alias("revenue"),
                 F.countDistinct("receipt_id").alias("transactions")))


def inventory_by_sku(inventory: DataFrame) -> DataFrame:
    """Stock per SKU over stores, from the snapshot without exact duplicate rows.

    One row per non-NULL sku_id as stored. Sums skip NULLs and are 0 when
    every value is NULL; negative stock is summed as given.
    """
    inv = dedupe_table(inventory).filter(F.col("sku_id").isNotNull())
    return (inv.groupBy("sku_id")
            .agg(F.countDistinct("store_id").alias("stores_with_inventory"),
                 F.coalesce(F.sum("stock_on_hand"), F.lit(0)).cast("bigint").alias("stock_on_hand"),
                 F.coalesce(F.sum("reorder_point"), F.lit(0)).cast("bigint").alias("reorder_point"),
                 F.coalesce(F.sum("safety_stock"), F.lit(0)).cast("bigint").alias("safety_stock")))


def anomaly_flags(flags: DataFrame) -> DataFrame:
    """Supplied SKU flags without exact duplicate rows, values unchanged."""
    return dedupe_table(flags)


# Reference SQL (DuckDB) for the rollups, used by the tests.
WEEKLY_CTE = f"""
{CLEAN_SALES_CTE},
weekly AS (
  SELECT week_start, sku_id, sum(quantity) AS units_sold, sum(total_value) AS revenue,
         avg(unit_price) AS avg_unit_price, avg(discount_pct) AS avg_discount_pct,
         CAST(avg(promo_flag) AS DOUBLE) AS promo_txn_share,
         count(DISTINCT receipt_id) AS transactions, count(DISTINCT customer_id) AS customers,
         count(DISTINCT store_id) AS stores
  FROM clean GROUP BY week_start, sku_id)
"""

WEEKLY_SKU_DEMAND_SQL = f"WITH {WEEKLY_CTE} SELECT * FROM weekly"

STORE_WEEKLY_DEMAND_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT week_start, store_id, sku_id, sum(quantity) AS units_sold, sum(total_value) AS revenue,
       count(DISTINCT receipt_id) AS transactions
FROM clean GROUP BY week_start, store_id, sku_id
"""

STOCK_CTE = """
stock AS (
  SELECT sku_id, count(DISTINCT store_id) AS stores_with_inventory,
         CAST(COALESCE(sum(stock_on_hand), 0) AS BIGINT) AS stock_on_hand,
         CAST(COALESCE(sum(reorder_point), 0) AS BIGINT) AS reorder_point,
         CAST(COALESCE(sum(safety_stock), 0) AS BIGINT) AS safety_stock
  FROM (SELECT DISTINCT * FROM inventory_snapshot) WHERE sku_id IS NOT NULL GROUP BY sku_id)
"""

INVENTORY_BY_SKU_SQL = f"WITH {STOCK_CTE} SELECT * FROM stock"

ANOMALY_FLAGS_SQL = "SELECT DISTINCT sku_id, flag, flagged_on FROM sku_inventory_flags"
