"""Moving stock between stores before buying, and safety stock by past forecast misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import dedupe_table
from shelfcast.operators.forecast import as_date
from shelfcast.operators.panel import PANEL_CTE
from shelfcast.operators.rollups import STOCK_CTE

SEASON_DAYS = 364
#: Units as fixed-point numbers, so that running totals meet exactly.
UNITS = "decimal(28,6)"


def store_balance(clean: DataFrame, inventory: DataFrame, sku_master: DataFrame, store_master: DataFrame,
                  latest_week, horizon: int = 8) -> DataFrame:
    """Per store and SKU: ``gap``, the units it lacks for its expected need, and ``spare``, those it can give.

    The need is what the store sold a year before the coming ``horizon`` weeks;
    the safety stock stays where it is. Only stores and SKUs of the masters
    count, keys compared exactly. Rows with neither gap nor spare are left out.
    """
    first, last = 7 - SEASON_DAYS, 7 * horizon - SEASON_DAYS
    week = F.lit(as_date(latest_week))
    sold = clean.where(F.col("week_start").between(F.date_add(week, first), F.date_add(week, last)))
    need = sold.groupBy("store_id", "sku_id").agg(F.sum("quantity").cast(UNITS).alias("need"))
    held = dedupe_table(inventory).groupBy("store_id", "sku_id").agg(
        F.sum("stock_on_hand").cast(UNITS).alias("stock"), F.sum("safety_stock").cast(UNITS).alias("safety"))
    both = (need.join(held, ["store_id", "sku_id"], "full")
            .join(sku_master.select("sku_id").distinct(), "sku_id", "left_semi")
            .join(store_master.select("store_id").distinct(), "store_id", "left_semi")
            .na.fill(0, ["need", "stock", "safety"]))
    over = lambda x: F.greatest(x, F.lit(0)).cast(UNITS)
    return both.select("store_id", "sku_id", over(F.col("need") - F.col("stock")).alias("gap"),
                       over(F.col("stock") - F.col("need") - F.col("safety")).alias("spare")).where("gap > 0 OR spare > 0")


def store_transfers(balance: DataFrame) -> DataFrame:
    """(sku_id, from_store_id, to_store_id, units): which store sends how much to which other one.

    Within a SKU the largest gap is filled first, from the largest spare stock,
    each used up before the next; equals go by store_id. Gaps laid end to end,
    and spare units likewise, are two rulers over the same units: between two
    neighbouring marks of either, one store gives to one other. So a SKU's rows
    are sorted and passed once, whatever its number of stores.
    """
    def ends(units: str, role: str) -> DataFrame:
        largest_first = Window.partitionBy("sku_id").orderBy(F.desc(units), "store_id")
        return balance.where(F.col(units) > 0).select("sku_id", F.sum(units).over(largest_first.rowsBetween(Window.unboundedPreceding, 0)).cast(UNITS).alias("end"),
                                                      F.col("store_id").alias(role))

    marks = ends("gap", "to_store_id").unionByName(ends("spare", "from_store_id"), allowMissingColumns=True)
    # Each stretch ends at a mark; its stores are those of the next mark of either side, so rows are read from the last one back.
    by_end = Window.partitionBy("sku_id").orderBy("end", F.col("to_store_id").isNull())
    back = Window.partitionBy("sku_id").orderBy(F.desc("end"), F.col("to_store_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return marks.select("sku_id", *(F.last(c, ignorenulls=True).over(back).alias(c) for c in ("from_store_id", "to_store_id")),
                        (F.col("end") - F.lag("end", 1, 0).over(by_end)).cast("double").alias("units")
                        ).where("units > 0 AND from_store_id IS NOT NULL AND to_store_id IS NOT NULL")


def units_to_buy(balance: DataFrame, transfers: DataFrame) -> DataFrame:
    """(store_id, sku_id, units): the gaps that transfers leave."""
    received = transfers.groupBy(F.col("to_store_id").alias("store_id"), "sku_id").agg(F.sum(F.col("units").cast(UNITS)).alias("received"))
    left = F.col("gap") - F.coalesce("received", F.lit(0))
    return (balance.where("gap > 0").join(received, ["store_id", "sku_id"], "left")
            .select("store_id", "sku_id", left.cast("double").alias("units")).where("units > 0"))


def safety_stock_review(panel: DataFrame, stock: DataFrame, horizon: int = 8, service_percent: int = 95) -> DataFrame:
    """Per master SKU: the safety stock that past misses of the seasonal-naive forecast call for, and the one held.

    ``panel`` is the dense panel, ``stock`` the stock per SKU. A miss is what a
    SKU sold in ``horizon`` weeks less what it sold in the same weeks a year
    before; every week with both spans in the calendar gives one. The needed
    stock is the least miss that ``service_percent`` of all misses do not
    exceed, and never negative. Without such weeks it is NULL.
    """
    season = SEASON_DAYS // 7
    weeks = Window.partitionBy("sku_id").orderBy("week_start")
    actual, before = weeks.rowsBetween(1, horizon), weeks.rowsBetween(1 - season, horizon - season)
    total = lambda frame: F.when(F.count("*").over(frame) == horizon, F.sum("units_sold").over(frame))
    misses = panel.select("sku_id", (total(actual) - total(before)).alias("miss"))
    ranked = misses.groupBy("sku_id").agg(F.array_sort(F.collect_list("miss")).alias("misses"))
    n = F.size("misses")
    rank = F.ceil(n * service_percent / 100.0 - 1e-9).cast("int")
    needed = F.when(n > 0, F.greatest(F.get("misses", rank - 1), F.lit(0.0)))
    held = stock.select("sku_id", F.col("safety_stock").cast("double").alias("safety_stock"))
    return (ranked.select("sku_id", n.cast("long").alias("origins"), needed.alias("needed_safety_stock"))
            .join(held, "sku_id", "left").withColumn("safety_stock", F.coalesce("safety_stock", F.lit(0.0)))
            .withColumn("extra_units", F.col("needed_safety_stock") - F.col("safety_stock")))


# Reference SQL (DuckDB), used by the tests. Transfers are overlaps of the two rulers of a SKU.
STORE_TRANSFERS_SQL = f"""
WITH {PANEL_CTE},
latest AS (SELECT max(week_start) AS l FROM calendar),
need AS (
  SELECT store_id, sku_id, sum(quantity) AS need FROM clean, latest
  WHERE week_start BETWEEN l - 357 AND l - 308 GROUP BY ALL),
held AS (
  SELECT store_id, sku_id, sum(stock_on_hand) AS stock, sum(safety_stock) AS safety
  FROM (SELECT DISTINCT * FROM inventory_snapshot) GROUP BY ALL),
balance AS (
  SELECT store_id, sku_id, COALESCE(need, 0) AS need, COALESCE(stock, 0) AS stock, COALESCE(safety, 0) AS safety
  FROM need FULL JOIN held USING (store_id, sku_id)
  WHERE sku_id IN (SELECT sku_id FROM sku_master) AND store_id IN (SELECT store_id FROM store_master)),
gaps AS (
  SELECT *, sum(gap) OVER (PARTITION BY sku_id ORDER BY gap DESC, store_id) AS stop
  FROM (SELECT store_id, sku_id, need - stock AS gap FROM balance WHERE need > stock)),
spares AS (
  SELECT *, sum(spare) OVER (PARTITION BY sku_id ORDER BY spare DESC, store_id) AS stop
  FROM (SELECT store_id, sku_id, stock - need - safety AS spare FROM balance WHERE stock - need - safety > 0))
SELECT g.sku_id, s.store_id AS from_store_id, g.store_id AS to_store_id,
       CAST(least(g.stop, s.stop) - greatest(g.stop - gap, s.stop - spare) AS DOUBLE) AS units
FROM gaps g JOIN spares s ON g.sku_id = s.sku_id AND least(g.stop, s.stop) > greatest(g.stop - gap, s.stop - spare)
"""

SAFETY_STOCK_REVIEW_SQL = f"""
WITH {PANEL_CTE}, {STOCK_CTE},
misses AS (
  SELECT o.sku_id, o.week_start,
         sum(p.units_sold) FILTER (WHERE p.week_start > o.week_start)
           - sum(p.units_sold) FILTER (WHERE p.week_start < o.week_start) AS miss
  FROM panel o JOIN panel p ON p.sku_id = o.sku_id AND (p.week_start BETWEEN o.week_start + 7 AND o.week_start + 56
                                                       OR p.week_start BETWEEN o.week_start - 357 AND o.week_start - 308)
  GROUP BY ALL HAVING count(*) = 16),
needed AS (
  SELECT sku_id, count(*) AS origins, list_sort(list(miss))[CAST((count(*) * 95 + 99) // 100 AS INTEGER)] AS miss
  FROM misses GROUP BY sku_id)
SELECT m.sku_id, COALESCE(origins, 0) AS origins, CASE WHEN miss IS NOT NULL THEN greatest(miss, 0) END AS needed_safety_stock,
       CAST(COALESCE(safety_stock, 0) AS DOUBLE) AS safety_stock,
       CASE WHEN miss IS NOT NULL THEN greatest(miss, 0) END - COALESCE(safety_stock, 0) AS extra_units
FROM master m LEFT JOIN needed USING (sku_id) LEFT JOIN stock USING (sku_id)
"""
