"""Inventory risk: compare the forecast with stock and price the gap.

Every input is reduced to one row per ``sku_id`` before it is joined
(forecast totals, stock rollup, master attributes, flag membership), so
the joins are key-to-key on ``sku_id`` and Spark can reuse one hash
partitioning for all of them; the small sides are broadcast by adaptive
execution once their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.operators.forecast import SEASONAL_NAIVE_FORECAST_CTE
from shelfcast.operators.rollups import STOCK_CTE

RISK_INPUT_COLUMNS = S.RISK_COLUMNS[:11]
MEASURE_COLUMNS = ("sku_id",) + S.RISK_COLUMNS[11:20]


def forecast_totals(forecast: DataFrame) -> DataFrame:
    """Per SKU: total forecast over the horizon and mean weekly forecast."""
    return (forecast.groupBy("sku_id")
            .agg(F.sum("prediction").alias("forecast_8w_units"),
                 F.avg("prediction").alias("avg_weekly_forecast")))


def _num(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)


def risk_inputs(totals: DataFrame, stock: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Forecast totals joined to the stock rollup and the product master.

    ``stock`` is ``inventory_by_sku``. Repeated master rows count once.
    Seven numeric columns become doubles with missing as 0; ``stores``
    stays NULL for a SKU without stock rows.
    """
    master = (sku_master.select("sku_id", "sku_name", "category", "unit_price", "cost_price")
              .dropDuplicates(["sku_id"]))
    inv = stock.select("sku_id", "stock_on_hand", "reorder_point", "safety_stock",
                       F.col("stores_with_inventory").alias("stores"))
    joined = totals.join(inv, "sku_id", "left").join(master, "sku_id", "left")
    return joined.select(
        "sku_id", _num("forecast_8w_units"), _num("avg_weekly_forecast"),
        _num("stock_on_hand"), _num("reorder_point"), _num("safety_stock"),
        F.col("stores").cast("bigint").alias("stores"), "sku_name", "category",
        _num("unit_price"), _num("cost_price"),
    )


def _f():
    return F.col("forecast_8w_units")


def _h():
    return F.col("stock_on_hand")


def gap_and_excess(r: DataFrame) -> DataFrame:
    """Stockout gap max(f - h, 0) and overstock excess max(h - (f + ss), 0).

    Inputs are zero-filled first: ``greatest`` would skip a NULL.
    """
    return r.withColumns({
        "stockout_gap_units": F.greatest(_f() - _h(), F.lit(0.0)),
        "overstock_excess_units": F.greatest(_h() - (_f() + F.col("safety_stock")), F.lit(0.0)),
    })


def risk_conditions(r: DataFrame) -> DataFrame:
    """stockout_high: h < rp or f > h; overstock_high: h > f + ss (all strict)."""
    return r.withColumns({
        "stockout_high": (_h() < F.col("reorder_point")) | (_f() > _h()),
        "overstock_high": _h() > (_f() + F.col("safety_stock")),
    })


def risk_ratios(r: DataFrame) -> DataFrame:
    """stockout_risk_pct = min(100, 100 f / max(h, 1)); overstock_ratio = h / max(f, 1)."""
    return r.withColumns({
        "stockout_risk_pct": F.least(F.lit(100.0), F.lit(100.0) * _f() / F.greatest(_h(), F.lit(1.0))),
        "overstock_ratio": _h() / F.greatest(_f(), F.lit(1.0)),
    })


def recommended_action(r: DataFrame) -> DataFrame:
    """Both conditions: watch; stockout only: reorder; overstock only: markdown; else healthy."""
    stockout, overstock = F.col("stockout_high"), F.col("overstock_high")
    return r.withColumn(
        "action",
        F.when(stockout & overstock, F.lit(S.ACTION_WATCH))
        .when(stockout, F.lit(S.ACTION_REORDER))
        .when(overstock, F.lit(S.ACTION_MARKDOWN))
        .otherwise(F.lit(S.ACTION_HEALTHY)))


def monetary_impact(r: DataFrame) -> DataFrame:
    """sales_at_risk = gap x list price; capital_locked = excess x unit cost."""
    return r.withColumns({
        "sales_at_risk": F.col("stockout_gap_units") * F.col("unit_price"),
        "capital_locked": F.col("overstock_excess_units") * F.col("cost_price"),
    })


def with_risk_measures(r: DataFrame) -> DataFrame:
    """Add gap, excess, risk conditions and ratios, action and money at stake."""
    return (r.transform(gap_and_excess).transform(risk_conditions).transform(risk_ratios)
            .transform(recommended_action).transform(monetary_impact))


def risk_measures(inputs: DataFrame) -> DataFrame:
    """Per SKU risk measures only (sku_id through capital_locked)."""
    return with_risk_measures(inputs).select(*MEASURE_COLUMNS)


def flag_membership(totals: DataFrame, flags: DataFrame) -> DataFrame:
    """Per forecast SKU: 0/1 supplied stockout-risk and slow-mover flags (exact text)."""
    per_sku = (flags.groupBy("sku_id")
               .agg(F.max((F.col("flag") == F.lit(S.FLAG_STOCKOUT)).cast("int")).alias("risk_flag_source"),
                    F.max((F.col("flag") == F.lit(S.FLAG_SLOW_MOVER)).cast("int")).alias("slow_mover_flag")))
    return totals.select("sku_id").join(per_sku, "sku_id", "left").select(
        "sku_id",
        F.coalesce("risk_flag_source", F.lit(0)).cast("int").alias("risk_flag_source"),
        F.coalesce("slow_mover_flag", F.lit(0)).cast("int").alias("slow_mover_flag"),
    )


def sku_risk_scoring(forecast: DataFrame, stock: DataFrame, sku_master: DataFrame,
                     flags: DataFrame) -> DataFrame:
    """The SKU risk table: 23 columns, one row per forecast SKU.

    ``stock`` is ``inventory_by_sku`` (deduplicated snapshot). Priority is
    sales at risk plus capital locked. Unordered; writers sort it.
    """
    totals = forecast_totals(forecast)
    scored = with_risk_measures(risk_inputs(totals, stock, sku_master))
    flagged = scored.join(flag_membership(totals, flags), "sku_id", "left")
    return flagged.withColumn("priority_value", F.col("sales_at_risk") + F.col("capital_locked")) \
        .select(*S.RISK_COLUMNS)


def risk_order() -> list:
    """Most money at stake first, ties by sku_id."""
    return [F.col("priority_value").desc(), F.col("sku_id").asc()]


def action_summary(risk: DataFrame) -> DataFrame:
    """SKUs per recommended action that occurs."""
    return risk.groupBy("action").agg(F.count("*").alias("sku_count"))


def _action_count(name: str):
    return F.count(F.when(F.col("action") == F.lit(name), 1)).cast("bigint")


def impact_summary(risk: DataFrame) -> DataFrame:
    """One row: total money at stake and SKU counts per action (0 when none)."""
    return risk.agg(
        F.coalesce(F.sum("sales_at_risk"), F.lit(0.0)).alias("total_sales_at_risk"),
        F.coalesce(F.sum("capital_locked"), F.lit(0.0)).alias("total_capital_locked"),
        _action_count(S.ACTION_REORDER).alias("reorder_now_skus"),
        _action_count(S.ACTION_MARKDOWN).alias("markdown_clear_skus"),
        _action_count(S.ACTION_WATCH).alias("watch_skus"),
        _action_count(S.ACTION_HEALTHY).alias("healthy_skus"),
    )


def top_priority_skus(risk: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs with the most money at stake, ties by sku_id, ranked 1..n."""
    top = risk.orderBy(*risk_order()).limit(n)
    return top.select("sku_id", "sku_name", "forecast_8w_units", "stock_on_hand",
                      "stockout_gap_units", "sales_at_risk", "capital_locked", "action",
                      F.row_number().over(Window.orderBy(*risk_order())).cast("int").alias("priority_rank"))


def flag_action_crosstab(risk: DataFrame) -> DataFrame:
    """SKUs and money per (supplied stockout flag, slow-mover flag, action)."""
    return (risk.groupBy("risk_flag_source", "slow_mover_flag", "action")
            .agg(F.count("*").alias("sku_count"),
                 F.sum("sales_at_risk").alias("sales_at_risk"),
                 F.sum("capital_locked").alias("capital_locked")))


# Reference SQL (DuckDB) for the risk queries over the seasonal-naive
# forecast, used by the tests.
RISK_CTE = f"""
{SEASONAL_NAIVE_FORECAST_CTE},
{STOCK_CTE},
totals AS (
  SELECT sku_id, sum(prediction) AS forecast_8w_units, avg(prediction) AS avg_weekly_forecast
  FROM naive_forecast GROUP BY sku_id),
product AS (SELECT DISTINCT sku_id, sku_name, category, unit_price, cost_price FROM sku_master),
inputs AS (
  SELECT t.sku_id,
         COALESCE(t.forecast_8w_units, 0.0) AS forecast_8w_units,
         COALESCE(t.avg_weekly_forecast, 0.0) AS avg_weekly_forecast,
         COALESCE(CAST(s.stock_on_hand AS DOUBLE), 0.0) AS stock_on_hand,
         COALESCE(CAST(s.reorder_point AS DOUBLE), 0.0) AS reorder_point,
         COALESCE(CAST(s.safety_stock AS DOUBLE), 0.0) AS safety_stock,
         s.stores_with_inventory AS stores, p.sku_name, p.category,
         COALESCE(p.unit_price, 0.0) AS unit_price, COALESCE(p.cost_price, 0.0) AS cost_price
  FROM totals t LEFT JOIN stock s USING (sku_id) LEFT JOIN product p USING (sku_id)),
measured AS (
  SELECT *,
         greatest(forecast_8w_units - stock_on_hand, 0.0) AS stockout_gap_units,
         greatest(stock_on_hand - (forecast_8w_units + safety_stock), 0.0) AS overstock_excess_units,
         (stock_on_hand < reorder_point OR forecast_8w_units > stock_on_hand) AS stockout_high,
         stock_on_hand > forecast_8w_units + safety_stock AS overstock_high,
         least(100.0, 100.0 * forecast_8w_units / greatest(stock_on_hand, 1.0)) AS stockout_risk_pct,
         stock_on_hand / greatest(forecast_8w_units, 1.0) AS overstock_ratio
  FROM inputs),
flagged AS (
  SELECT sku_id,
         CAST(max(flag = 'STOCKOUT_RISK') AS INTEGER) AS risk_flag_source,
         CAST(max(flag = 'SLOW_MOVER') AS INTEGER) AS slow_mover_flag
  FROM sku_inventory_flags GROUP BY sku_id),
membership AS (
  SELECT t.sku_id, COALESCE(f.risk_flag_source, 0) AS risk_flag_source,
         COALESCE(f.slow_mover_flag, 0) AS slow_mover_flag
  FROM totals t LEFT JOIN flagged f USING (sku_id)),
risk AS (
  SELECT m.sku_id, forecast_8w_units, avg_weekly_forecast, stock_on_hand, reorder_point,
         safety_stock, stores, sku_name, category, unit_price, cost_price, stockout_gap_units,
         overstock_excess_units, stockout_high, overstock_high, stockout_risk_pct, overstock_ratio,
         CASE WHEN stockout_high AND overstock_high THEN 'Watch / volatile'
              WHEN stockout_high THEN 'Reorder now'
              WHEN overstock_high THEN 'Markdown / clear'
              ELSE 'Healthy' END AS action,
         stockout_gap_units * unit_price AS sales_at_risk,
         overstock_excess_units * cost_price AS capital_locked,
         b.risk_flag_source, b.slow_mover_flag,
         stockout_gap_units * unit_price + overstock_excess_units * cost_price AS priority_value
  FROM measured m JOIN membership b USING (sku_id))
"""

FORECAST_TOTALS_SQL = f"WITH {RISK_CTE} SELECT * FROM totals"

RISK_INPUTS_SQL = f"WITH {RISK_CTE} SELECT * FROM inputs"

RISK_MEASURES_SQL = f"""
WITH {RISK_CTE}
SELECT sku_id, stockout_gap_units, overstock_excess_units, stockout_high, overstock_high,
       stockout_risk_pct, overstock_ratio, action, sales_at_risk, capital_locked
FROM risk
"""

FLAG_MEMBERSHIP_SQL = f"WITH {RISK_CTE} SELECT * FROM membership"

SKU_RISK_SCORING_SQL = f"WITH {RISK_CTE} SELECT * FROM risk"

ACTION_SUMMARY_SQL = f"WITH {RISK_CTE} SELECT action, count(*) AS sku_count FROM risk GROUP BY action"

IMPACT_SUMMARY_SQL = f"""
WITH {RISK_CTE}
SELECT COALESCE(sum(sales_at_risk), 0.0) AS total_sales_at_risk,
       COALESCE(sum(capital_locked), 0.0) AS total_capital_locked,
       count(*) FILTER (WHERE action = 'Reorder now') AS reorder_now_skus,
       count(*) FILTER (WHERE action = 'Markdown / clear') AS markdown_clear_skus,
       count(*) FILTER (WHERE action = 'Watch / volatile') AS watch_skus,
       count(*) FILTER (WHERE action = 'Healthy') AS healthy_skus
FROM risk
"""

TOP_PRIORITY_SKUS_SQL = f"""
WITH {RISK_CTE}
SELECT sku_id, sku_name, forecast_8w_units, stock_on_hand, stockout_gap_units, sales_at_risk,
       capital_locked, action,
       CAST(row_number() OVER (ORDER BY priority_value DESC, sku_id) AS INTEGER) AS priority_rank
FROM risk QUALIFY priority_rank <= 10
"""

FLAG_ACTION_CROSSTAB_SQL = f"""
WITH {RISK_CTE}
SELECT risk_flag_source, slow_mover_flag, action, count(*) AS sku_count,
       sum(sales_at_risk) AS sales_at_risk, sum(capital_locked) AS capital_locked
FROM risk GROUP BY risk_flag_source, slow_mover_flag, action
"""
