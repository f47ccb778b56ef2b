"""Planning views over the risk table: filters, headline figures, decision lists.

These are the queries behind a planner's dashboard and a per-SKU scoring
service, expressed as batch DataFrame queries so they can answer for one
SKU, one category or all of them at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.operators.risk import RISK_CTE, risk_order


def category_list(sku_master: DataFrame) -> DataFrame:
    """Distinct non-NULL categories exactly as stored, in code-point order."""
    return sku_master.select("category").filter(F.col("category").isNotNull()).distinct().orderBy("category")


def risk_view(risk: DataFrame, category: str | None = None, sku: str | None = None) -> DataFrame:
    """Risk rows of one category and/or one SKU; None means no filter."""
    out = risk
    if category is not None:
        out = out.filter(F.col("category") == F.lit(category))
    if sku is not None:
        out = out.filter(F.col("sku_id") == F.lit(sku))
    return out


def sku_list(view: DataFrame) -> DataFrame:
    """Distinct SKUs of a view, in code-point order."""
    return view.select("sku_id").distinct().orderBy("sku_id")


def _kpis():
    return [
        F.count("*").cast("bigint").alias("skus_in_view"),
        (F.coalesce(F.sum("sales_at_risk"), F.lit(0.0)) / F.lit(1_000_000.0)).alias("sales_at_risk_m"),
        (F.coalesce(F.sum("capital_locked"), F.lit(0.0)) / F.lit(1_000_000.0)).alias("capital_locked_m"),
        F.count(F.when(F.col("action") == F.lit(S.ACTION_REORDER), 1)).cast("bigint").alias("reorder_now"),
    ]


def view_kpis(view: DataFrame) -> DataFrame:
    """One row: SKUs, money at stake in millions, SKUs to reorder now (zeros when empty)."""
    return view.agg(*_kpis())


def category_kpis(risk: DataFrame) -> DataFrame:
    """``view_kpis`` for every category at once; NULL category is its own row."""
    return risk.groupBy("category").agg(*_kpis())


def view_action_counts(view: DataFrame) -> DataFrame:
    """SKUs per action within a view."""
    return view.groupBy("action").agg(F.count("*").alias("count"))


def decision_list(view: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` rows with the most money at stake, ties by sku_id, positioned 1..n."""
    top = view.orderBy(*risk_order()).limit(n)
    return top.select("sku_id", "sku_name", "category", "forecast_8w_units", "stock_on_hand",
                      "sales_at_risk", "capital_locked", "action",
                      F.row_number().over(Window.orderBy(*risk_order())).cast("int").alias("position"))


def sku_series(recent: DataFrame, forecast: DataFrame, sku: str | None = None) -> DataFrame:
    """Actual recent weekly units and forecast units per SKU, stacked in week order."""
    actual = recent.select("sku_id", F.lit("actual").alias("kind"), "week_start",
                           F.col("units_sold").alias("units"))
    fc = forecast.select("sku_id", F.lit("forecast").alias("kind"), "week_start",
                         F.col("prediction").alias("units"))
    out = actual.unionByName(fc)
    if sku is not None:
        out = out.filter(F.col("sku_id") == F.lit(sku))
    return out.orderBy("sku_id", "week_start", "kind")


def sku_scorecard(risk: DataFrame, forecast: DataFrame, skus: DataFrame | None = None) -> DataFrame:
    """Per requested SKU: forecast, stock, action, money at stake and its weekly forecast list.

    ``skus`` is a one-column (sku_id) DataFrame of requested ids (None for
    every SKU); unknown ids give no row. The forecast list holds the
    horizon's (week_start, prediction) pairs in week order.
    """
    base = risk.select("sku_id", "forecast_8w_units", "stock_on_hand", "action",
                       "sales_at_risk", "capital_locked")
    if skus is not None:
        base = base.join(skus.select("sku_id").distinct(), "sku_id", "left_semi")
    lists = (forecast.groupBy("sku_id")
             .agg(F.array_sort(F.collect_list(F.struct("week_start", "prediction"))).alias("forecast")))
    return base.join(lists, "sku_id", "left").select(
        "sku_id", "forecast_8w_units", "stock_on_hand", "action", "sales_at_risk", "capital_locked",
        F.coalesce(F.col("forecast"),
                   F.array().cast("array<struct<week_start:date,prediction:double>>")).alias("forecast"))


# Reference SQL (DuckDB) for the planning views, used by the tests. Single
# views use category 'Snacks' where a category is chosen.
CATEGORY_LIST_SQL = "SELECT DISTINCT category FROM sku_master WHERE category IS NOT NULL"

RISK_VIEW_SQL = f"WITH {RISK_CTE} SELECT * FROM risk WHERE category = 'Snacks'"

SKU_LIST_SQL = f"WITH {RISK_CTE} SELECT DISTINCT sku_id FROM risk WHERE category = 'Snacks'"

_KPIS_SQL = """count(*) AS skus_in_view,
       COALESCE(sum(sales_at_risk), 0.0) / 1000000.0 AS sales_at_risk_m,
       COALESCE(sum(capital_locked), 0.0) / 1000000.0 AS capital_locked_m,
       count(*) FILTER (WHERE action = 'Reorder now') AS reorder_now"""

VIEW_KPIS_SQL = f"WITH {RISK_CTE} SELECT {_KPIS_SQL} FROM risk"

CATEGORY_KPIS_SQL = f"WITH {RISK_CTE} SELECT category, {_KPIS_SQL} FROM risk GROUP BY category"

VIEW_ACTION_COUNTS_SQL = f"""
WITH {RISK_CTE} SELECT action, count(*) AS count FROM risk WHERE category = 'Snacks' GROUP BY action
"""

DECISION_LIST_SQL = f"""
WITH {RISK_CTE}
SELECT sku_id, sku_name, category, forecast_8w_units, stock_on_hand, sales_at_risk,
       capital_locked, action,
       CAST(row_number() OVER (ORDER BY priority_value DESC, sku_id) AS INTEGER) AS position
FROM risk QUALIFY position <= 50
"""

SKU_SERIES_SQL = f"""
WITH {RISK_CTE},
recent AS (
  SELECT * FROM weekly
  WHERE week_start > CAST((SELECT max(week_start) FROM weekly) - INTERVAL 91 DAY AS DATE))
SELECT sku_id, 'actual' AS kind, week_start, units_sold AS units FROM recent
UNION ALL
SELECT sku_id, 'forecast', week_start, prediction FROM naive_forecast
"""

SKU_SCORECARD_SQL = f"""
WITH {RISK_CTE}
SELECT r.sku_id, r.forecast_8w_units, r.stock_on_hand, r.action, r.sales_at_risk, r.capital_locked,
       f.forecast
FROM risk r LEFT JOIN (
  SELECT sku_id, list(struct_pack(week_start := week_start, prediction := prediction)
                      ORDER BY week_start) AS forecast
  FROM naive_forecast GROUP BY sku_id) f USING (sku_id)
"""
