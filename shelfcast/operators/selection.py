"""Choosing a forecaster per SKU by its own backtest errors, and where forecasts lean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Forecasters in the order in which they win ties.
METHODS = ("seasonal_naive", "fixed_weight", "model")


def method_errors(skus: DataFrame, model_backtest: DataFrame, fixed_backtest: DataFrame) -> DataFrame:
    """Per SKU: each method's absolute error summed over all backtest rows, and the ``method`` with the least.

    Both backtests hold the same test rows, with ``prediction`` by the fitted
    model and by the fixed weights. A week in two folds counts twice. A SKU
    without test rows has no errors and keeps the first method.
    """
    fixed = fixed_backtest.select("fold_cutoff", "week_start", "sku_id", F.col("prediction").alias("fixed"))
    rows = model_backtest.join(fixed, ["fold_cutoff", "week_start", "sku_id"], "left")
    forecasts = dict(zip(METHODS, ("naive52", "fixed", "prediction")))
    errors = rows.groupBy("sku_id").agg(*(
        F.sum(F.abs(F.col("units_sold") - F.coalesce(F.col(c), F.lit(0.0)))).alias(f"{m}_error") for m, c in forecasts.items()))
    every = skus.select("sku_id").where("sku_id IS NOT NULL").distinct().join(errors, "sku_id", "left").na.fill(0.0)
    best = F.array_min(F.array(*(F.struct(F.col(f"{m}_error").alias("error"), F.lit(i).alias("order"), F.lit(m).alias("method")) for i, m in enumerate(METHODS))))
    return every.withColumn("method", best["method"])


def selected_forecast(errors: DataFrame, forecasts: dict[str, DataFrame]) -> DataFrame:
    """Each SKU's forecast by its own method, with the errors that chose it."""
    chosen = None
    for method, forecast in forecasts.items():
        part = forecast.join(errors.where(F.col("method") == method), "sku_id")
        chosen = part if chosen is None else chosen.unionByName(part)
    return chosen.select("week_start", "sku_id", "method", "prediction", *(f"{m}_error" for m in METHODS))


def category_forecast_bias(backtest: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Per fold and category: total forecast minus total actual units, for the model and for seasonal naive.

    Above zero the forecast was too high. Errors of opposite sign cancel, which
    is the point: a bias stays in the totals that are ordered. Categories are
    taken as stored, NULL among them.
    """
    category = sku_master.dropDuplicates(["sku_id"]).select("sku_id", "category")
    return (backtest.join(category, "sku_id", "left").groupBy("fold_cutoff", "category")
            .agg(F.sum("units_sold").alias("actual_units"), F.sum("prediction").alias("forecast_units"), F.sum("naive52").alias("_naive"))
            .select("fold_cutoff", "category", "actual_units", "forecast_units", (F.col("forecast_units") - F.col("actual_units")).alias("bias_units"),
                    (F.col("_naive") - F.col("actual_units")).alias("naive_bias_units")))
