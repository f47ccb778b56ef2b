"""Rolling-origin backtests against the seasonal-naive baseline.

Fold membership is computed per training row with array expressions over
the (few) cutoffs, so one pass over the training frame yields every
fold's train and test rows: no join to a cutoff table and no rescans.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import mae, wape
from shelfcast.operators.forecast import as_date, history_state, recursive_forecast
from shelfcast.operators.panel import PANEL_CTE

# Backtest cutoffs (Mondays): spaced nine and four weeks apart.
DEFAULT_CUTOFFS = ("2025-08-04", "2025-10-06", "2025-11-03")
HORIZON = 8


def _cutoff_array(cutoffs) -> "F.Column":
    return F.array(*[F.lit(as_date(c)) for c in cutoffs])


def rolling_origin_splits(training: DataFrame, cutoffs=DEFAULT_CUTOFFS, horizon: int = HORIZON) -> DataFrame:
    """Expanding train rows (week <= cutoff) and the next ``horizon`` weeks as test rows."""
    cuts = _cutoff_array(cutoffs)
    wk = F.col("week_start")
    train = F.transform(F.filter(cuts, lambda c: wk <= c),
                        lambda c: F.struct(c.alias("fold_cutoff"), F.lit("train").alias("split")))
    test = F.transform(F.filter(cuts, lambda c: (wk > c) & (wk <= F.date_add(c, 7 * horizon))),
                       lambda c: F.struct(c.alias("fold_cutoff"), F.lit("test").alias("split")))
    return (training.select(F.explode(F.concat(train, test)).alias("_f"), "week_start", "sku_id", "units_sold")
            .select("_f.fold_cutoff", "_f.split", "week_start", "sku_id", "units_sold"))


def naive_backtest_predictions(features_training: DataFrame, cutoffs=DEFAULT_CUTOFFS,
                               horizon: int = HORIZON) -> DataFrame:
    """Test rows of every fold with actual units, seasonal-naive forecast and cutoff.

    ``features_training`` is the training frame carrying ``naive52`` (the
    units 52 weeks earlier, from the full panel).
    """
    cuts = _cutoff_array(cutoffs)
    wk = F.col("week_start")
    folds = F.filter(cuts, lambda c: (wk > c) & (wk <= F.date_add(c, 7 * horizon)))
    return features_training.select("week_start", "sku_id", "units_sold", "naive52",
                                    F.explode(folds).alias("fold_cutoff"))


def naive_backtest_metrics(preds: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per fold: seasonal-naive pooled WAPE and MAE."""
    return preds.groupBy("fold_cutoff").agg(
        F.lit(horizon).cast("int").alias("horizon_weeks"),
        wape(F.col("units_sold"), F.col("naive52")).alias("seasonal_naive_wape"),
        mae(F.col("units_sold"), F.col("naive52")).alias("naive_mae"),
    )


def forecast_error_by_sku(preds: DataFrame) -> DataFrame:
    """Seasonal-naive error per SKU over all folds pooled."""
    return preds.groupBy("sku_id").agg(
        F.count("*").cast("bigint").alias("test_rows"),
        F.sum("units_sold").alias("actual_units"),
        wape(F.col("units_sold"), F.col("naive52")).alias("naive_wape"),
        mae(F.col("units_sold"), F.col("naive52")).alias("naive_mae"),
    )


def model_backtest_metrics(preds: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per fold: WAPE and MAE of the model forecast and of seasonal naive."""
    return preds.groupBy("fold_cutoff").agg(
        F.lit(horizon).cast("int").alias("horizon_weeks"),
        wape(F.col("units_sold"), F.col("prediction")).alias("model_wape"),
        wape(F.col("units_sold"), F.col("naive52")).alias("seasonal_naive_wape"),
        mae(F.col("units_sold"), F.col("prediction")).alias("model_mae"),
        mae(F.col("units_sold"), F.col("naive52")).alias("naive_mae"),
    )


def backtest_summary(metrics: DataFrame) -> DataFrame:
    """Fold-averaged WAPEs and the model's relative gain over seasonal naive."""
    m = metrics.agg(F.avg("model_wape").alias("model_wape_mean"),
                    F.avg("seasonal_naive_wape").alias("naive_wape_mean"))
    return m.select("model_wape_mean", "naive_wape_mean",
                    (F.lit(1.0) - F.try_divide(F.col("model_wape_mean"), F.col("naive_wape_mean")))
                    .alias("relative_gain"))


def backtest_predictions(panel: DataFrame, features_training: DataFrame, scorer_for_cutoff,
                         cutoffs=DEFAULT_CUTOFFS, horizon: int = HORIZON) -> DataFrame:
    """Test rows of each fold joined to that fold's recursive forecast.

    ``scorer_for_cutoff(cutoff)`` returns the scorer for one fold (a model
    refitted on that fold's train rows, or a fixed scorer). The history
    comes from the full dense panel up to the cutoff. Prediction is NULL
    for a test row the forecast does not cover.
    """
    naive = naive_backtest_predictions(features_training, cutoffs, horizon)

    def fold(cutoff):
        cut = as_date(cutoff)
        fc = recursive_forecast(history_state(panel, cut), cut, scorer_for_cutoff(cut), horizon)
        return fc.withColumn("fold_cutoff", F.lit(cut))

    # A fit is many small Spark jobs; folds are independent, so they share the cluster.
    with ThreadPoolExecutor(max(1, len(cutoffs))) as pool:
        forecasts = reduce(DataFrame.unionByName, pool.map(fold, cutoffs))
    return naive.join(forecasts, ["fold_cutoff", "week_start", "sku_id"], "left").select(
        "week_start", "sku_id", "units_sold", "prediction", "naive52", "fold_cutoff")


def next_weeks(cutoff, horizon: int = HORIZON) -> list[dt.date]:
    start = as_date(cutoff)
    return [start + dt.timedelta(days=7 * k) for k in range(1, horizon + 1)]


# Reference SQL (DuckDB) for the backtest queries, used by the tests.
BACKTEST_CTE = f"""
{PANEL_CTE},
cutoffs AS (SELECT CAST(c AS DATE) AS fold_cutoff
            FROM (VALUES ('2025-08-04'), ('2025-10-06'), ('2025-11-03')) v(c)),
splits AS (
  SELECT c.fold_cutoff, 'train' AS split, t.week_start, t.sku_id, t.units_sold
  FROM cutoffs c JOIN training t ON t.week_start <= c.fold_cutoff
  UNION ALL
  SELECT c.fold_cutoff, 'test', t.week_start, t.sku_id, t.units_sold
  FROM cutoffs c JOIN training t
    ON t.week_start > c.fold_cutoff AND t.week_start <= c.fold_cutoff + 56),
naive_preds AS (
  SELECT s.week_start, s.sku_id, s.units_sold, n.naive52, s.fold_cutoff
  FROM splits s JOIN naive n USING (week_start, sku_id) WHERE s.split = 'test')
"""

ROLLING_ORIGIN_SPLITS_SQL = f"WITH {BACKTEST_CTE} SELECT * FROM splits"

NAIVE_BACKTEST_PREDICTIONS_SQL = f"WITH {BACKTEST_CTE} SELECT * FROM naive_preds"

NAIVE_BACKTEST_METRICS_SQL = f"""
WITH {BACKTEST_CTE}
SELECT fold_cutoff, 8 AS horizon_weeks,
       sum(abs(units_sold - naive52)) / NULLIF(sum(abs(units_sold)), 0) AS seasonal_naive_wape,
       avg(abs(units_sold - naive52)) AS naive_mae
FROM naive_preds GROUP BY fold_cutoff
"""

FORECAST_ERROR_BY_SKU_SQL = f"""
WITH {BACKTEST_CTE}
SELECT sku_id, count(*) AS test_rows, sum(units_sold) AS actual_units,
       sum(abs(units_sold - naive52)) / NULLIF(sum(abs(units_sold)), 0) AS naive_wape,
       avg(abs(units_sold - naive52)) AS naive_mae
FROM naive_preds GROUP BY sku_id
"""

FIXED_WEIGHT_BACKTEST_METRICS_SQL = f"""
WITH RECURSIVE {BACKTEST_CTE},
fold_hist AS (
  SELECT c.fold_cutoff, p.sku_id, list(p.units_sold ORDER BY p.week_start) AS history
  FROM cutoffs c JOIN panel p
    ON p.week_start <= c.fold_cutoff AND p.week_start > c.fold_cutoff - 364
  GROUP BY c.fold_cutoff, p.sku_id),
steps(fold_cutoff, k, sku_id, h, prediction) AS (
  SELECT fold_cutoff, 0, sku_id, history, CAST(NULL AS DOUBLE) FROM fold_hist
  UNION ALL
  SELECT fold_cutoff, k + 1, sku_id, list_concat(h, [p])[-52:], p FROM (
    SELECT fold_cutoff, k, sku_id, h,
           greatest(0.0, 0.25 * COALESCE(h[-1], 0.0) + 0.25 * COALESCE(h[-52], 0.0)
                         + 0.5 * COALESCE(list_avg(h[-4:]), 0.0)) AS p
    FROM steps WHERE k < 8)),
fc AS (SELECT fold_cutoff, CAST(fold_cutoff + CAST(7 * k AS INTEGER) AS DATE) AS week_start, sku_id, prediction
       FROM steps WHERE k > 0)
SELECT n.fold_cutoff, 8 AS horizon_weeks,
       sum(abs(n.units_sold - fc.prediction)) / NULLIF(sum(abs(n.units_sold)), 0) AS model_wape,
       sum(abs(n.units_sold - n.naive52)) / NULLIF(sum(abs(n.units_sold)), 0) AS seasonal_naive_wape,
       avg(abs(n.units_sold - fc.prediction)) AS model_mae,
       avg(abs(n.units_sold - n.naive52)) AS naive_mae
FROM naive_preds n LEFT JOIN fc USING (fold_cutoff, week_start, sku_id)
GROUP BY n.fold_cutoff
"""
