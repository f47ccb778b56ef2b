"""Choosing forecasters per SKU, forecast bias per category and the backtest summary, by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfcast.operators import backtest, selection
from shelfcast.plans import jobs
from tests.conftest import assert_same_rows, rows_of_spark

FOLD, OTHER = dt.date(2025, 8, 4), dt.date(2025, 10, 6)
BACKTEST = "week_start date, sku_id string, units_sold double, prediction double, naive52 double, fold_cutoff date"


def week(k):
    return FOLD + dt.timedelta(7 * k)


@pytest.fixture
def folds(spark):
    return spark.createDataFrame([
        (week(1), "a", 5.0, 4.0, 9.0, FOLD), (week(10), "a", 5.0, 7.0, 5.0, FOLD), (week(10), "a", 5.0, 5.0, 5.0, OTHER),
        (week(1), "b", 2.0, 2.0, 1.0, FOLD), (week(1), "c", 3.0, 0.0, 0.0, FOLD)], BACKTEST)


def test_least_error_wins_and_ties_go_in_order(spark, folds):
    fixed = folds.selectExpr("week_start", "sku_id", "units_sold", "CASE sku_id WHEN 'a' THEN 6.0D WHEN 'b' THEN 2.0D ELSE 0.0D END AS prediction", "naive52", "fold_cutoff")
    skus = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("new",), (None,)], "sku_id string")
    errors = selection.method_errors(skus, folds, fixed)
    assert_same_rows(rows_of_spark(errors.select("sku_id", "seasonal_naive_error", "fixed_weight_error", "model_error", "method")), [
        ("a", 4.0, 3.0, 3.0, "fixed_weight"), ("b", 1.0, 0.0, 0.0, "fixed_weight"), ("c", 3.0, 3.0, 3.0, "seasonal_naive"), ("new", 0.0, 0.0, 0.0, "seasonal_naive")])
    forecasts = {m: skus.where("sku_id IS NOT NULL").distinct().selectExpr("date'2025-12-01' AS week_start", "sku_id", f"{i}.0D AS prediction") for i, m in enumerate(selection.METHODS)}
    assert {r[1]: r[2:4] for r in rows_of_spark(selection.selected_forecast(errors, forecasts))} == {
        "a": ("fixed_weight", 1.0), "b": ("fixed_weight", 1.0), "c": ("seasonal_naive", 0.0), "new": ("seasonal_naive", 0.0)}


def test_bias_per_category(spark, folds):
    master = spark.createDataFrame([("a", "Pet"), ("a", "Pet"), ("b", "Pet "), ("c", None)], "sku_id string, category string")
    assert_same_rows(rows_of_spark(selection.category_forecast_bias(folds, master)), [
        (FOLD, "Pet", 10.0, 11.0, 1.0, 4.0), (OTHER, "Pet", 5.0, 5.0, 0.0, 0.0), (FOLD, "Pet ", 2.0, 2.0, 0.0, -1.0), (FOLD, None, 3.0, 0.0, -3.0, -3.0)])


def test_backtest_summary_is_the_mean_of_folds(folds):
    metrics = backtest.model_backtest_metrics(folds)
    by_fold = {r["fold_cutoff"]: r for r in metrics.collect()}
    assert (by_fold[FOLD]["model_wape"], by_fold[FOLD]["seasonal_naive_wape"]) == (pytest.approx(6 / 15), pytest.approx(8 / 15))
    assert rows_of_spark(backtest.backtest_summary(metrics)) == [(pytest.approx(0.2), pytest.approx(4 / 15), pytest.approx(0.25))]


def test_selection_job_covers_every_sku(spark, sf_dir, tmp_path):
    chosen = rows_of_spark(jobs.forecast_selection_job(spark, sf_dir, str(tmp_path), "run", model_params={"maxIter": 2}))
    skus = spark.read.parquet(f"{sf_dir}/sku_master.parquet").select("sku_id").distinct().count()
    assert len({r[:2] for r in chosen}) == len(chosen) == 8 * skus and all(r[3] >= 0 for r in chosen)
    assert len({(r[1], r[2]) for r in chosen}) == skus and {r[2] for r in chosen} <= set(selection.METHODS)
    for _, _, method, _, *errors in chosen:
        assert method == selection.METHODS[errors.index(min(errors))]
