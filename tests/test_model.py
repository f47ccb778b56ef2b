"""The pooled boosted-tree model: skill against seasonal naive and no look-ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfcast.operators import backtest, forecast, model, panel
from shelfcast.operators.model import fit_demand_model
from shelfcast.plans.context import RetailInputs

CUTOFF = dt.date(2025, 11, 3)


def test_model_beats_seasonal_naive_on_latest_fold(spark, sf_dir):
    inp = RetailInputs(spark, sf_dir)

    def scorer_for(cutoff):
        rows = inp.training.filter(F.col("week_start") <= F.lit(cutoff))
        return fit_demand_model(rows, inp.num_categories).scorer()

    preds = backtest.backtest_predictions(inp.features, inp.training, scorer_for, cutoffs=[CUTOFF])
    preds = preds.checkpoint(eager=True)
    skus = inp.sku_master.select("sku_id").distinct().count()
    assert preds.count() == 8 * skus
    assert preds.filter(F.col("prediction").isNull() | (F.col("prediction") < 0)).count() == 0
    m = backtest.model_backtest_metrics(preds).first()
    assert m["model_wape"] < m["seasonal_naive_wape"]


def test_forecast_ignores_data_after_the_cutoff(spark, sf_dir):
    inp = RetailInputs(spark, sf_dir)
    base = inp.coded_panel
    changed = base.withColumn(
        "units_sold",
        F.when(F.col("week_start") > F.lit(CUTOFF), F.col("units_sold") * 10 + 7)
        .otherwise(F.col("units_sold")))
    scorer = forecast.fixed_weight_scorer()

    def run(p):
        feats = panel.feature_panel(p)
        return sorted(map(tuple, forecast.recursive_forecast(
            forecast.history_state(feats, CUTOFF), CUTOFF, scorer, 8).collect()))

    assert run(base) == run(changed)
    train_before = panel.training_frame(panel.feature_panel(base)).filter(F.col("week_start") <= F.lit(CUTOFF))
    train_after = panel.training_frame(panel.feature_panel(changed)).filter(
        F.col("week_start") <= F.lit(CUTOFF))
    assert sorted(map(tuple, train_before.collect())) == sorted(map(tuple, train_after.collect()))


def test_tree_forecast_ignores_later_weeks_and_input_layout(spark, sf_dir):
    inp = RetailInputs(spark, sf_dir)
    later = F.col("week_start") > F.lit(CUTOFF)
    changed = inp.coded_panel.withColumn("units_sold", F.when(later, F.col("units_sold") * 10 + 7).otherwise(F.col("units_sold")))

    def run(coded, parts):
        feats = panel.feature_panel(coded).repartition(parts).checkpoint()
        rows = panel.training_frame(feats).filter(~later)
        scorer = fit_demand_model(rows, inp.num_categories, {"maxIter": 3}).scorer()
        return sorted(map(tuple, forecast.recursive_forecast(forecast.history_state(feats, CUTOFF), CUTOFF, scorer, 8).collect()))

    assert run(inp.coded_panel, 3) == run(changed, 7)


def test_a_fit_takes_few_jobs_and_uses_every_share_of_the_rows(spark, sf_dir, monkeypatch):
    inp = RetailInputs(spark, sf_dir)
    rows = inp.training.filter(F.col("week_start") <= F.lit(CUTOFF)).checkpoint()
    monkeypatch.setattr(model, "SHARE_ROWS", rows.count() // 3)
    spark.sparkContext.setJobGroup("fit", "one fit")
    try:
        fitted = fit_demand_model(rows, inp.num_categories, {"maxIter": 30})
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit")) < 10
    assert len(fitted.shares) > 1 and fitted.training_rows == rows.count()
    scored = fitted.scorer()(rows).agg(F.sum(F.abs(F.col("prediction") - F.col("units_sold"))), F.sum(F.abs(F.col("roll52") - F.col("units_sold")))).first()
    assert scored[0] < scored[1]
