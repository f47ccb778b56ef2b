"""Each query as a function of (spark, tables_dir) with its default parameters.

``tables_dir`` is a folder holding the retail input tables (one
``<name>.parquet`` or ``<name>.csv`` each). Every function reads what it
needs from there, runs the operators over the whole tables and returns
the result as a DataFrame; the stage jobs and the end-to-end refresh also
write their outputs under the shared folder.

Exact queries that need a forecast use the seasonal-naive forecast after
the latest week, which is reproducible without a learner; the
``model_*`` queries and the stage jobs use the boosted-tree model.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.operators import backtest, buying, cleaning, explore, forecast, panel, promotions, quality, replenish, risk, rollups, selection, views
from shelfcast.operators.model import fit_demand_model as fit_model
from shelfcast.plans import jobs
from shelfcast.plans.context import RetailInputs
from shelfcast.session import new_work_dir, shared_dir
from shelfcast.sources import outputs as O
from shelfcast.sources import tables as T

# Category and SKU used by the single-view queries when none is given.
DEFAULT_VIEW_CATEGORY = "Snacks"


# ---------------------------------------------------------------- ingest


def input_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.input_check(spark, tables_dir)


def load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.load_sales(spark, tables_dir)


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RetailInputs(spark, tables_dir).clean()


def sales_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected sales lines, written to a quarantine table and read back."""
    out, run = _fresh_run(spark, "rejects")
    O.write_output(cleaning.sales_rejects(T.load_sales(spark, tables_dir, with_loaded_at=True)), out, run, "sales_rejects")
    return O.read_output(spark, out, run, "sales_rejects")


def weekly_sku_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.weekly_sku_demand(RetailInputs(spark, tables_dir).clean())


def store_weekly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.store_weekly_demand(RetailInputs(spark, tables_dir).clean())


def approx_weekly_sku_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.approx_weekly_sku_demand(RetailInputs(spark, tables_dir).clean())


def inventory_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RetailInputs(spark, tables_dir).stock


def anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.anomaly_flags(RetailInputs(spark, tables_dir).flags)


def sales_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    masters = {"sku_id": inp.sku_master, "store_id": inp.table(S.STORE_MASTER),
               "customer_id": inp.table(S.CUSTOMER_MASTER), "promo_id": inp.table(S.PROMOTIONS)}
    return quality.sales_orphan_keys(spark, inp.clean(), masters)


def late_sales_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_sales_by_week(RetailInputs(spark, tables_dir).clean(with_loaded_at=True))


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile_tables(RetailInputs(spark, tables_dir).side_tables())


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return quality.orphan_keys(inp.inventory, inp.table(S.FLAGS), inp.sku_master,
                               inp.table(S.STORE_MASTER))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_report(RetailInputs(spark, tables_dir).side_tables())


# ---------------------------------------------------------------- exploration


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.weekly_trend(RetailInputs(spark, tables_dir).weekly_totals)


def approx_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.approx_weekly_trend(RetailInputs(spark, tables_dir).weekly_totals)


def top_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.top_skus(RetailInputs(spark, tables_dir).weekly_totals, 20)


def recent_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.recent_weeks(RetailInputs(spark, tables_dir).weekly, 13)


def recent_sku_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.recent_sku_demand(RetailInputs(spark, tables_dir).weekly_totals, 13)


def slow_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return explore.slow_movers(rollups.anomaly_flags(inp.flags), inp.weekly_totals, 13)


def seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.seasonality(RetailInputs(spark, tables_dir).weekly_totals)


# ---------------------------------------------------------------- panel and features


def week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.week_calendar(RetailInputs(spark, tables_dir).weekly_totals)


def dense_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return panel.dense_panel(inp.weekly_totals, inp.sku_master)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.calendar_features(panel.week_calendar(RetailInputs(spark, tables_dir).weekly_totals))


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.category_codes(RetailInputs(spark, tables_dir).sku_master)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.lag_features(RetailInputs(spark, tables_dir).coded_panel)


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.rolling_means(RetailInputs(spark, tables_dir).coded_panel)


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RetailInputs(spark, tables_dir).training.select(*panel.TRAINING_COLUMNS)


def seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.seasonal_naive(RetailInputs(spark, tables_dir).features)


# ---------------------------------------------------------------- forecasting


def history_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return forecast.history_state(inp.coded_panel, inp.latest_week)


def step_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return forecast.step_features(forecast.history_state(inp.coded_panel, inp.latest_week),
                                  inp.latest_week)


def naive_forecast_for(inp: RetailInputs) -> DataFrame:
    """Seasonal-naive forecast of the next eight weeks after the latest week.

    Built from the plain panel: a history needs only each SKU's weekly
    units, not the windowed features.
    """
    state = forecast.history_state(inp.coded_panel, inp.latest_week)
    return forecast.seasonal_naive_forecast(state, inp.latest_week, 8)


def seasonal_naive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return naive_forecast_for(RetailInputs(spark, tables_dir))


def fixed_weight_recursive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    state = forecast.history_state(inp.coded_panel, inp.latest_week)
    return forecast.recursive_forecast(state, inp.latest_week, forecast.fixed_weight_scorer(), 8)


def rolling_origin_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.rolling_origin_splits(RetailInputs(spark, tables_dir).training)


def naive_backtest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.naive_backtest_predictions(RetailInputs(spark, tables_dir).training)


def naive_backtest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.naive_backtest_metrics(naive_backtest_predictions(spark, tables_dir))


def forecast_error_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.forecast_error_by_sku(naive_backtest_predictions(spark, tables_dir))


def fixed_weight_backtest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    scorer = forecast.fixed_weight_scorer()
    preds = backtest.backtest_predictions(inp.features, inp.training, lambda c: scorer)
    return backtest.model_backtest_metrics(preds).select(
        "fold_cutoff", "horizon_weeks", "model_wape", "seasonal_naive_wape", "model_mae", "naive_mae")


def _fold_model_scorer(inp: RetailInputs):
    def for_cutoff(cutoff):
        train = inp.training.filter(F.col("week_start") <= F.lit(cutoff))
        return fit_model(train, inp.num_categories).scorer()
    return for_cutoff


def fit_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the pooled model up to the last backtest cutoff; returns its feature importances."""
    inp = RetailInputs(spark, tables_dir)
    cutoff = forecast.as_date(backtest.DEFAULT_CUTOFFS[-1])
    model = fit_model(inp.training.filter(F.col("week_start") <= F.lit(cutoff)), inp.num_categories)
    rows = [(cutoff, name, imp, sum(len(trees.value) for trees in model.shares), model.training_rows)
            for name, imp in model.importances()]
    return spark.createDataFrame(
        rows, "fold_cutoff date, feature string, importance double, trees int, training_rows bigint")


def model_recursive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    cutoff = forecast.as_date(backtest.DEFAULT_CUTOFFS[-1])
    scorer = _fold_model_scorer(inp)(cutoff)
    return forecast.recursive_forecast(forecast.history_state(inp.features, cutoff), cutoff, scorer, 8)


def model_backtest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return backtest.backtest_predictions(inp.features, inp.training, _fold_model_scorer(inp))


def model_backtest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.model_backtest_metrics(model_backtest_predictions(spark, tables_dir))


def category_forecast_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    preds = backtest.backtest_predictions(inp.features, inp.training, _fold_model_scorer(inp))
    return selection.category_forecast_bias(preds, inp.sku_master)


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_summary(model_backtest_metrics(spark, tables_dir))


# ---------------------------------------------------------------- risk


def _naive_risk(inp: RetailInputs) -> DataFrame:
    return risk.sku_risk_scoring(naive_forecast_for(inp), inp.stock, inp.sku_master, inp.flags)


def forecast_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.forecast_totals(naive_forecast_for(RetailInputs(spark, tables_dir)))


def risk_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return risk.risk_inputs(risk.forecast_totals(naive_forecast_for(inp)), inp.stock, inp.sku_master)


def risk_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_measures(risk_inputs(spark, tables_dir))


def flag_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return risk.flag_membership(risk.forecast_totals(naive_forecast_for(inp)), inp.flags)


def sku_risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _naive_risk(RetailInputs(spark, tables_dir))


def action_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.action_summary(sku_risk_scoring(spark, tables_dir))


def impact_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.impact_summary(sku_risk_scoring(spark, tables_dir))


def top_priority_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.top_priority_skus(sku_risk_scoring(spark, tables_dir), 10)


def flag_action_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.flag_action_crosstab(sku_risk_scoring(spark, tables_dir))


# ---------------------------------------------------------------- planning views


def category_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.category_list(RetailInputs(spark, tables_dir).sku_master)


def risk_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.risk_view(sku_risk_scoring(spark, tables_dir), category=DEFAULT_VIEW_CATEGORY)


def sku_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.sku_list(risk_view(spark, tables_dir))


def view_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.view_kpis(views.risk_view(sku_risk_scoring(spark, tables_dir)))


def category_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.category_kpis(sku_risk_scoring(spark, tables_dir))


def view_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.view_action_counts(risk_view(spark, tables_dir))


def decision_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.decision_list(views.risk_view(sku_risk_scoring(spark, tables_dir)), 50)


def sku_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return views.sku_series(explore.recent_weeks(inp.weekly_totals, 13), naive_forecast_for(inp))


def sku_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    fc = naive_forecast_for(inp)
    scored = risk.sku_risk_scoring(fc, inp.stock, inp.sku_master, inp.flags)
    return views.sku_scorecard(scored, fc)


# ---------------------------------------------------------------- decisions


def promotion_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return promotions.promotion_lift(inp.clean(), inp.table(S.PROMOTIONS))


def safety_stock_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    return replenish.safety_stock_review(inp.coded_panel, inp.stock)


def order_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in whole packs, most urgent first, written as order_plan and read back."""
    out, run = _fresh_run(spark, "orders")
    inp = RetailInputs(spark, tables_dir)
    O.write_output(buying.order_plan(_naive_risk(inp), inp.sku_master), out, run, "order_plan")
    return O.read_output(spark, out, run, "order_plan")


def stock_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = RetailInputs(spark, tables_dir)
    inputs = risk.risk_inputs(risk.forecast_totals(naive_forecast_for(inp)), inp.stock, inp.sku_master)
    return buying.stock_classes(inp.coded_panel, inputs, inp.latest_week)


# ---------------------------------------------------------------- stage jobs
#
# Each job writes its outputs under a folder in the shared folder named by
# spark.checkpoint.dir, and returns its main output read back. The folder's
# name follows from the inputs, so that a job that stopped goes on where it
# was when it is called again; after a whole run the next one starts anew.


def _fresh_run(spark: SparkSession, label: str) -> tuple[str, str]:
    return new_work_dir(spark, label), O.new_run_id()


def _resumable(spark: SparkSession, label: str, tables_dir: str, job: Callable[[str, str], DataFrame]) -> DataFrame:
    """Run ``job(outputs_dir, run_id)``, continuing the run before if that stopped."""
    out = f"{shared_dir(spark)}/{label}-{T.fingerprint(spark, tables_dir)}"
    run = O.open_run(spark, out)
    result = job(out, run)
    O.close_run(spark, out, run)
    return result


def demand_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _resumable(spark, "ingest", tables_dir, lambda out, run: jobs.demand_ingest_job(spark, tables_dir, out, run))


def exploration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    def job(out: str, run: str) -> DataFrame:
        jobs.demand_ingest_job(spark, tables_dir, out, run)
        return jobs.exploration_job(spark, out, run)
    return _resumable(spark, "explore", tables_dir, job)


def forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    def job(out: str, run: str) -> DataFrame:
        jobs.demand_ingest_job(spark, tables_dir, out, run)
        return jobs.forecast_job(spark, tables_dir, out, run)
    return _resumable(spark, "forecast", tables_dir, job)


def risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    def job(out: str, run: str) -> DataFrame:
        jobs.demand_ingest_job(spark, tables_dir, out, run)
        jobs.forecast_job(spark, tables_dir, out, run)
        return jobs.risk_job(spark, tables_dir, out, run)
    return _resumable(spark, "risk", tables_dir, job)


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.end_to_end_refresh(spark, tables_dir, f"{shared_dir(spark)}/refresh-{T.fingerprint(spark, tables_dir)}")


def store_transfer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock transfers between stores that cover the coming eight weeks; the rest is written as units to buy."""
    return _resumable(spark, "transfers", tables_dir, lambda out, run: jobs.store_transfer_job(spark, tables_dir, out, run))


def key_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that no master has, with the master keys they stand for; the repaired tables are written."""
    return _resumable(spark, "keys", tables_dir, lambda out, run: jobs.key_repair_job(spark, tables_dir, out, run))


def forecast_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every SKU's next eight weeks by the method that served it best in the backtest."""
    return _resumable(spark, "selection", tables_dir, lambda out, run: jobs.forecast_selection_job(spark, tables_dir, out, run))


def export_outputs_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact stage outputs (risk scored on the seasonal-naive forecast) as CSV files."""
    out, run = _fresh_run(spark, "export")
    jobs.demand_ingest_job(spark, tables_dir, out, run)
    jobs.exploration_job(spark, out, run)
    jobs.risk_job(spark, tables_dir, out, run, forecast_df=naive_forecast_for(RetailInputs(spark, tables_dir)))
    return jobs.export_outputs_csv(spark, out, run, f"{out}/csv")
