"""The four stage jobs, the end-to-end refresh and the CSV export.

Stages hand results to each other through versioned Parquet outputs (see
``shelfcast.sources.outputs``): every output of a run is written whole or
not at all, nothing is deleted, and a rerun or a resumed refresh only
writes the outputs that have no whole copy yet.

* ``demand_ingest_job``: raw tables -> weekly_sku_demand_clean,
  inventory_by_sku, anomaly_flags, data_quality_report.
* ``exploration_job``: weekly table and flags -> eda_weekly_trend,
  eda_top_20_skus, eda_slow_movers, eda_week_of_year.
* ``forecast_job``: weekly table and product master -> panel and features
  (built once), a three-fold backtest of the boosted-tree model against
  seasonal naive, and the final eight-week forecast.
* ``risk_job``: forecast, stock, master and flags -> sku_risk_scoring,
  risk_action_summary, risk_impact_summary.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.operators import backtest, cleaning, explore, forecast, keys, panel, quality, replenish, risk, rollups, selection
from shelfcast.operators.model import fit_demand_model
from shelfcast.session import shared_dir
from shelfcast.sources import outputs as O
from shelfcast.sources import tables as T

INGEST_OUTPUTS = ("weekly_sku_demand_clean", "inventory_by_sku", "anomaly_flags", "data_quality_report")
EXPLORE_OUTPUTS = ("eda_weekly_trend", "eda_top_20_skus", "eda_slow_movers", "eda_week_of_year")
FORECAST_OUTPUTS = ("forecast_backtest_metrics", "forecast_backtest_predictions", "forecast_next_8_weeks")
RISK_OUTPUTS = ("sku_risk_scoring", "risk_action_summary", "risk_impact_summary")
ALL_OUTPUTS = INGEST_OUTPUTS + EXPLORE_OUTPUTS + FORECAST_OUTPUTS + RISK_OUTPUTS

# Outputs whose every value follows exactly from the inputs (the risk table
# then scored on the seasonal-naive forecast): the ones exported as CSV.
EXACT_OUTPUTS = INGEST_OUTPUTS + EXPLORE_OUTPUTS + RISK_OUTPUTS


def _write(df: DataFrame, outputs_dir: str, run_id: str, name: str, order_by=None) -> None:
    if not O.output_complete(df.sparkSession, outputs_dir, run_id, name):
        O.write_output(df, outputs_dir, run_id, name, order_by=order_by)


def demand_ingest_job(spark: SparkSession, tables_dir: str, outputs_dir: str, run_id: str) -> DataFrame:
    """Ingest stage; returns the weekly SKU demand table as written."""
    T.require_inputs(spark, tables_dir)
    raw_side = {name: T.read_table(spark, tables_dir, name) for name in S.SIDE_TABLES}
    side = {name: cleaning.dedupe_table(table) for name, table in raw_side.items()}
    # Kept, as ordering reads the rows twice: for the bounds of its ranges, then to sort.
    weekly = rollups.weekly_sku_demand(cleaning.clean_sales(T.load_sales(spark, tables_dir))).persist()
    _write(weekly, outputs_dir, run_id, "weekly_sku_demand_clean",
           order_by=[F.col("sku_id").asc(), F.col("week_start").asc()])
    weekly.unpersist()
    _write(rollups.inventory_by_sku(side[S.INVENTORY]), outputs_dir, run_id, "inventory_by_sku")
    _write(side[S.FLAGS].select("sku_id", "flag", "flagged_on"), outputs_dir, run_id, "anomaly_flags")
    _write(quality.data_quality_report(raw_side), outputs_dir, run_id, "data_quality_report")
    return O.read_output(spark, outputs_dir, run_id, "weekly_sku_demand_clean")


def exploration_job(spark: SparkSession, outputs_dir: str, run_id: str) -> DataFrame:
    """Exploration stage over the ingest outputs; returns the weekly trend."""
    weekly = O.read_output(spark, outputs_dir, run_id, "weekly_sku_demand_clean")
    flags = O.read_output(spark, outputs_dir, run_id, "anomaly_flags")
    _write(explore.weekly_trend(weekly), outputs_dir, run_id, "eda_weekly_trend")
    _write(explore.top_skus(weekly, 20), outputs_dir, run_id, "eda_top_20_skus")
    _write(explore.slow_movers(flags, weekly, 13), outputs_dir, run_id, "eda_slow_movers")
    _write(explore.seasonality(weekly), outputs_dir, run_id, "eda_week_of_year")
    return O.read_output(spark, outputs_dir, run_id, "eda_weekly_trend")


def forecast_job(spark: SparkSession, tables_dir: str, outputs_dir: str, run_id: str,
                 cutoffs=backtest.DEFAULT_CUTOFFS, horizon: int = 8,
                 model_params: dict | None = None) -> DataFrame:
    """Forecast stage: backtest per fold and the final forecast; returns the forecast.

    The panel and its features are built once and checkpointed. The four fits
    (one per fold, one on all history) are independent and share the cluster:
    each is a long row of small MLlib jobs.
    """
    shared_dir(spark)
    weekly = O.read_output(spark, outputs_dir, run_id, "weekly_sku_demand_clean")
    sku_master = T.read_table(spark, tables_dir, S.SKU_MASTER)
    features = panel.feature_panel(panel.coded_panel(weekly, sku_master)).checkpoint(eager=True)
    training = panel.training_frame(features)
    num_categories = sku_master.select("category").filter(F.col("category").isNotNull()).distinct().count()

    def scorer_for(cutoff):
        fold_rows = training.filter(F.col("week_start") <= F.lit(cutoff))
        return fit_demand_model(fold_rows, num_categories, model_params).scorer()

    def write_final() -> None:
        if not O.output_complete(spark, outputs_dir, run_id, "forecast_next_8_weeks"):
            model = fit_demand_model(training, num_categories, model_params)
            _write(forecast.final_forecast(features, model.scorer(), horizon), outputs_dir, run_id,
                   "forecast_next_8_weeks")

    with ThreadPoolExecutor(1) as pool:
        final = pool.submit(write_final)
        if not O.output_complete(spark, outputs_dir, run_id, "forecast_backtest_predictions"):
            _write(backtest.backtest_predictions(features, training, scorer_for, cutoffs, horizon),
                   outputs_dir, run_id, "forecast_backtest_predictions")
        preds = O.read_output(spark, outputs_dir, run_id, "forecast_backtest_predictions")
        _write(backtest.model_backtest_metrics(preds, horizon), outputs_dir, run_id,
               "forecast_backtest_metrics")
        final.result()
    return O.read_output(spark, outputs_dir, run_id, "forecast_next_8_weeks")


def risk_job(spark: SparkSession, tables_dir: str, outputs_dir: str, run_id: str,
             forecast_df: DataFrame | None = None) -> DataFrame:
    """Risk stage; returns the SKU risk table as written.

    Scores ``forecast_df`` when given, else the run's forecast_next_8_weeks.
    """
    fc = forecast_df if forecast_df is not None else O.read_output(
        spark, outputs_dir, run_id, "forecast_next_8_weeks")
    stock = rollups.inventory_by_sku(T.read_table(spark, tables_dir, S.INVENTORY))
    sku_master = T.read_table(spark, tables_dir, S.SKU_MASTER)
    flags = T.read_table(spark, tables_dir, S.FLAGS)
    if not O.output_complete(spark, outputs_dir, run_id, "sku_risk_scoring"):
        scored = risk.sku_risk_scoring(fc, stock, sku_master, flags)
        _write(scored, outputs_dir, run_id, "sku_risk_scoring", order_by=risk.risk_order())
    written = O.read_output(spark, outputs_dir, run_id, "sku_risk_scoring")
    _write(risk.action_summary(written), outputs_dir, run_id, "risk_action_summary")
    _write(risk.impact_summary(written), outputs_dir, run_id, "risk_impact_summary")
    return written


def _stage_done(spark: SparkSession, outputs_dir: str, run_id: str, names) -> bool:
    return all(O.output_complete(spark, outputs_dir, run_id, n) for n in names)


def store_transfer_job(spark: SparkSession, tables_dir: str, outputs_dir: str, run_id: str) -> DataFrame:
    """Plan transfers of spare stock between stores; returns store_transfers and writes what is left as units_to_buy."""
    clean = cleaning.clean_sales(T.load_sales(spark, tables_dir))
    if not O.output_complete(spark, outputs_dir, run_id, "store_balance"):
        latest = clean.agg(F.max("week_start")).first()[0]
        balance = replenish.store_balance(clean, *(T.read_table(spark, tables_dir, name) for name in (S.INVENTORY, S.SKU_MASTER, S.STORE_MASTER)),
                                          latest_week=latest or "1970-01-05")
        _write(balance, outputs_dir, run_id, "store_balance")
    balance = O.read_output(spark, outputs_dir, run_id, "store_balance")
    _write(replenish.store_transfers(balance), outputs_dir, run_id, "store_transfers")
    transfers = O.read_output(spark, outputs_dir, run_id, "store_transfers")
    _write(replenish.units_to_buy(balance, transfers), outputs_dir, run_id, "units_to_buy")
    return transfers


def key_repair_job(spark: SparkSession, tables_dir: str, outputs_dir: str, run_id: str) -> DataFrame:
    """List keys that no master has, with the master key each stands for, and write the tables with those repaired.

    Repaired are the sales, stock and flag tables, under their own names.
    """
    tables = {name: T.read_table(spark, tables_dir, name) for name in keys.REPAIRED_KEYS}
    masters = {"sku_id": T.read_table(spark, tables_dir, S.SKU_MASTER), "store_id": T.read_table(spark, tables_dir, S.STORE_MASTER)}
    _write(keys.unknown_keys(tables, masters), outputs_dir, run_id, "unknown_keys")
    # The list as written has a known size: where it is small, the large tables need no shuffle.
    found = O.read_output(spark, outputs_dir, run_id, "unknown_keys")
    for name, table in tables.items():
        _write(keys.repair_keys(table, name, found), outputs_dir, run_id, name)
    return found


def forecast_selection_job(spark: SparkSession, tables_dir: str, outputs_dir: str, run_id: str,
                           model_params: dict | None = None) -> DataFrame:
    """Forecast every SKU by the method with its least backtest error; returns selected_forecast.

    Takes the model's backtest and forecast from ``forecast_job`` of the same
    run, so each model is fitted once.
    """
    if not O.output_complete(spark, outputs_dir, run_id, "weekly_sku_demand_clean"):
        weekly = rollups.weekly_sku_demand(cleaning.clean_sales(T.load_sales(spark, tables_dir)))
        _write(weekly, outputs_dir, run_id, "weekly_sku_demand_clean")
    model_forecast = forecast_job(spark, tables_dir, outputs_dir, run_id, model_params=model_params)
    sku_master = T.read_table(spark, tables_dir, S.SKU_MASTER)
    weekly = O.read_output(spark, outputs_dir, run_id, "weekly_sku_demand_clean")
    features = panel.feature_panel(panel.coded_panel(weekly, sku_master)).checkpoint(eager=True)
    fixed = forecast.fixed_weight_scorer()
    errors = selection.method_errors(
        sku_master, O.read_output(spark, outputs_dir, run_id, "forecast_backtest_predictions"),
        backtest.backtest_predictions(features, panel.training_frame(features), lambda cutoff: fixed))
    latest = features.agg(F.max("week_start")).first()[0]
    state = forecast.history_state(features, latest)
    forecasts = {"seasonal_naive": forecast.seasonal_naive_forecast(state, latest), "fixed_weight": forecast.recursive_forecast(state, latest, fixed), "model": model_forecast}
    _write(selection.selected_forecast(errors.checkpoint(eager=True), forecasts), outputs_dir, run_id, "selected_forecast")
    return O.read_output(spark, outputs_dir, run_id, "selected_forecast")


REFRESH_PREFIX = "refresh-"


def end_to_end_refresh(spark: SparkSession, tables_dir: str, outputs_dir: str,
                       model_params: dict | None = None) -> DataFrame:
    """Run ingest, exploration, forecast and risk in order; returns the impact summary.

    A refresh that stopped part-way is resumed: its run id is reused and
    each stage whose outputs are all whole is skipped, so the resumed run
    ends with the same fourteen outputs as an uninterrupted one.
    """
    run_id = O.open_run(spark, outputs_dir, REFRESH_PREFIX)
    if not _stage_done(spark, outputs_dir, run_id, INGEST_OUTPUTS):
        demand_ingest_job(spark, tables_dir, outputs_dir, run_id)
    if not _stage_done(spark, outputs_dir, run_id, EXPLORE_OUTPUTS):
        exploration_job(spark, outputs_dir, run_id)
    if not _stage_done(spark, outputs_dir, run_id, FORECAST_OUTPUTS):
        forecast_job(spark, tables_dir, outputs_dir, run_id, model_params=model_params)
    if not _stage_done(spark, outputs_dir, run_id, RISK_OUTPUTS):
        risk_job(spark, tables_dir, outputs_dir, run_id)
    summary = O.read_output(spark, outputs_dir, run_id, "risk_impact_summary")
    O.close_run(spark, outputs_dir, run_id)
    return summary


def export_outputs_csv(spark: SparkSession, outputs_dir: str, run_id: str, csv_dir: str,
                       names=EXACT_OUTPUTS) -> DataFrame:
    """Write each present output of a run as headed CSV; returns (output, rows_written).

    Each CSV is a new attempt folder of part files with a header line and no
    index column; quotes are escaped by doubling, so commas, quotes and line
    breaks in text survive, and NULL is written as an empty unquoted field
    (an empty string as a quoted one). Rows written are counted by reading
    the files back.
    """
    counts = []
    for name in names:
        if not O.output_complete(spark, outputs_dir, run_id, name):
            continue
        df = O.read_output(spark, outputs_dir, run_id, name)
        O.write_output(df, csv_dir, run_id, name, fmt="csv")
        back = O.read_output(spark, csv_dir, run_id, name, fmt="csv", schema=df.schema)
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "output string, rows_written bigint")
