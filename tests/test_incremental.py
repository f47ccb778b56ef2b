"""The landed-sales store, the streaming job and the stage jobs' re-run behaviour."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, rollups
from shelfcast.plans import jobs
from shelfcast.plans.context import RetailInputs
from shelfcast.plans.on_tables import naive_forecast_for
from shelfcast.sources import outputs as O
from shelfcast.streaming import jobs as stream_jobs
from shelfcast.streaming.store import LandedSalesStore
from tests.conftest import assert_same_rows, data_root, rows_of_spark
from tests.test_operators import SALES_SCHEMA, dirty_sales


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="shelfcast-test-")


def _batches(spark):
    """Made-up landed lines in three batches: copies across batches, a late line, bad lines."""
    sales = dirty_sales(spark).collect()
    late = (dt.datetime(2025, 6, 3, 9), "R20", "ST03", "SKU2", "C9", "4", 2.0, 8.0, 0.0, None,
            dt.datetime(2025, 8, 20, 2))
    copy_of_first = tuple(sales[0])[:-1] + (dt.datetime(2025, 9, 1, 2),)
    b0 = [tuple(r) for r in sales[:6]]
    b1 = [tuple(r) for r in sales[6:]] + [late]
    b2 = [copy_of_first, late]
    return [spark.createDataFrame(b, SALES_SCHEMA) for b in (b0, b1, b2)]


def test_store_merges_match_batch_results_and_are_idempotent(spark):
    batches = _batches(spark)
    store = LandedSalesStore(spark, _scratch())
    for i, b in enumerate(batches):
        assert store.merge(b, i)
    assert not store.merge(batches[1], 1)
    union = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want_weekly = rows_of_spark(rollups.weekly_sku_demand(cleaning.clean_sales(union)))
    assert_same_rows(rows_of_spark(store.weekly()), want_weekly)
    assert_same_rows(rows_of_spark(store.clean_sales()),
                     rows_of_spark(cleaning.clean_sales(union.drop("loaded_at"))))
    assert_same_rows(rows_of_spark(store.rejects()), rows_of_spark(cleaning.sales_rejects(union)))


def test_merge_compares_only_lines_that_may_have_a_copy(spark, monkeypatch):
    # Made-up lines: one comes again in the next batch with a negative zero as its discount.
    def line(receipt, discount):
        return (dt.datetime(2025, 6, 3, 9), receipt, "ST01", "SKU1", None, "2", 2.0, 4.0, discount, None, dt.datetime(2025, 6, 4, 2))

    first = spark.createDataFrame([line("R1", 0.0), line("R2", 0.0)], SALES_SCHEMA)
    second = spark.createDataFrame([line("R1", -0.0), line("R3", 0.0), line("R4", 0.0)], SALES_SCHEMA)
    found, repeated = [], LandedSalesStore._repeated

    def counted(landed, seen):
        found.append(repeated(landed, seen).count())
        return repeated(landed, seen)

    monkeypatch.setattr(LandedSalesStore, "_repeated", staticmethod(counted))
    store = LandedSalesStore(spark, _scratch())
    store.merge(first, 0)
    store.merge(second, 1)
    assert found == [0, 1]
    assert sorted(r["receipt_id"] for r in store.clean_sales().collect()) == ["R1", "R2", "R3", "R4"]
    assert [r["reason"] for r in store.rejects().collect()] == ["duplicate"]


def test_interrupted_merge_leaves_nothing_visible(spark, monkeypatch):
    batches = _batches(spark)
    root = _scratch()
    LandedSalesStore(spark, root).merge(batches[0], 0)
    crashing = LandedSalesStore(spark, root)

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(crashing, "_write_weekly", crash)
    with pytest.raises(RuntimeError):
        crashing.merge(batches[1], 1)
    restarted = LandedSalesStore(spark, root)
    assert restarted.committed_batches() == {0}
    assert restarted.merge(batches[1], 1)
    assert restarted.merge(batches[2], 2)
    union = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert_same_rows(rows_of_spark(restarted.weekly()),
                     rows_of_spark(rollups.weekly_sku_demand(cleaning.clean_sales(union))))
    assert_same_rows(rows_of_spark(restarted.rejects()), rows_of_spark(cleaning.sales_rejects(union)))


def test_stream_over_landed_files(spark):
    batches = _batches(spark)
    work = _scratch()
    for i, b in enumerate(batches):
        b.withColumn("txn_id", F.lit(i).cast("bigint")).coalesce(1).write.parquet(f"{work}/landing/{i}")
    store = stream_jobs.run_sales_stream(spark, f"{work}/landing/*", f"{work}/store", f"{work}/ckpt")
    union = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = rows_of_spark(rollups.weekly_sku_demand(cleaning.clean_sales(union)))
    assert_same_rows(rows_of_spark(store.weekly()), want)
    # A restart finds nothing new and changes nothing.
    again = stream_jobs.run_sales_stream(spark, f"{work}/landing/*", f"{work}/store", f"{work}/ckpt")
    assert_same_rows(rows_of_spark(again.weekly()), want)


def test_daily_upsert_resumes_and_matches(spark):
    sales = _batches(spark)
    union = sales[0].unionByName(sales[1]).unionByName(sales[2])
    root = _scratch()
    first = stream_jobs.weekly_demand_upsert(spark, union, root, days_per_merge=1)
    merged = LandedSalesStore(spark, root).committed_batches()
    again = stream_jobs.weekly_demand_upsert(spark, union, root, days_per_merge=1)
    assert LandedSalesStore(spark, root).committed_batches() == merged
    want = rows_of_spark(rollups.weekly_sku_demand(cleaning.clean_sales(union)))
    assert_same_rows(rows_of_spark(first), want)
    assert_same_rows(rows_of_spark(again), want)


def test_daily_upsert_takes_days_that_land_after_a_part_filled_group(spark):
    sales = _batches(spark)
    root = _scratch()
    union = sales[0].unionByName(sales[1]).unionByName(sales[2])
    early = union.where("loaded_at < timestamp_ntz'2025-08-20 00:00:00'")
    assert 0 < stream_jobs.weekly_demand_upsert(spark, early, root).count()
    assert early.count() < union.count()
    want = rows_of_spark(rollups.weekly_sku_demand(cleaning.clean_sales(union)))
    for _ in range(2):
        assert_same_rows(rows_of_spark(stream_jobs.weekly_demand_upsert(spark, union, root)), want)


def test_stage_outputs_resume_and_csv_round_trip(spark, sf_dir):
    out = _scratch()
    run = O.new_run_id()
    weekly = jobs.demand_ingest_job(spark, sf_dir, out, run)
    first_attempt = O.latest_whole_attempt(spark, out, run, "weekly_sku_demand_clean")
    again = jobs.demand_ingest_job(spark, sf_dir, out, run)
    assert O.latest_whole_attempt(spark, out, run, "weekly_sku_demand_clean") == first_attempt
    assert again.count() == weekly.count()
    written = weekly.select("sku_id", "week_start").collect()
    assert written == sorted(written, key=lambda r: (r["sku_id"], r["week_start"]))

    jobs.exploration_job(spark, out, run)
    jobs.risk_job(spark, sf_dir, out, run, forecast_df=naive_forecast_for(RetailInputs(spark, sf_dir)))
    counts = {r["output"]: r["rows_written"] for r in
              jobs.export_outputs_csv(spark, out, run, f"{out}/csv").collect()}
    assert set(counts) == set(jobs.EXACT_OUTPUTS)
    for name in jobs.EXACT_OUTPUTS:
        parquet = O.read_output(spark, out, run, name)
        back = O.read_output(spark, f"{out}/csv", run, name, fmt="csv", schema=parquet.schema)
        assert counts[name] == parquet.count()
        assert_same_rows(rows_of_spark(back), rows_of_spark(parquet))


def test_csv_keeps_awkward_text_and_nulls(spark):
    # Made-up product names with separators, quotes and line breaks.
    df = spark.createDataFrame([("a,b", 'say "hi"', 1.5), ("line\nbreak", "", None), (None, "x", 2.0)],
                               "name string, note string, v double")
    out, run = _scratch(), O.new_run_id()
    O.write_output(df, out, run, "awkward")
    jobs.export_outputs_csv(spark, out, run, f"{out}/csv", names=("awkward",))
    back = O.read_output(spark, f"{out}/csv", run, "awkward", fmt="csv", schema=df.schema)
    assert_same_rows(rows_of_spark(back), rows_of_spark(df))


def test_refresh_resumes_at_first_incomplete_stage(spark, monkeypatch):
    tables_dir = str(data_root() / "sf0.001")
    out = _scratch()
    real_exploration = jobs.exploration_job

    def stop(*args, **kwargs):
        raise RuntimeError("stopped during exploration")

    monkeypatch.setattr(jobs, "exploration_job", stop)
    # Few trees: this checks the restart plumbing, not the forecast.
    params = {"maxIter": 3}
    with pytest.raises(RuntimeError):
        jobs.end_to_end_refresh(spark, tables_dir, out, model_params=params)
    (run,) = O.list_dirs(spark, out)
    ingest_attempt = O.latest_whole_attempt(spark, out, run, "weekly_sku_demand_clean")
    assert not O.output_complete(spark, out, run, "eda_weekly_trend")

    monkeypatch.setattr(jobs, "exploration_job", real_exploration)
    summary = jobs.end_to_end_refresh(spark, tables_dir, out, model_params=params).first()
    assert O.list_dirs(spark, out) == [run]
    assert O.latest_whole_attempt(spark, out, run, "weekly_sku_demand_clean") == ingest_attempt
    assert all(O.output_complete(spark, out, run, n) for n in jobs.ALL_OUTPUTS)
    skus = RetailInputs(spark, tables_dir).sku_master.select("sku_id").distinct().count()
    assert (summary["reorder_now_skus"] + summary["markdown_clear_skus"] + summary["watch_skus"]
            + summary["healthy_skus"]) == skus
    forecast_rows = O.read_output(spark, out, run, "forecast_next_8_weeks")
    assert forecast_rows.count() == 8 * skus
    assert forecast_rows.filter(F.col("prediction") < 0).count() == 0


def test_ingest_fails_first_naming_every_missing_input(spark, sf_dir):
    folder = _scratch()
    # A made-up master without its category column, and no other tables.
    spark.read.parquet(f"{sf_dir}/sku_master.parquet").drop("category").write.parquet(
        f"{folder}/sku_master.parquet")
    with pytest.raises(FileNotFoundError) as err:
        jobs.demand_ingest_job(spark, folder, _scratch(), O.new_run_id())
    message = str(err.value)
    for name in ("sales_transactions", "inventory_snapshot", "sku_inventory_flags", "store_master",
                 "customer_master", "promotions"):
        assert f"table {name} is missing" in message
    assert "table sku_master lacks column(s) category" in message
