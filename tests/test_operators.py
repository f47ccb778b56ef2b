"""Hand-worked cases and invariants for the operators, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.operators import backtest, cleaning, forecast, panel, risk, rollups
from shelfcast.plans import on_tables as Q
from tests.conftest import data_root

SALES_SCHEMA = ("date timestamp_ntz, receipt_id string, store_id string, sku_id string, "
                "customer_id string, quantity string, unit_price double, total_value double, "
                "discount_pct double, promo_id string, loaded_at timestamp_ntz")


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def dirty_sales(spark):
    """Made-up till lines covering every cleaning rule."""
    d, l1, l2 = _ts("2025-08-10 13:00:00"), _ts("2025-08-11 02:00:00"), _ts("2025-08-12 02:00:00")
    rows = [
        (d, "R1", "ST01", "SKU1", "C1", "2", 5.0, 10.0, 0.0, None, l1),        # kept
        (d, "R1", "ST01", "SKU1", "C1", "2.0", 5.0, 10.0, 0.0, None, l2),      # same line, later copy
        (d, "R1", "ST01", "SKU1", "C1", "2", 5.0, 10.0, 0.0, None, l2),        # exact later copy
        (d, "R2", "ST02", "SKU1", None, "3", None, 12.0, None, "PRM1", l1),    # walk-in, no price
        (d, "R3", "ST02", "SKU1", "C2", "abc", 4.0, 8.0, 0.0, None, l1),       # not a number
        (d, "R4", "ST02", "SKU1", "C2", "NaN", 4.0, 8.0, 0.0, None, l1),       # not a number
        (d, "R5", "ST02", "SKU1", "C2", "", 4.0, 8.0, 0.0, None, l1),          # empty text
        (None, "R6", "ST02", "SKU1", "C2", "1", 4.0, 4.0, 0.0, None, l1),      # no date
        (d, "R7", "ST02", "SKU1", "C2", "-1", 4.0, -4.0, 0.0, None, l1),       # return
        (d, "R8", "ST02", "SKU1", "C2", "0", 4.0, 0.0, 0.0, None, l1),         # zero quantity
        (d, "R9", "ST02", "SKU1", "C2", "1", 4.0, -4.0, 0.0, None, l1),        # negative value
        (d, "R10", "ST02", "sku1 ", "C3", "1", 4.0, 0.0, 0.0, None, l1),       # free item, odd key
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_clean_sales_rules(spark):
    sales = dirty_sales(spark)
    clean = cleaning.clean_sales(sales).collect()
    assert sorted(r["receipt_id"] for r in clean) == ["R1", "R10", "R2"]
    r2 = next(r for r in clean if r["receipt_id"] == "R2")
    assert r2["discount_pct"] == 0.0 and r2["unit_price"] is None and r2["promo_flag"] == 1
    assert all(r["week_start"] == dt.date(2025, 8, 4) for r in clean)
    r10 = next(r for r in clean if r["receipt_id"] == "R10")
    assert r10["sku_id"] == "sku1 "


def test_sales_rejects_reasons_and_law(spark):
    sales = dirty_sales(spark)
    rejects = cleaning.sales_rejects(sales).collect()
    reasons = sorted((r["receipt_id"], r["reason"]) for r in rejects)
    assert reasons == sorted([
        ("R1", "duplicate"), ("R1", "duplicate"),
        ("R3", "incomplete"), ("R4", "incomplete"), ("R5", "incomplete"), ("R6", "incomplete"),
        ("R7", "not_positive_quantity"), ("R8", "not_positive_quantity"), ("R9", "negative_value"),
    ])
    # The first copy to land goes on; the later ones are the duplicates.
    dup_texts = sorted(r["quantity"] for r in rejects if r["reason"] == "duplicate")
    assert dup_texts == ["2", "2.0"]
    assert cleaning.clean_sales(sales).count() + len(rejects) == sales.count()


def test_weekly_distinct_counts_shuffle_each_line_once(spark):
    day, landed = _ts("2025-01-06 10:00:00"), _ts("2025-01-07 01:00:00")
    keys = [("R1", "C1", "ST1"), ("R1", "C2", None), ("R2", None, "ST1"), (None, "C1", "ST2"), ("R1", "C1", "ST2")]
    clean = cleaning.clean_sales(spark.createDataFrame(
        [(day, receipt, store, "SKU1", customer, "1", 1.0, 1.0, 0.0, None, landed) for receipt, customer, store in keys], SALES_SCHEMA))
    weekly = rollups.weekly_sku_demand(clean)
    row = weekly.first()
    assert (row["units_sold"], row["transactions"], row["customers"], row["stores"]) == (5.0, 2, 2, 2)

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert shuffles(weekly) == shuffles(clean) + 1


def test_hot_copy_group_is_regenerated_in_chunks(spark):
    line = (_ts("2025-01-06 10:00:00"), "R1", "ST01", "SKU1", "C1", "1", 1.0, 1.0, 0.0, None,
            _ts("2025-01-07 01:00:00"))
    sales = spark.createDataFrame([line] * 2500, SALES_SCHEMA)
    rejects = cleaning.sales_rejects(sales, chunk_rows=100)
    assert rejects.filter(F.col("reason") == "duplicate").count() == 2499


def test_weekly_units_are_conserved(spark, sf_dir):
    clean = Q.clean_sales(spark, sf_dir)
    weekly = rollups.weekly_sku_demand(clean)
    a = clean.agg(F.sum("quantity")).first()[0]
    b = weekly.agg(F.sum("units_sold")).first()[0]
    assert a == pytest.approx(b, rel=1e-12)


def test_weekly_does_not_depend_on_partitioning(spark, sf_dir):
    clean = Q.clean_sales(spark, sf_dir)
    one = rollups.weekly_sku_demand(clean.coalesce(1)).orderBy("week_start", "sku_id").collect()
    many = rollups.weekly_sku_demand(clean.repartition(13)).orderBy("week_start", "sku_id").collect()
    assert [r[:2] + r[7:] for r in one] == [r[:2] + r[7:] for r in many]
    for a, b in zip(one, many):
        assert a["units_sold"] == pytest.approx(b["units_sold"], rel=1e-12)
        assert a["revenue"] == pytest.approx(b["revenue"], rel=1e-12)


def test_week_rules(spark):
    df = spark.createDataFrame([(dt.date(2025, 8, 10),), (dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)],
                               "d date")
    got = df.select(cleaning.week_start(F.col("d")).alias("w"), F.weekofyear("d").alias("iso")).collect()
    assert got[0]["w"] == dt.date(2025, 8, 4)
    assert got[1]["iso"] == 53 and got[2]["iso"] == 1


def _series_panel(spark, values_by_sku):
    start = dt.date(2020, 1, 6)
    rows = []
    for sku, values in values_by_sku.items():
        for i, v in enumerate(values):
            rows.append((start + dt.timedelta(days=7 * i), sku, float(v), float(v), "Cat", 0))
    df = spark.createDataFrame(
        rows, "week_start date, sku_id string, units_sold double, revenue double, "
              "category string, category_code int")
    return df.repartition("sku_id")


def test_lags_and_rolling_means_example(spark):
    p = _series_panel(spark, {"A": range(1, 61), "B": [100.0] * 60})
    feats = panel.feature_panel(p)
    week53 = feats.filter((F.col("sku_id") == "A")
                          & (F.col("week_start") == dt.date(2020, 1, 6) + dt.timedelta(days=7 * 52))).first()
    assert [week53[f"lag{k}"] for k in S.LAGS] == [52, 51, 49, 40, 27, 1]
    assert (week53["roll4"], week53["roll13"], week53["roll52"]) == (50.5, 46.0, 26.5)
    training = panel.training_frame(feats)
    assert training.filter(F.col("sku_id") == "A").count() == 8
    assert training.filter(F.col("sku_id") == "B").agg(F.max("lag1")).first()[0] == 100.0


def test_short_history_step_features_and_fixed_recursion(spark):
    state = spark.createDataFrame([("A", 0, [2.0, 4.0, 6.0]), ("E", -1, [])],
                                  "sku_id string, category_code int, history array<double>")
    cut = dt.date(2025, 1, 6)
    feats = {r["sku_id"]: r for r in forecast.step_features(state, cut).collect()}
    a = feats["A"]
    assert [a[f"lag{k}"] for k in S.LAGS] == [6, 4, 0, 0, 0, 0]
    assert (a["roll4"], a["roll13"], a["roll52"]) == (4.0, 4.0, 4.0)
    assert feats["E"]["roll4"] == 0.0 and feats["E"]["lag1"] == 0.0
    fc = forecast.recursive_forecast(state, cut, forecast.fixed_weight_scorer(), horizon=2)
    preds = [r["prediction"] for r in fc.filter(F.col("sku_id") == "A").orderBy("week_start").collect()]
    assert preds == [3.5, 2.8125]


def test_stepwise_recursion_matches_expression_recursion(spark):
    state = spark.createDataFrame([("A", 0, [float(x) for x in range(1, 60)]), ("B", 1, [5.0, 0.0, 7.0])],
                                  "sku_id string, category_code int, history array<double>")
    cut = dt.date(2025, 1, 6)
    scorer = forecast.fixed_weight_scorer()

    def as_frame_scorer(df):
        return df.withColumn("prediction", scorer.expression({c: F.col(c) for c in df.columns}))

    fast = forecast.recursive_forecast(state, cut, scorer, 8).orderBy("sku_id", "week_start").collect()
    slow = forecast.recursive_forecast(state, cut, as_frame_scorer, 8).orderBy("sku_id", "week_start").collect()
    assert [tuple(r) for r in fast] == [tuple(r) for r in slow]


def test_step_features_equal_training_features_with_full_history(spark):
    p = _series_panel(spark, {"A": [float((i * 7) % 11) for i in range(70)]})
    feats = panel.feature_panel(p)
    cut = dt.date(2020, 1, 6) + dt.timedelta(days=7 * 60)
    state = forecast.history_state(feats, cut)
    step = forecast.step_features(state, cut).first()
    row = feats.filter(F.col("week_start") == cut + dt.timedelta(days=7)).first()
    for f in S.FEATURES:
        assert step[f] == pytest.approx(row[f], rel=1e-12), f


def test_wape_and_mae_example(spark):
    df = spark.createDataFrame([(10.0, 8.0, "x"), (0.0, 1.0, "x"), (30.0, 33.0, "x"), (0.0, 2.0, "z")],
                               "units_sold double, naive52 double, sku_id string")
    by = {r["sku_id"]: r for r in backtest.forecast_error_by_sku(df).collect()}
    assert by["x"]["naive_wape"] == pytest.approx(0.15)
    assert by["x"]["naive_mae"] == pytest.approx(2.0)
    assert by["z"]["naive_wape"] is None


RISK_CASES = [
    # f, h, rp, ss, gap, excess, risk %, action, sales at risk, capital locked
    (100, 40, 20, 10, 60, 0, 100, "Reorder now", 300, 0),
    (45, 50, 60, 10, 0, 0, 90, "Reorder now", 0, 0),
    (20, 100, 30, 10, 0, 70, 20, "Markdown / clear", 0, 210),
    (20, 100, 150, 10, 0, 70, 20, "Watch / volatile", 0, 210),
    (40, 50, 50, 10, 0, 0, 80, "Healthy", 0, 0),
    (50, 50, 50, 0, 0, 0, 100, "Healthy", 0, 0),
    (0.5, None, None, None, 0.5, 0, 50, "Reorder now", 2.5, 0),
    (0, None, None, None, 0, 0, 0, "Healthy", 0, 0),
]


def test_risk_rules_hand_worked(spark):
    fc_rows, inv_rows = [], []
    for i, (f, h, rp, ss, *_rest) in enumerate(RISK_CASES):
        fc_rows.append((dt.date(2026, 1, 5), f"S{i}", float(f)))
        if h is not None:
            inv_rows.append(("ST01", f"S{i}", h, rp, ss))
    fc = spark.createDataFrame(fc_rows, "week_start date, sku_id string, prediction double")
    inv = spark.createDataFrame(inv_rows, "store_id string, sku_id string, stock_on_hand bigint, "
                                          "reorder_point bigint, safety_stock bigint")
    master = spark.createDataFrame([(f"S{i}", f"n{i}", "C", 5.0, 3.0) for i in range(len(RISK_CASES))],
                                   "sku_id string, sku_name string, category string, unit_price double, "
                                   "cost_price double")
    flags = spark.createDataFrame([("S0", "STOCKOUT_RISK"), ("S0", "SLOW_MOVER "), ("S1", "SLOW_MOVER")],
                                  "sku_id string, flag string")
    scored = {r["sku_id"]: r for r in
              risk.sku_risk_scoring(fc, rollups.inventory_by_sku(inv), master, flags).collect()}
    for i, (f, h, rp, ss, gap, excess, pct, action, sar, cap) in enumerate(RISK_CASES):
        r = scored[f"S{i}"]
        assert (r["stockout_gap_units"], r["overstock_excess_units"], r["stockout_risk_pct"]) == \
            pytest.approx((gap, excess, pct)), i
        assert r["action"] == action, i
        assert (r["sales_at_risk"], r["capital_locked"]) == pytest.approx((sar, cap)), i
    assert scored["S0"]["risk_flag_source"] == 1 and scored["S0"]["slow_mover_flag"] == 0
    assert scored["S1"]["slow_mover_flag"] == 1
    assert scored["S6"]["stores"] is None


def test_risk_invariants(spark, sf_dir):
    scored = Q.sku_risk_scoring(spark, sf_dir)
    skus = Q.dense_panel(spark, sf_dir).select("sku_id").distinct().count()
    impact = Q.impact_summary(spark, sf_dir).first()
    assert scored.count() == skus
    assert (impact["reorder_now_skus"] + impact["markdown_clear_skus"] + impact["watch_skus"]
            + impact["healthy_skus"]) == skus


def test_panel_and_forecast_shapes(spark, sf_dir):
    panel_df = Q.dense_panel(spark, sf_dir)
    weeks = Q.week_calendar(spark, sf_dir).count()
    skus = panel_df.select("sku_id").distinct().count()
    assert panel_df.count() == weeks * skus
    fc = Q.fixed_weight_recursive_forecast(spark, sf_dir)
    assert fc.count() == 8 * skus
    assert fc.filter(F.col("prediction") < 0).count() == 0


def test_naive_backtest_fold_rows(spark, sf_dir):
    preds = Q.naive_backtest_predictions(spark, sf_dir)
    skus = Q.dense_panel(spark, sf_dir).select("sku_id").distinct().count()
    counts = {r["fold_cutoff"]: r["count"] for r in preds.groupBy("fold_cutoff").count().collect()}
    assert set(counts) == {dt.date(2025, 8, 4), dt.date(2025, 10, 6), dt.date(2025, 11, 3)}
    assert all(c == 8 * skus for c in counts.values())
    assert preds.filter(F.col("week_start") <= F.col("fold_cutoff")).count() == 0


def test_input_check_reports_every_table(spark, sf_dir):
    rows = {r["table_name"]: r for r in Q.input_check(spark, sf_dir).collect()}
    assert set(rows) == set(S.REQUIRED_TABLES)
    assert all(r["present"] and r["missing_columns"] == [] for r in rows.values())
    missing = {r["table_name"]: r for r in Q.input_check(spark, str(data_root())).collect()}
    assert not missing["sales_transactions"]["present"]
    assert missing["sku_master"]["missing_columns"] == list(S.REQUIRED_COLUMNS["sku_master"])


def test_approximate_distinct_counts_within_bounds(spark, sf_dir):
    exact = {(r["week_start"], r["sku_id"]): r for r in Q.weekly_sku_demand(spark, sf_dir).collect()}
    approx = Q.approx_weekly_sku_demand(spark, sf_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["week_start"], r["sku_id"])]
        assert r["units_sold"] == e["units_sold"] and r["revenue"] == pytest.approx(e["revenue"])
        for c in ("transactions", "customers", "stores"):
            assert abs(r[c] - e[c]) <= 0.10 * e[c] + 1, (c, r[c], e[c])
    trend_exact = {r["week_start"]: r["active_skus"] for r in Q.weekly_trend(spark, sf_dir).collect()}
    for r in Q.approx_weekly_trend(spark, sf_dir).collect():
        assert abs(r["active_skus"] - trend_exact[r["week_start"]]) <= 0.05 * trend_exact[r["week_start"]] + 1


def test_approximate_counts_keep_no_full_sketch_for_small_groups(spark):
    clean = spark.createDataFrame(
        [(dt.date(2025, 1, 6), "a", 1.0, 2.0, 2.0, 0.0, 0, receipt, customer, "s1")
         for receipt, customer in (("r1", None), ("r2", ""), ("r2", "c"), ("", None))],
        "week_start date, sku_id string, quantity double, total_value double, unit_price double, discount_pct double,"
        " promo_flag int, receipt_id string, customer_id string, store_id string")
    found = rollups.approx_weekly_sku_demand(clean)
    row = found.first()
    assert (row["transactions"], row["customers"], row["stores"]) == (3, 2, 1)
    # approx_count_distinct holds some 6 KB per count and group from the first value on.
    assert "approx_count_distinct" not in found._jdf.queryExecution().toString()
