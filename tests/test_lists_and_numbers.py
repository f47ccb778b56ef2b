"""List queries keep their order; only finite decimal numbers are numbers."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import columns
from shelfcast.functions.columns import number_key, parsed_number
from shelfcast.operators import rollups, views


def test_lists_come_in_code_point_order(spark):
    rows = spark.createDataFrame([("b", "S2"), ("a ", "S10"), (None, "S1"), ("B", "S2"), ("a", "s1")], "category string, sku_id string")
    assert [r[0] for r in views.category_list(rows.repartition(4)).collect()] == ["B", "a", "a ", "b"]
    assert [r[0] for r in views.sku_list(rows.repartition(4)).collect()] == ["S1", "S10", "S2", "s1"]


def test_series_come_in_week_order(spark):
    recent = spark.createDataFrame([("S1", "2025-01-13", 3.0), ("S1", "2025-01-06", 2.0)], "sku_id string, week_start string, units_sold double")
    ahead = spark.createDataFrame([("S1", "2025-01-27", 5.0), ("S1", "2025-01-20", 4.0)], "sku_id string, week_start string, prediction double")
    assert [r["units"] for r in views.sku_series(recent, ahead).collect()] == [2.0, 3.0, 4.0, 5.0]


def test_numbers(spark):
    texts = ["3", "3.0", "+.5", "3\n", "9" * 400, "-0", "0", "abc", "NaN", "inf", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parsed_number(F.col("t")), number_key(F.col("t"))).collect()
    assert [r[0] for r in rows] == [3.0, 3.0, 0.5, None, None, 0.0, 0.0, None, None, None, None, None]
    assert rows[0][1] == rows[1][1] and rows[5][1] == rows[6][1]


def test_weekly_demand_is_equal_bit_for_bit_in_any_order(spark):
    chooser = random.Random(5)
    rows = [(dt.date(2024, 1, 1), f"sku{i % 3}", chooser.choice((0.1, 0.7, 1e-9, 3.3, 1e9 + 0.1)), chooser.uniform(0, 99), chooser.choice((None, 19.99)), 0.15, i % 2, f"r{i}", None, "s")
            for i in range(3000)]
    schema = "week_start date, sku_id string, quantity double, total_value double, unit_price double, discount_pct double, promo_flag int, receipt_id string, customer_id string, store_id string"
    results = set()
    for parts in (1, 3, 7):
        chooser.shuffle(rows)
        results.add(tuple(sorted(map(tuple, rollups.weekly_sku_demand(spark.createDataFrame(rows, schema).repartition(parts)).collect()))))
    assert len(results) == 1
    for week in results.pop():
        lines = [r for r in rows if r[1] == week[1]]
        assert week[2:5] == pytest.approx((math.fsum(r[2] for r in lines), math.fsum(r[3] for r in lines), 19.99), rel=1e-15)


def test_steady_sums_of_odd_values(spark):
    total = lambda *values: spark.createDataFrame([(v,) for v in values], "x double").agg(columns.steady_sum(F.col("x")), columns.steady_mean(F.col("x"))).first()
    assert tuple(total(None, None)) == (None, None)
    assert tuple(total(None, 2.5, -1.5)) == (1.0, 0.5)
    assert tuple(total(1e306, 1.0)) == (1e306, 5e305)
    assert total(math.inf, 1.0)[0] == math.inf and math.isnan(total(math.nan, 1.0)[0])
