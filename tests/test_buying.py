"""Running totals over ranges, orders in whole packs and stock classes on hand-worked cases."""

from __future__ import annotations

import datetime as dt
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import buying

RISK = "sku_id string, action string, forecast_8w_units double, safety_stock double, reorder_point double, stock_on_hand double, cost_price double, sales_at_risk double"
MONDAY = dt.date(2024, 1, 1)


@pytest.fixture
def many_ranges(spark):
    """Keep small ranges apart, as large ones would be."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_running_totals_go_on_from_range_to_range(spark, many_ranges):
    chooser = random.Random(1)
    rows = sorted(((float(chooser.randrange(9)), f"k{i:03}") for i in range(500)), key=lambda r: (-r[0], r[1]))
    before = [0.0, *accumulate(r[0] for r in rows)]
    shuffled = spark.createDataFrame(chooser.sample(rows, len(rows)), "x double, id string").repartition(5)
    got = buying.with_running_total(shuffled, [F.desc("x"), F.asc("id")], "x")
    assert got.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(map(tuple, got.select("position", "id", "x", "before").collect())) == [(i + 1, k, x, before[i]) for i, (x, k) in enumerate(rows)]


def test_orders_fill_whole_packs(spark):
    risk = spark.createDataFrame([
        ("a", "Reorder now", 10.5, 2.0, 5.0, 0.0, 2.0, 50.0),   # 12.5 units in packs of 6: 3 packs
        ("b", "Reorder now", 1.0, 0.0, 24.0, -12.0, 1.0, 70.0),  # up to the reorder point, from a negative stock: 36 units
        ("c", "Reorder now", 3.0, -2.0, 0.0, 2.0, 9.0, 50.0),   # a negative safety stock leaves nothing to order
        ("d", "Healthy", 99.0, 0.0, 0.0, 0.0, 1.0, 99.0)], RISK)
    master = spark.createDataFrame([("a", 6), ("a", 6), ("b", None), ("c", 0), ("d", 1)], "sku_id string, pack_size int")
    got = sorted(map(tuple, buying.order_plan(risk, master).collect()), key=lambda r: r[1])
    assert got == [("b", 1, 36, 36, 36.0, 70.0, 36.0), ("a", 2, 3, 18, 36.0, 50.0, 72.0), ("c", 3, 0, 0, 0.0, 50.0, 72.0)]
    assert buying.order_plan(risk.limit(0), master).count() == 0


@pytest.mark.parametrize("scale", [1.0, 0.0])
def test_classes_by_revenue_and_steadiness(spark, scale):
    week = lambda k: MONDAY + dt.timedelta(7 * k)
    sold = {"a": (85.0, 85.0), "b": (5.0, 15.0), "c": (0.0, 10.0), "d": (0.0, 0.0)}
    panel = spark.createDataFrame([(week(k), s, u * scale, u * scale) for s, units in sold.items() for k, u in enumerate((999.0, *units))],
                                  "week_start date, sku_id string, units_sold double, revenue double")
    inputs = spark.createDataFrame([(s, -2.0, 3.0) for s in sold], "sku_id string, stock_on_hand double, cost_price double")
    got = {r["sku_id"]: (r["abc_class"], r["demand_cv"], r["xyz_class"], r["stock_value"]) for r in buying.stock_classes(panel, inputs, week(2), weeks=2).collect()}
    if scale:
        assert got == {"a": ("A", 0.0, "X", -6.0), "b": ("B", 0.5, "X", -6.0), "c": ("C", 1.0, "Y", -6.0), "d": ("C", None, "Z", -6.0)}
    else:
        assert set(got.values()) == {("C", None, "Z", -6.0)}
