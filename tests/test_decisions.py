"""Transfers, safety stock, promotion lift and key repair on hand-worked and brute-force cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfcast import schemas as S
from shelfcast.operators import keys, promotions, replenish
from shelfcast.plans import on_tables
from shelfcast.sources import outputs as O
from tests.conftest import rows_of_spark

MONDAY = dt.date(2024, 1, 1)
CLEAN = "date timestamp_ntz, store_id string, sku_id string, quantity double, total_value double, promo_id string, week_start date"


def greedy(gaps, spares):
    """Serve stores one after the other, as a planner would with two lists."""
    gaps, spares = (sorted(([-units, store] for store, units in x.items() if units > 0)) for x in (gaps, spares))
    while gaps and spares:
        units = min(-gaps[0][0], -spares[0][0])
        yield spares[0][1], gaps[0][1], units
        gaps[0][0] += units
        spares[0][0] += units
        gaps, spares = gaps[not gaps[0][0]:], spares[not spares[0][0]:]


def test_transfers_equal_serving_one_store_after_the_other(spark):
    chooser = random.Random(3)
    rows, want, left = [], [], {}
    for k in range(40):
        gaps, spares = ({f"S{i:02}{side}": float(chooser.choice((0, 1, 2, 5, 5, 9, 2.5))) for i in range(chooser.randrange(9))} for side in "gs")
        rows += [(s, f"sku{k}", u, 0.0) for s, u in gaps.items()] + [(s, f"sku{k}", 0.0, u) for s, u in spares.items()]
        moved = [(f"sku{k}", *x) for x in greedy(gaps, spares)]
        assert sum(x[3] for x in moved) == min(sum(gaps.values()), sum(spares.values()))
        want += moved
        left |= {(s, f"sku{k}"): u - sum(x[3] for x in moved if x[2] == s) for s, u in gaps.items()}
    balance = spark.createDataFrame(rows, "store_id string, sku_id string, gap double, spare double").selectExpr(
        "store_id", "sku_id", f"cast(gap as {replenish.UNITS}) gap", f"cast(spare as {replenish.UNITS}) spare")
    transfers = replenish.store_transfers(balance)
    assert sorted(rows_of_spark(transfers)) == sorted(want)
    assert {r[:2]: r[2] for r in rows_of_spark(replenish.units_to_buy(balance, transfers))} == {k: u for k, u in left.items() if u > 0}


def test_balance_counts_only_known_keys_and_given_stock(spark):
    week = MONDAY + dt.timedelta(364)
    sale = lambda store, sku, units, days: (dt.datetime(2024, 1, 1), store, sku, units, 1.0, None, week + dt.timedelta(days))
    clean = spark.createDataFrame([sale("A", "x", 7.0, -357), sale("A", "x", 3.0, -308), sale("A", "x", 50.0, -301), sale("A", "x", 50.0, -364),
                                   sale("B", "x", 4.0, -350), sale("Z", "x", 9.0, -350), sale("A", "gone", 9.0, -350), sale(None, "x", 9.0, -350)], CLEAN)
    stock = spark.createDataFrame([("A", "x", -2, 1), ("A", "x", -2, 1), ("B", "x", 10, 1), ("B", "x", 5, None), ("C", "x", None, None), ("C", "y", 6, 2)],
                                  "store_id string, sku_id string, stock_on_hand long, safety_stock long")
    masters = spark.createDataFrame([("x",), ("y",)], "sku_id string"), spark.createDataFrame([("A",), ("B",), ("C",), ("C",)], "store_id string")
    got = rows_of_spark(replenish.store_balance(clean, stock, *masters, latest_week=week))
    assert sorted(got) == [("A", "x", 12.0, 0.0), ("B", "x", 0.0, 10.0), ("C", "y", 0.0, 4.0)]


@pytest.mark.parametrize("weeks, origins, needed", [(59 + 150, 150, 143.0), (60, 1, 1.0), (59, 0, None)])
def test_needed_stock_is_the_nearest_rank(spark, weeks, origins, needed):
    # Sales grow so that the misses are 1, 2, 3 ... in turn: week i + 8 sells what week i + 8 - 52 and the last miss ask for.
    units = [0.0] * 52
    miss = lambda i: sum(units[i + 1:i + 9]) - sum(units[i - 51:i - 43])
    for i in range(52, weeks):
        units.append(0.0)
        if i >= 59:
            units[i] = (i - 58) - miss(i - 8)
    panel = spark.createDataFrame([("x", MONDAY + dt.timedelta(7 * i), u) for i, u in enumerate(units[:weeks])], "sku_id string, week_start date, units_sold double")
    stock = spark.createDataFrame([("x", 40)], "sku_id string, safety_stock long")
    assert rows_of_spark(replenish.safety_stock_review(panel, stock)) == [("x", origins, needed, 40.0, None if needed is None else needed - 40.0)]


def test_promotion_lift_by_hand(spark):
    line = lambda day, sku, units, promo: (dt.datetime(2024, 3, day, 23, 59), "A", sku, units, 10 * units, promo, MONDAY)
    clean = spark.createDataFrame([
        line(10, "x", 2.0, "P1"), line(12, "x", 3.0, "P1"), line(12, "x", 4.0, "P2"), line(11, "x", 5.0, None), line(11, "y", 6.0, None),
        line(13, "x", 7.0, "P1"), line(9, "x", 8.0, None), line(7, "x", 1.0, "P2"), line(6, "x", 90.0, None), line(14, "z", 1.0, "P2"), line(20, "y", 1.0, "P9")], CLEAN)
    day = lambda d: dt.date(2024, 3, d)
    windows = spark.createDataFrame([("P1", day(10), day(12)), ("P1", day(10), day(12)), ("P2", day(12), day(14)), ("P3", day(1), day(2))],
                                    "promo_id string, start_date date, end_date date")
    got = {r[0]: r[1:] for r in rows_of_spark(promotions.promotion_lift(clean, windows))}
    # P1 and P2 overlap on the 12th, where both count all lines of x; z had no earlier sales.
    assert got == {"P1": (1, 5.0, 50.0, 1, 14.0, 9.0, 14 / 9 - 1), "P2": (2, 5.0, 50.0, 1, 15.0, 15.0, 0.0), "P3": (0, 0.0, 0.0, 0, 0.0, 0.0, None)}
    alone = promotions.promotion_lift(clean.where("sku_id = 'z'"), windows.where("promo_id = 'P2'"))
    assert rows_of_spark(alone) == [("P2", 1, 1.0, 10.0, 0, 1.0, 0.0, None)]


def test_repaired_tables_leave_only_unknown_keys(spark):
    sales = spark.createDataFrame([(" sku1\t", "st01", 1), ("SKU1", "ST01", 2), (None, "ST7", 3), ("sku1", " ST01\n", 4), ("amb", "ST01", 5)], "sku_id string, store_id string, n int")
    flags = spark.createDataFrame([("SKU1 ", "F"), ("nope", "F"), ("nope", "F")], "sku_id string, flag string")
    masters = {"sku_id": spark.createDataFrame([("SKU1",), ("SKU1",), ("AMB",), ("Amb",), (None,)], "sku_id string"),
               "store_id": spark.createDataFrame([("ST01 ",), ("ST07",)], "store_id string")}
    tables = {S.SALES: sales, S.INVENTORY: sales.where("n = 1"), S.FLAGS: flags}
    found = keys.unknown_keys(tables, masters)
    sales_keys = {r[1:] for r in rows_of_spark(found) if r[0] == S.SALES}
    assert sales_keys == {("sku_id", " sku1\t", 1, "SKU1"), ("sku_id", "sku1", 1, "SKU1"), ("sku_id", "amb", 1, None), ("store_id", "st01", 1, "ST01 "),
                          ("store_id", "ST01", 2, "ST01 "), ("store_id", "ST7", 1, None), ("store_id", " ST01\n", 1, "ST01 ")}
    repaired = {name: keys.repair_keys(table, name, found) for name, table in tables.items()}
    assert {r[2]: r[:2] for r in rows_of_spark(repaired[S.SALES])} == {1: ("SKU1", "ST01 "), 2: ("SKU1", "ST01 "), 3: (None, "ST7"), 4: ("SKU1", "ST01 "), 5: ("amb", "ST01 ")}
    assert all(r[4] is None for r in rows_of_spark(keys.unknown_keys(repaired, masters)))


def test_a_stopped_job_goes_on_where_it_was(spark, sf_dir, monkeypatch):
    written, write = [], O.write_output

    def write_until(limit):
        def run(df, outputs_dir, run_id, name, **more):
            if len(written) == limit:
                raise RuntimeError("stopped")
            written.append((outputs_dir, run_id, name))
            return write(df, outputs_dir, run_id, name, **more)
        return run

    monkeypatch.setattr(O, "write_output", write_until(2))
    with pytest.raises(RuntimeError, match="stopped"):
        on_tables.key_repair_job(spark, sf_dir)
    monkeypatch.setattr(O, "write_output", write_until(None))
    first = on_tables.key_repair_job(spark, sf_dir).count()
    assert [name for _, _, name in written] == ["unknown_keys", S.SALES, S.INVENTORY, S.FLAGS, O.RUN_DONE] and len({x[:2] for x in written}) == 1
    assert on_tables.key_repair_job(spark, sf_dir).count() == first and len(written) == 10 and len({x[:2] for x in written}) == 2
