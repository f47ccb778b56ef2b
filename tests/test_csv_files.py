"""Headed CSV files against Python's own reader, split into many blocks."""

from __future__ import annotations

import csv
import random

import pytest

from shelfcast.sources.csv_files import MISSING_MARKS, read_csv, read_records


@pytest.fixture
def small_blocks(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(x) for x in names]
    spark.conf.set(names[0], "700b")
    spark.conf.set(names[1], "0b")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_text_survives_in_any_block(spark, tmp_path, small_blocks, line_end):
    chooser = random.Random(1)
    pieces = ["a", " ", ",", '"', "\n", "\r\n", "\r", "é", "NA", "line\nbreak", "x" * 50, "\n" * 30, "y\n" * 400]
    text = lambda: "".join(chooser.choice(pieces[:11] if chooser.random() < 0.97 else pieces) for _ in range(chooser.randrange(6)))
    rows = [(str(i), text(), chooser.choice(["NA", "NA ", "na", "", text()])) for i in range(600)]
    for k in range(2):
        with open(tmp_path / f"part{k}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerow(["id", "some text", "mark"])
            writer.writerows(rows[k::2])
    missing = {"", *MISSING_MARKS}
    want = sorted(tuple(None if x in missing else x for x in row) for row in rows)
    frame = read_csv(spark, str(tmp_path))
    assert frame.columns == ["id", "some text", "mark"]
    assert sorted(map(tuple, frame.collect())) == want
    assert frame.select("mark").where("id = '5'").collect() == [(next(r[2] for r in want if r[0] == "5"),)]
    assert read_records(spark, str(tmp_path)).rdd.getNumPartitions() > 20


def test_files_with_other_columns_fail_the_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="different columns"):
        read_csv(spark, str(tmp_path)).collect()
