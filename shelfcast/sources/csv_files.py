"""Headed CSV files, read in parallel though their text may hold line breaks.

Spark splits plain text files at line ends, but gives a CSV file with line
breaks in quotes to one task. Here each block of a file is read as lines. A
first pass counts quotation marks per block: after an odd number the next block
begins inside quotes. Knowing that, every task puts its lines together to
records, and the few records that cross a block's end are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Cells that mean "no value", beside empty ones; compared exactly.
MISSING_MARKS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                 "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

_OPTIONS = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_WHOLE, _END, _MIDDLE, _BEGIN = range(4)


class _Block:
    """Puts the lines of one block of a file together to records."""

    def __init__(self, file: str, start: int, inside: bool):
        self.file, self.start, self.inside, self.continued = file, start, inside, inside
        self.lines: list[str] = []
        self.first = start == 0

    def records(self, lines: pa.Array) -> Iterator[tuple[list[str] | pa.Array, int]]:
        """(records, which part of a record they are) of the block's next lines."""
        odd = pc.bit_wise_and(pc.count_substring(lines, '"'), 1)
        if not self.inside and not pc.any(pc.equal(odd, 1)).as_py():
            yield lines, _WHOLE
            return
        whole: list[str] = []
        for line, turns in zip(lines.to_pylist(), odd.to_pylist()):
            self.lines.append(line)
            self.inside ^= bool(turns)
            if not self.inside:
                record, self.lines = "\n".join(self.lines), []
                if self.continued:
                    self.continued = False
                    yield [record], _END
                else:
                    whole.append(record)
        yield whole, _WHOLE

    def rest(self) -> Iterator[tuple[list[str], int]]:
        if self.lines:
            yield ["\n".join(self.lines)], _MIDDLE if self.continued else _BEGIN


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, header): the CSV records of all files at ``path``, each file's first one marked as its header."""
    lines = _lines(spark, path)
    blocks = lines.groupBy("file", "start").agg(F.sum(F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # One row at most per block of a file, and only for those that begin inside quotes.
    inside = {(r["file"], r["start"]) for r in blocks.withColumn("before", F.sum("quotes").over(before)).where("before % 2 = 1").collect()}

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None

        def rows(found: Iterator[tuple[list[str] | pa.Array, int]]) -> Iterator[pa.RecordBatch]:
            for records, part in found:
                if n := len(records):
                    header = [block.first, *[False] * (n - 1)]
                    block.first = False
                    yield pa.record_batch([pa.array(records, pa.string()), pa.array(header), pa.array([part] * n, pa.int32()), pa.array([block.file] * n), pa.array([block.start] * n, pa.int64())],
                                          ["record", "header", "part", "file", "start"])

        for batch in batches:
            files, starts = batch.column("file").dictionary_encode(), batch.column("start")
            begin = 0
            while begin < len(batch):
                here = files[begin].as_py(), starts[begin].as_py()
                if block is None or (block.file, block.start) != here:
                    if block:
                        yield from rows(block.rest())
                    block = _Block(*here, here in inside)
                same = pc.and_(pc.equal(files.indices, files.indices[begin]), pc.equal(starts, starts[begin]))
                end = pc.index(same.slice(begin), False).as_py()
                end = len(batch) if end < 0 else begin + end
                yield from rows(block.records(batch.column("value").slice(begin, end - begin)))
                begin = end
        if block:
            yield from rows(block.rest())

    found = lines.mapInArrow(put_together, "record string, header boolean, part int, file string, start long")
    whole = found.where(F.col("part") == _WHOLE).select("record", "header")
    if not inside:
        return whole
    order = Window.partitionBy("file").orderBy("start", "part")
    parts = found.where(F.col("part") != _WHOLE).withColumn("number", F.sum((F.col("part") == _BEGIN).cast("int")).over(order))
    joined = parts.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "part", "record", "header"))).alias("parts"))
    return whole.unionByName(joined.select(F.array_join("parts.record", "\n").alias("record"), F.get("parts.header", F.lit(0)).alias("header")))


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names by the header of the first file."""
    return [c.removeprefix("\ufeff") for c in spark.read.options(header=True, escape='"').csv(path).columns]


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of headed CSV files as text, missing values as NULL.

    Text in quotes keeps blanks, commas, doubled quotes and line breaks. Records
    end with a line feed, or a carriage return and a line feed. All files must
    name the same columns in the same order; a file that does not fails the read.
    """
    names = csv_columns(spark, path)
    cells = ", ".join(f"c{i} string" for i in range(len(names)))
    record = F.when(F.col("record").endswith("\r"), F.substring("record", F.lit(1), F.char_length("record") - 1)).otherwise(F.col("record"))
    parsed = read_records(spark, path).select(record.alias("record"), "header").where("header OR record <> ''").select(
        "header", "record", F.from_csv("record", cells, _OPTIONS).alias("cell"))
    header = F.regexp_replace("record", '^\ufeff|"', "")
    checked = F.when(header == ",".join(names), F.lit(False)).otherwise(
        F.raise_error(F.concat(F.lit(f"files of {path} name different columns: "), "record")).cast("boolean"))
    return parsed.where(F.when(F.col("header"), checked).otherwise(True)).select(*(
        F.when(~F.col(f"cell.c{i}").isin("", *MISSING_MARKS), F.col(f"cell.c{i}")).alias(name) for i, name in enumerate(names)))
