"""Byte strings that repeat across documents, removed wherever they come again.

A suffix array over the whole corpus would need one ordering of all its bytes
on one machine, so repeats are found by content-chosen anchors and hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import SpanHashes, text_chunks
from shelfcast.session import new_work_dir, shared_dir

SLOT_BITS = 27
#: Bytes of text that a task looks at together. Each takes some hundred bytes of working memory.
CHUNK_BYTES = 1 << 18


class _Units:
    """All windows of ``length`` bytes of a chunk, in units of neighbours that share a core.

    At first a window's core is its ``gram`` of least hash, the first of
    equals. Equal windows have equal cores at equal places in them.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
        windows = np.maximum(np.diff(offsets) - length + 1, 0)
        self.hashes, self.length, self.offsets = SpanHashes(data), length, offsets
        self.begin = self.anchor = self.windows = self.row = np.zeros(0, np.int64)
        self.core = np.zeros(0, np.uint64)
        if not windows.any():
            return
        value = self.hashes.every(gram)
        low = np.uint64((1 << len(data).bit_length()) - 1)
        least, width, span = (value & ~low) | np.arange(len(value), dtype=np.uint64), length - gram + 1, 1
        while span < width:  # the least of `width` neighbours, by doubling
            step = min(span, width - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        # A unit begins where the anchor changes and where a text does; places whose window leaves its text are none.
        new = np.append(True, least[1:] != least[:-1])
        ends = offsets[:-1] + windows
        new[offsets[:-1][windows > 0]] = True
        new[ends[ends < len(new)]] = True
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(new)))
        row = np.searchsorted(offsets, first, "right") - 1
        inside = first < ends[row]
        self.row, self.begin, self.windows = row[inside], first[inside], size[inside]
        self.anchor = (least[self.begin] & low).astype(np.int64)
        self.core = value[self.anchor]

    def split(self, size: int) -> None:
        """Cut units into parts of at most ``size`` windows, at equal places for equal anchors.

        A part's core is what all windows of a full part have in common.
        """
        inner = np.arange(self.windows.sum()) - np.repeat(np.cumsum(self.windows) - self.windows, self.windows)
        window, anchor = np.repeat(self.begin, self.windows) + inner, np.repeat(self.anchor, self.windows)
        part = (anchor - window) // size
        first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]))[:len(part)])
        self.row, self.begin, self.anchor = np.repeat(self.row, self.windows)[first], window[first], anchor[first]
        self.windows = np.diff(np.append(first, len(part)))
        core = self.anchor - (self.anchor - self.begin) // size * size
        self.core = self.hashes.of(core, core + self.length - size + 1)

    @property
    def start(self) -> np.ndarray:
        """Where each unit begins in its own text."""
        return self.begin - self.offsets[self.row]

    @property
    def text(self) -> np.ndarray:
        """A hash of all bytes of each unit."""
        return self.hashes.of(self.begin, self.begin + self.windows + self.length - 1)

    def keep(self, slots: np.ndarray, hashes: np.ndarray) -> None:
        """Leave only units whose hash, one for each, has its bit set."""
        kept = _is_set(slots, hashes)
        for name in ("row", "begin", "windows", "core", "anchor"):
            setattr(self, name, getattr(self, name)[kept])


def _is_set(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(65 - (64 * len(slots)).bit_length())).astype(np.int64)
    return (slots[slot >> 6] >> (slot & 63)) & 1 == 1


def _slots(hashes: DataFrame) -> np.ndarray:
    """A set of hashes as a bit table: 32 bits or more for each, ``1 << SLOT_BITS`` at most.

    Others that share a bit with one of the set only make more work.
    """
    slot = f"shiftrightunsigned(hash, {64 - SLOT_BITS})"
    bits = hashes.select(F.expr(f"shiftright({slot}, 6)").alias("word"), F.expr(f"shiftleft(1L, cast({slot} & 63 as int))").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words, bits = found["word"].to_numpy(), found["bits"].to_numpy()
    size = max(10, int(np.bitwise_count(bits.view(np.uint64)).sum(dtype=np.int64)).bit_length() + 5)
    table = np.zeros(1 << min(size, SLOT_BITS) - 6, np.int64)
    if size >= SLOT_BITS:
        table[words] = bits
    else:  # a smaller table spares every worker's disk and memory
        for bit in range(64):
            slot = (words[(bits >> bit) & 1 == 1] * 64 + bit) >> (SLOT_BITS - size)
            np.bitwise_or.at(table, slot >> 6, np.int64(1) << (slot & 63))
    return table


def _written(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder, which is smaller than a checkpoint."""
    folder = new_work_dir(rows.sparkSession, "repeats")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def repeated_bytes(docs: DataFrame, length: int = 100, gram: int = 32, sizes: tuple[int, ...] = (8, 1)) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts earlier.

    Earlier means in a smaller doc_id, or further left in the same text; what
    counts is the input, not what is left. Replaces ``text`` with n_bytes,
    n_removed, n_spans (maximal removed runs) and kept (the other bytes);
    columns of these names are replaced. Null text is empty. Rows that repeat
    doc_id and text count as one and get equal results; texts that share a
    doc_id count in the order of their hashes.

    Windows of ``length`` bytes are compared in units of neighbours. Of equal
    units all but the first are removed whole. The first ones, where they share
    a core with other units, are cut into parts of the next of ``sizes`` and
    compared again, down to single windows (``sizes`` ends with 1). So a long
    copy costs a few rows, and only the edges of a repeat are looked at window
    by window. Bit tables of bounded size spare units that come once; a corpus
    that fills them gets the same result with more rows written. Counts and
    first places are combined before and after each shuffle, so a passage in a
    third of all documents gathers in no task.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept", "_doc", "_key", "_hash", "_starts", "_ends").withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), "_key": F.xxhash64("text")})
    if docs.groupBy("_doc").agg(F.min("_key").alias("least"), F.max("_key").alias("most")).where("least < most").isEmpty():
        docs = docs.withColumn("_key", F.lit(0).cast("long"))  # the ids alone tell the texts apart, in less space
    texts = docs.select("_doc", "_key", "text")

    def each(rows_of: Callable, schema: str) -> DataFrame:
        names = [x.split()[0] for x in schema.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
                yield pa.record_batch([pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in rows_of(
                    _Units(data, offsets, length, gram), rows.column("_doc").to_numpy(), rows.column("_key").to_numpy())], names)
                del rows, data, offsets  # they would hold their whole batch while the next one is read

        return texts.mapInArrow(run, schema)

    def narrowed(units: _Units, doc: np.ndarray, steps: tuple) -> _Units:
        """The units that are left after the comparisons so far."""
        for size, twice, firsts in steps:
            if size:
                units.split(size)
            if twice:
                units.keep(twice.value, units.core)
            if firsts:
                units.keep(firsts.value, units.text ^ (doc[units.row].view(np.uint64) << np.uint64(37)) ^ (units.start.view(np.uint64) << np.uint64(50)))
        return units

    place, steps, again = F.struct("_doc", "_key", "start"), (), []
    for size in (None, *sizes):
        def cores(units: _Units, doc: np.ndarray, key: np.ndarray, steps: tuple = (*steps, (size, None, None))) -> tuple[np.ndarray, ...]:
            top, n = np.unique((narrowed(units, doc, steps).core >> np.uint64(32)).astype(np.uint32), return_counts=True)
            return top.view(np.int32), n

        # Half of a hash tells cores apart well enough to find most that come once.
        counts = each(cores, "top int, n long").groupBy("top").agg(F.sum("n").alias("n")).where("n > 1")
        twice = spark.sparkContext.broadcast(_slots(counts.select(F.expr("shiftleft(cast(top as long), 32)").alias("hash"))))

        def places(units: _Units, doc: np.ndarray, key: np.ndarray, steps: tuple = (*steps, (size, twice, None))) -> tuple[np.ndarray, ...]:
            units = narrowed(units, doc, steps)
            return units.text, units.core, doc[units.row], key[units.row], units.start, units.windows

        units = _written(each(places, "hash long, core long, _doc long, _key long, start long, windows long"))
        classes = _written(units.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.min("core").alias("core")))
        again.append(units.join(classes.where("n > 1").select("hash", "first"), "hash").where(place > F.col("first")).select("_doc", "_key", "start", "windows"))
        # A window's first place lies in the first of equal units, so the others need no closer look.
        mixed = classes.groupBy("core").agg(F.count("*").alias("units")).where("units > 1")
        if size != 1:
            firsts = classes.join(mixed, "core").select(F.expr("hash ^ shiftleft(first._doc, 37) ^ shiftleft(first.start, 50)").alias("hash"))
            steps = (*steps, (size, twice, spark.sparkContext.broadcast(_slots(firsts))))
    spans = reduce(DataFrame.unionByName, again).groupBy("_doc", "_key").agg(F.collect_list("start").alias("_starts"), F.collect_list("windows").alias("_ends"))
    spans = _written(_joined(spans, length))
    cut = spark.sparkContext.broadcast(_slots(spans.select(F.xxhash64("_doc").alias("hash"))))

    def with_spans(rows: pa.RecordBatch) -> np.ndarray:
        return _is_set(cut.value, rows.column("_hash").to_numpy().view(np.uint64))

    # Only texts that lose bytes are moved to their spans. No task needs two Python workers at once.
    docs = docs.withColumn("_hash", F.xxhash64("_doc"))
    moved = docs.mapInArrow(lambda batches: (rows.filter(pa.array(with_spans(rows))) for rows in batches), docs.schema)
    none = F.array().cast("array<long>")
    whole = docs.withColumns({"_starts": none, "_ends": none}).drop("_doc", "_key")
    return _cut(moved.join(spans, ["_doc", "_key"], "left").drop("_doc", "_key")).unionByName(_cut(whole, lambda rows: ~with_spans(rows)))


def _joined(spans: DataFrame, length: int) -> DataFrame:
    """Each text's windows, given by ``_starts`` and how many begin there in a row, as the few spans that they cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes = rows.column("_starts").value_lengths().to_numpy()
            row = np.repeat(np.arange(len(rows)), sizes)
            start = rows.column("_starts").flatten().to_numpy()
            end = start + rows.column("_ends").flatten().to_numpy() + length - 1
            order = np.lexsort((start, row))
            shift = row[order] * (end.max(initial=0) + 1)  # keeps the rows apart in one running maximum
            start, end = start[order] + shift, np.maximum.accumulate(end[order] + shift)
            new = np.ones(len(start), bool)
            new[1:] = (start[1:] > end[:-1]) | (row[order][1:] != row[order][:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(start))[:len(first)] - 1
            offsets = pa.array(np.searchsorted(row[order][first], np.arange(len(rows) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (start[first] - shift[first], end[last] - shift[last])]
            yield pa.record_batch([rows.column("_doc"), rows.column("_key"), *lists], ["_doc", "_key", "_starts", "_ends"])

    return spans.mapInArrow(run, "_doc long, _key long, _starts array<long>, _ends array<long>")


def _cut(docs: DataFrame, chosen: Callable[[pa.RecordBatch], np.ndarray] | None = None) -> DataFrame:
    """Remove from each text the bytes between ``_starts`` and ``_ends``; leave out rows that are not ``chosen``."""
    kept = [f for f in docs.schema if f.name not in ("text", "_starts", "_ends", "_hash")]
    empty = F.array().cast("array<long>")
    docs = docs.withColumns({c: F.coalesce(c, empty) for c in ("_starts", "_ends")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chosen:
            batches = (rows.filter(pa.array(chosen(rows))) for rows in batches)
        for rows, data, offsets in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            starts = rows.column("_starts")
            base = offsets[:-1][np.repeat(np.arange(len(rows)), starts.value_lengths().to_numpy())]
            change = np.bincount(base + starts.flatten().to_numpy(), minlength=len(data) + 1)
            change -= np.bincount(base + rows.column("_ends").flatten().to_numpy(), minlength=len(data) + 1)
            removed = np.cumsum(change)[:-1] > 0
            opens = removed.copy()
            opens[1:] &= ~removed[:-1]
            edges = offsets[:-1][offsets[:-1] < len(data)]
            opens[edges] = removed[edges]
            per_row = lambda flags: pa.array(np.diff(np.append(0, np.cumsum(flags))[offsets]))
            texts = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch([*(rows.column(f.name) for f in kept), pa.array(np.diff(offsets)), per_row(removed), per_row(opens), pa.array(texts, pa.binary())],
                                  [*(f.name for f in kept), "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.mapInArrow(run, schema + "n_bytes long, n_removed long, n_spans long, kept binary")
