"""Benchmark phrases in training documents, found with an FM-index over each shard of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import LOWER, SpanHashes, byte_table, text_chunks, word_spans

#: Bytes of a word once A-Z are lower case: digits, a-z and all of every character beyond ASCII.
IN_WORD = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
SAMPLE_EVERY = 8
RESULT = ("n_words long, n_hit long, span_starts array<int>, span_ends array<int>, item_ids array<string>")


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of the text's suffixes in order, by prefix doubling; an end sorts before any symbol."""
    rank, length = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1, 1
    while True:
        after = np.zeros_like(rank)
        after[:-length or None] = rank[length:] if length < len(rank) else 0
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.concatenate([[1], np.diff(key[order]) != 0]))
        if rank[order[-1]] == len(text) or length >= len(text):
            return order
        length *= 2


class FMIndex:
    """Counts and locates phrases in a sequence of word numbers, where 0 ends a stretch."""

    def __init__(self, text: np.ndarray):
        text = np.append(text + 1, 0)  # a last symbol of its own, below all others
        positions = suffix_array(text)
        last = text[positions - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.last, self.levels = last, []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.sampled = np.where(positions % SAMPLE_EVERY == 0, positions, -1)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol comes among the first ``end`` of the transform, by its wavelet tree."""
        first, ends = np.zeros_like(ends), ends.copy()
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit) & 1 == 1
            first, ends = (np.where(up, zeros + ones[x], x - ones[x]) for x in (first, ends))
        return ends - first

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, start) of every occurrence. Phrases are rows, filled with 0 behind their length."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for step in range(phrases.shape[1]):
            moving = alive[lengths[alive] > step]
            symbols = phrases[moving, lengths[moving] - 1 - step] + 1
            known = symbols < len(self.before) - 1
            high[moving[~known]] = low[moving[~known]]
            moving, symbols = moving[known], symbols[known]
            low[moving] = self.before[symbols] + self.rank(symbols, low[moving])
            high[moving] = self.before[symbols] + self.rank(symbols, high[moving])
            alive = alive[high[alive] > low[alive]]
        counts = high[alive] - low[alive]
        rows = np.repeat(low[alive] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        steps, open_rows, starts = 0, np.arange(len(rows)), np.empty(len(rows), np.int64)
        while len(open_rows):
            at = self.sampled[rows[open_rows]]
            starts[open_rows[at >= 0]] = at[at >= 0] + steps
            open_rows = open_rows[at < 0]
            symbols = self.last[rows[open_rows]]
            rows[open_rows] = self.before[symbols] + self.rank(symbols, rows[open_rows])
            steps += 1
        return np.repeat(alive, counts), starts


class Phrases:
    """The windows of some benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.record_batch([pa.array([t for _, t in items], pa.string())], ["text"])
        hashes, of_item = [], []
        for number, (_, data, offsets) in enumerate(text_chunks([texts], chunk_bytes=0)):
            data = LOWER[data]
            starts, ends, _ = word_spans(data, offsets, IN_WORD)
            words = SpanHashes(data).of(starts, ends)
            for first in range(max(len(words) - window + 1, min(len(words), 1))):
                hashes.append(words[first:first + window])
                of_item.append(number)
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.vocabulary >> np.uint64(44)] = True
        table = np.zeros((len(hashes), window), np.int64)
        for row, words in zip(table, hashes):
            row[:len(words)] = np.searchsorted(self.vocabulary, words) + 1
        self.table, group = np.unique(table, axis=0, return_inverse=True) if len(table) else (table, np.zeros(0, np.int64))
        self.lengths = (self.table > 0).sum(1)
        order = np.argsort(group, kind="stable")
        self.items = np.array(of_item, np.int64)[order]
        self.item_from = np.searchsorted(group[order], np.arange(len(self.table) + 1))
        self.names = np.array([str(name) for name, _ in items], object)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, 0 for words that no phrase has."""
        numbers = np.zeros(len(hashes), np.int64)
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        places = np.minimum(np.searchsorted(self.vocabulary, hashes[some]), len(self.vocabulary) - 1)
        same = self.vocabulary[places] == hashes[some]
        numbers[some[same]] = places[same] + 1
        return numbers

    def find(self, words: np.ndarray, row_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first word) of every occurrence among the numbered words of some rows.

        Only stretches of known words at least as long as the shortest phrase
        can hold one, so only those are indexed.
        """
        known = np.concatenate([[False], words > 0, [False]])
        opens, closes = known[1:-1] & ~known[:-2], known[1:-1] & ~known[2:]
        edges = row_first[(row_first > 0) & (row_first < len(words))]
        opens[edges] |= words[edges] > 0
        closes[edges - 1] |= words[edges - 1] > 0
        first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        long = last - first >= self.lengths.min(initial=1 << 30)
        first, sizes = first[long], (last - first)[long] + 1
        if not len(first):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        where = np.repeat(first, sizes) + inner
        text = np.where(inner == np.repeat(sizes, sizes) - 1, 0, words[np.minimum(where, len(words) - 1)])
        phrase, start = FMIndex(text).search(self.table, self.lengths)
        return phrase, where[start]


def _lists(values: np.ndarray, rows: np.ndarray, n_rows: int, kind: pa.DataType) -> pa.Array:
    """One list per row of values that are in order of their rows."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Add the phrases' occurrences to what earlier calls found in each row."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    found = ["n_words", "n_hit", "span_starts", "span_ends", "item_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for rows, data, offsets in text_chunks(batches, "_text", 2 << 20):
            data, n = LOWER[data], len(rows)
            starts, ends, first = word_spans(data, offsets, IN_WORD)
            phrase, start = phrases.find(phrases.numbers(SpanHashes(data).of(starts, ends)), first)
            row = np.searchsorted(first, start, "right") - 1
            change = np.bincount(start, minlength=len(starts) + 1) - np.bincount(
                start + phrases.lengths[phrase], minlength=len(starts) + 1)
            before = rows.column("span_starts")
            of_row = first[:-1][np.repeat(np.arange(n), before.value_lengths().to_numpy())]
            np.add.at(change, of_row + before.flatten().to_numpy(), 1)
            np.add.at(change, of_row + rows.column("span_ends").flatten().to_numpy(), -1)
            covered = np.cumsum(change)[:-1] > 0
            spans = word_spans(covered.astype(np.uint8), first, np.arange(256) == 1)
            span_row = np.searchsorted(first, spans[0], "right") - 1
            counts = phrases.item_from[phrase + 1] - phrases.item_from[phrase]
            item = phrases.items[np.repeat(phrases.item_from[phrase] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            pairs = np.unique(np.repeat(row, counts) * len(phrases.names) + item)
            earlier = rows.column("item_ids")
            item_row = np.concatenate([np.repeat(np.arange(n), earlier.value_lengths().to_numpy()), pairs // max(len(phrases.names), 1)])
            names = np.concatenate([earlier.flatten().to_numpy(zero_copy_only=False), phrases.names[pairs % max(len(phrases.names), 1)]])
            order = np.argsort(item_row, kind="stable")
            sums = np.concatenate([[0], np.cumsum(covered)])
            new = {"n_words": pa.array(np.diff(first)), "n_hit": pa.array(np.diff(sums[first])),
                   "span_starts": _lists(spans[0] - first[span_row], span_row, n, pa.int32()),
                   "span_ends": _lists(spans[1] - first[span_row], span_row, n, pa.int32()),
                   "item_ids": _lists(names[order], item_row[order], n, pa.string())}
            yield pa.record_batch([new.get(c, rows.column(c)) for c in rows.schema.names], rows.schema.names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in found)
    return docs.select(*(c for c in docs.columns if c not in found), *found).mapInArrow(run, f"{schema}, {RESULT}")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_items: int = 5000,
                   keep_text: bool = False) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item, or a whole shorter item.

    Returns the columns of ``docs``, ``text`` only if asked for, and n_words, n_hit,
    span_starts and span_ends (word numbers, end exclusive, merged), item_ids
    (distinct). Columns of these names in ``docs`` are replaced. Words are
    compared without case for A-Z; null text and items without words have none.

    The benchmark is a query set: it is read in blocks of items, and each block
    passes over the documents in turn, without a shuffle.
    """
    result = ["n_words", "n_hit", "span_starts", "span_ends", "item_ids"]
    docs = docs.withColumnRenamed("text", "_text").drop(*result).withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "span_starts": F.array().cast("array<int>"),
        "span_ends": F.array().cast("array<int>"), "item_ids": F.array().cast("array<string>")})
    block: list[tuple[str, str]] = []
    blocks = 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator()
    for item in items:
        block.append((item[0], item[1]))
        if len(block) == block_items:
            docs, block, blocks = _search(docs, Phrases(block, window)), [], blocks + 1
    if block or not blocks:
        docs = _search(docs, Phrases(block, window))
    docs = docs.withColumnRenamed("_text", "text") if keep_text else docs.drop("_text")
    return docs.withColumn("item_ids", F.array_sort(F.array_distinct("item_ids")))
