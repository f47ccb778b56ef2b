"""Whole texts as flat byte arrays, for numpy work inside Spark tasks.

A task reads Arrow batches and cuts them into chunks of whole documents, so
its memory depends on the chunk size and the longest text, not on the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

#: Bytes that end a word made of anything but blanks: space, tab to carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(members: Iterable[int]) -> np.ndarray:
    """A lookup table that is True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_BLANK = ~byte_table(BLANKS)
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                chunk_bytes: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets): row i's UTF-8 text is ``bytes[offsets[i]:offsets[i + 1]]``.

    A null text counts as empty. Each chunk has whole rows, one at least.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        if not len(texts):
            continue
        _, where, data = texts.buffers()
        ends = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + chunk_bytes, "right")) - 1)
            yield batch.slice(first, last - first), data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
            first = last
        del batch, texts, where, data, ends  # before the next batch is read


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, and each row's first word number.

    No word crosses a row. The last array has one more entry than there are rows.
    """
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        _POWERS[base] = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64))])
    return _POWERS[base][:n]


class SpanHashes:
    """64-bit hashes of any spans of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[ends] - self.sums[starts]) * _powers(_BASE_INVERSE, len(self.sums))[starts])

    def every(self, size: int) -> np.ndarray:
        """The hashes of all spans of ``size`` bytes, by where they start."""
        values = self.sums[size:] - self.sums[:-size]
        values *= _powers(_BASE_INVERSE, len(self.sums))[:len(values)]
        return self._mixed(values)

    @staticmethod
    def _mixed(values: np.ndarray) -> np.ndarray:
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(32))


def held_out(doc_id: Column, modulus: int, remainder: int = 2) -> Column:
    """True for the documents kept out of training: those whose CRC-32 of the id's text leaves ``remainder``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus == remainder, F.lit(False))
