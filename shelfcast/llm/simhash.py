"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.graph import components, star_edges
from shelfcast.session import shared_dir

HASH_SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text's word shingles, repeats included; 0 if it has no word.

    A-Z count as a-z. A text of fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    ends = (ends[shingle_words - 1:] - 1).tolist() or [len(joined)]
    hashes = np.fromiter((xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)), np.uint64, len(ends))
    set_bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are held in a signed long. Null text has no word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() or b"" for x in batch.column("text").cast(pa.binary()))
            prints = np.fromiter((fingerprint(x, shingle_words) for x in texts), np.uint64, len(batch))
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _tiles(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Cut the fingerprints that share a part into tiles, in order of their population counts.

    Range partitioning spreads a part that very many fingerprints share over many tasks.
    """
    order = ["part", "value", "ones", "fingerprint"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            part, value, ones, prints = (batch.column(c).to_numpy() for c in order)
            change = np.flatnonzero((part[1:] != part[:-1]) | (value[1:] != value[:-1])) + 1
            cuts = np.unique(np.concatenate([[0], change, np.arange(0, len(part), tile_rows), [len(part)]]))
            a, b = cuts[:-1], cuts[1:]
            yield pa.record_batch(
                [pa.array(part[a]), pa.array(value[a]), pa.array(tile + np.arange(len(a))), pa.array(ones[a]),
                 pa.array(ones[b - 1]), pa.array([prints[i:j].tobytes() for i, j in zip(a, b)], pa.binary())],
                ["part", "value", "tile", "low", "high", "prints"])
            tile += len(a)

    ranged = rows.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.mapInArrow(run, "part int, value long, tile long, low int, high int, prints binary")


def _close_pairs(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Edges (a, b) that connect the fingerprints of each tile pair within the distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                near = np.bitwise_count(left[:, None] ^ right[None, :]) <= max_distance
                i, j = np.nonzero(near)
                a, b = star_edges(left[i].view(np.int64), right[j].view(np.int64))
                if len(a):
                    yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def link_fingerprints(prints: DataFrame, max_distance: int = 2, tile_rows: int = 1024) -> DataFrame:
    """(doc_id, fingerprint, component_id) of (doc_id, fingerprint) rows, whole and exact.

    Equal fingerprints are compared once. Of ``max_distance + 1`` parts of the
    bits, two fingerprints within the distance share one at least, so only
    tiles of a shared part meet; tile pairs whose population counts differ by
    more than the distance are skipped. A null doc_id keeps its row, and its
    component is the smallest id that is not null.
    """
    shared_dir(prints.sparkSession)
    texts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    width = -(-BITS // (max_distance + 1))
    parts = F.array(*(F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("fingerprint", i * width)
                               .bitwiseAND((1 << min(width, BITS - i * width)) - 1).alias("value"))
                      for i in range(max_distance + 1)))
    rows = texts.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.inline(parts))
    tiles = _tiles(rows, tile_rows).checkpoint()
    a, b = tiles.alias("a"), tiles.alias("b")
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value"))
                   & (F.col("a.tile") <= F.col("b.tile"))
                   & (F.col("b.low") - F.col("a.high") <= max_distance) & (F.col("a.low") - F.col("b.high") <= max_distance))
    pairs = pairs.where("a.tile < b.tile OR length(a.prints) > 8").select(
        F.col("a.prints").alias("left"), F.col("b.prints").alias("right"))
    linked = components(_close_pairs(pairs, max_distance))
    # The smallest document of a component, not its smallest fingerprint, names it.
    named = texts.join(linked, texts.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = named.join(least, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; fingerprint as 16 lowercase hex digits.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_distance`` differing bits. Documents without a word have fingerprint
    zero and are linked like any other. Repeated rows are returned as often as
    they come; other columns are ignored; an empty table gives an empty one.
    """
    shared_dir(docs.sparkSession)
    prints = with_fingerprint(docs, shingle_words).checkpoint()
    return link_fingerprints(prints, max_distance).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
