"""Collocations: phrases whose words occur together more often than they would by chance.

Frequent phrases are found by partitioning: each shard of the texts is mined
completely at its share of the least count, the phrases frequent somewhere are
put together, and only these are counted over all texts, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import LOWER, SpanHashes, byte_table, text_chunks, word_spans
from shelfcast.session import shared_dir

#: No phrase goes across these: . , ; : ! ? and line ends.
PIECE_ENDS = byte_table(b".,;:!?\n\x0b\x0c\r")
_IN_WORD = ~(PIECE_ENDS | byte_table(b" \t"))
#: Words that one task mines at a time, at most and on average. A word takes some 30 bytes of memory.
MOST_SHARD_WORDS, SHARD_WORDS = 16 << 20, 12 << 20
#: Steps over a whole shard go through it in blocks, so that what they hold in between stays small.
_BLOCK = 1 << 18


class _Words:
    """The words of a chunk of texts: where they stand, how many follow in the same piece, and hashes of the phrases from each."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.data, self.group = LOWER[data], rows.column("group")
        self.starts, self.ends, first = word_spans(self.data, offsets, _IN_WORD)
        self.row = np.repeat(np.arange(len(rows)), np.diff(first))
        piece = np.cumsum(PIECE_ENDS[self.data])[self.starts] + self.row
        last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if len(piece) else piece
        self.left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(piece)) + 1
        # Groups are part of every word's hash, so that one table serves all of them.
        groups = rows.column("group_hash").to_numpy().view(np.uint64)
        self.hashes = _mixed(SpanHashes(self.data).of(self.starts, self.ends) ^ groups[self.row])

    def texts(self, first: np.ndarray, words: np.ndarray) -> pa.Array:
        """The phrases of so many words from each first word on, joined by single spaces."""
        each = np.repeat(first - np.cumsum(words) + words, words) + np.arange(words.sum())
        sizes = self.ends[each] - self.starts[each] + 1
        ends = np.cumsum(sizes)
        source = np.repeat(self.starts[each] - ends + sizes, sizes) + np.arange(sizes.sum())
        joined = self.data[np.minimum(source, len(self.data) - 1)]
        joined[ends - 1] = 0x20
        kept = np.ones(len(joined), bool)
        kept[ends[np.cumsum(words) - 1] - 1] = False
        lengths = np.add.reduceat(sizes, np.cumsum(words) - words) - 1 if len(words) else sizes
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(joined[kept])).cast(pa.string())


def _mixed(values: np.ndarray) -> np.ndarray:
    """The hashes mixed in place."""
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


def _phrases(hashes: np.ndarray, left: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words, first word of each phrase, its hash) for one word up to ``longest``.

    ``send`` a mask of the phrases worth extending: longer ones hold two of these.
    """
    at, so_far = np.arange(len(hashes), dtype=np.int32), hashes
    for n in range(1, longest + 1):
        kept = yield n, at, so_far
        alive = np.zeros(len(hashes) + 1, bool)
        alive[at[kept]] = True
        longer = np.empty(len(at), bool)
        for i in range(0, len(at), _BLOCK):
            block = at[i:i + _BLOCK]
            longer[i:i + _BLOCK] = kept[i:i + _BLOCK] & (left[block] > n) & alive[block + 1]
        at, so_far = at[longer], so_far[longer]
        for i in range(0, len(at), _BLOCK):
            block = so_far[i:i + _BLOCK]
            block *= np.uint64(3)
            block += hashes[at[i:i + _BLOCK] + n]
            _mixed(block)


def _counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


class _Marks:
    """A set of hashes as a table of bits. Others that share a bit with one of the set only make more work."""

    def __init__(self, bits: int, table: np.ndarray | None = None):
        self.shift, self.table = np.uint64(64 - bits), np.zeros(max(1, 1 << bits >> 3), np.uint8) if table is None else table

    def add(self, hashes: np.ndarray) -> None:
        slots = hashes >> self.shift
        np.bitwise_or.at(self.table, slots >> np.uint64(3), np.uint8(1) << (slots & np.uint64(7)).astype(np.uint8))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.empty(len(hashes), bool)
        for i in range(0, len(hashes), _BLOCK):
            slots = hashes[i:i + _BLOCK] >> self.shift
            found[i:i + _BLOCK] = (self.table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1
        return found


def _mine(shard: list[tuple[np.ndarray, ...]], longest: int, least: int, total: int) -> Iterator[pa.RecordBatch]:
    """The phrases of a shard that reach its share of ``least``, each with its count above what any phrase may have unseen.

    The row without a hash has that unseen count.
    """
    hashes, left = map(np.concatenate, zip(*shard))
    shard.clear()  # the copies by chunk are not needed any more
    unseen = -(-least * len(hashes) // total) - 1
    yield pa.record_batch([pa.array([None], pa.int64()), pa.array([unseen], pa.int64())], ["hash", "over"])
    levels = _phrases(hashes, left, longest)
    _, _, keys = next(levels)
    while True:
        marks = _Marks(26)
        top = (keys >> np.uint64(60)).astype(np.uint8)
        for part in range(16):  # a sixteenth of all hashes is sorted at a time
            values, counts = _counts(keys[top == part])
            values, counts = values[counts > unseen], counts[counts > unseen] - unseen
            marks.add(values)
            for i in range(0, len(values), 100_000):
                yield pa.record_batch([pa.array(values[i:i + 100_000].view(np.int64)), pa.array(counts[i:i + 100_000])], ["hash", "over"])
        kept = marks.has(keys)
        del values, counts, marks, keys, top
        try:
            _, _, keys = levels.send(kept)
        except StopIteration:
            return


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of one word up to ``longest`` that occur ``least`` times in their group, and each group's number of words.

    Reads ``group`` and ``text``; returns (group, phrase, words, n) and (group, total).
    A phrase that no shard reports, or that stays below ``least`` even if it had
    its most in every shard that is silent about it, cannot be frequent.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select("group", F.xxhash64("group").alias("group_hash"), "text")

    def total_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            words = np.diff(word_spans(data, offsets, _IN_WORD)[2])
            yield pa.record_batch([rows.column("group"), pa.array(words)], ["group", "total"])

    totals = texts.mapInArrow(total_words, "group string, total long").groupBy("group").agg(F.sum("total").alias("total")).checkpoint()
    total = totals.agg(F.sum("total")).first()[0] or 0

    # A phrase may go unseen in a shard as often as its share of ``least`` says, rounded up, less one. Shards that
    # end just before the share passes a whole number therefore leave least in doubt.
    whole_share = total / least
    most_words = MOST_SHARD_WORDS // max(1, whole_share) * whole_share if whole_share <= MOST_SHARD_WORDS else MOST_SHARD_WORDS

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for chunk in text_chunks(batches):
            words = _Words(*chunk)
            if size and size + len(words.hashes) > most_words:
                yield from _mine(shard, longest, least, total)
                size = 0
            shard.append((words.hashes, np.minimum(words.left, longest).astype(np.uint8)))
            size += len(words.hashes)
        if size:
            yield from _mine(shard, longest, least, total)

    # Few large shards leave less to count than many small ones.
    shards = max(spark.sparkContext.defaultParallelism, -(-total // SHARD_WORDS))
    reported = texts.coalesce(shards).mapInArrow(local, "hash long, over long").groupBy("hash").agg(F.sum("over").alias("over")).checkpoint()
    unseen = reported.where("hash IS NULL").agg(F.sum("over")).first()[0] or 0
    likely = reported.where(F.col("hash").isNotNull() & (F.col("over") + unseen >= least)).select("hash")
    marks = spark.sparkContext.broadcast(_marked(likely))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, table = marks.value
        likely = _Marks(bits, table)
        for chunk in text_chunks(batches, chunk_bytes=2 << 20):
            words = _Words(*chunk)
            levels = _phrases(words.hashes, words.left, longest)
            n, at, keys = next(levels)
            while True:
                kept = likely.has(keys)
                order = np.argsort(keys[kept], kind="stable")
                values, counts = _counts(keys[kept])
                first = at[kept][order[np.cumsum(counts) - counts]]
                yield pa.record_batch([words.group.take(pa.array(words.row[first])), words.texts(first, np.full(len(first), n)), pa.array(np.full(len(first), n, np.int32)), pa.array(counts)],
                                      ["group", "phrase", "words", "n"])
                try:
                    n, at, keys = levels.send(kept)
                except StopIteration:
                    break

    phrases = texts.mapInArrow(counted, "group string, phrase string, words int, n long").groupBy("group", "phrase", "words").agg(F.sum("n").alias("n"))
    return phrases.where(F.col("n") >= least).checkpoint(), totals


def _marked(hashes: DataFrame) -> tuple[int, np.ndarray]:
    """The hashes as bits for ``_Marks``: about 64 for each, between 1 and 64 MB in all."""
    bits = min(29, max(23, hashes.count().bit_length() + 6))
    slot = F.shiftrightunsigned("hash", 64 - bits)
    found = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << bits - 6, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits, table.view(np.uint8)


def collocations(docs: DataFrame, by: str = "lang", least: int = 100, longest: int = 5, most: int = 2000, absorbed: int = 100) -> DataFrame:
    """The best phrases of two words up to ``longest`` per value of ``by``: (by, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut and
    ``n`` all words of the group; score is 1000 a n / (l r), rounded down. A phrase
    is left out where a longer one around it has ``absorbed`` percent of its
    count. Equal scores rank by count, then by phrase.

    Null in ``by`` is the group "und"; null and empty texts have no words;
    repeated rows count each time; other columns are not read.
    """
    group = F.coalesce(F.col(by).cast("string"), F.lit("und"))
    phrases, totals = frequent_phrases(docs.select(group.alias("group"), "text"), least, longest)
    longer = phrases.where("words > 1")
    parts = F.split("phrase", " ")
    piece = lambda start, size: F.array_join(F.slice(parts, start, size), " ")
    inner = longer.where("words > 2").select("group", F.explode(F.array(piece(1, F.col("words") - 1), piece(2, F.col("words") - 1))).alias("phrase"), "n")
    around = inner.groupBy("group", "phrase").agg(F.max("n").alias("around"))
    candidates = longer.join(around, ["group", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed * F.col("n"), F.lit(True)))
    cuts = candidates.select("group", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), (F.col("words") - F.col("k")).alias("rest"))
    cuts = cuts.select("group", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("first"), piece(F.col("k") + 1, F.col("rest")).alias("second"))
    count_of = lambda part, n: phrases.select("group", F.col("phrase").alias(part), F.col("n").alias(n))
    cuts = cuts.join(count_of("first", "l"), ["group", "first"]).join(count_of("second", "r"), ["group", "second"]).join(totals.withColumnRenamed("total", "n"), "group")
    scored = cuts.withColumn("score", F.expr("cast(1000 * (cast(a as decimal(17,0)) * cast(n as decimal(17,0))) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    weakest = scored.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # First among shares of a group, then among their best, so that no task ranks a whole group.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = weakest.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = share.withColumn("rank", F.row_number().over(Window.partitionBy("group", "share").orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.select(F.col("group").alias(by), "rank", "phrase", "a", "l", "r", "n", "score")
