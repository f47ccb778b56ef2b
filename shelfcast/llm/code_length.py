"""Log-probability of texts by context-tree weighting over bytes, with a word-frequency score beside it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import LOWER, NOT_BLANK, SpanHashes, text_chunks, word_spans
from shelfcast.session import shared_dir

DEPTH = 5
#: Contexts up to this depth are few whatever the corpus; longer ones are handled in groups that share their last bytes.
SHORT = 2
GRAM, WORD = 0, 1
END_OF_TEXT = np.uint64(0)  # counted as a word


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with ``DEPTH`` zero bytes before each and one behind it; places of all bytes to predict; first of each row."""
    n = len(offsets) - 1
    padded = np.zeros(len(data) + (n + 1) * DEPTH + 1, np.uint8)
    row = np.repeat(np.arange(n), np.diff(offsets))
    padded[np.arange(len(data)) + (row + 1) * DEPTH] = data
    first = offsets[:-1] + np.arange(n)
    row = np.repeat(np.arange(n), np.diff(offsets) + 1)
    return padded, np.arange(len(row)) - row + (row + 1) * DEPTH, first


def _grams(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` bytes before it as one number, the byte itself lowest."""
    grams = np.zeros(len(at), np.uint64)
    for back in range(DEPTH, -1, -1):
        grams = (grams << np.uint64(8)) | padded[at - back]
    return grams


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch], with_words: bool) -> Iterator[pa.RecordBatch]:
    """Counts of byte sequences and words of a task's texts, in parts of bounded size."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {GRAM: [], WORD: []}

    def flush(kind: int, least: int) -> Iterator[pa.RecordBatch]:
        if sum(len(k) for k, _ in held[kind]) > least:
            keys, counts = _summed(*map(np.concatenate, zip(*held[kind])))
            held[kind] = [(keys, counts)]
            if len(keys) > least // 2:
                held[kind] = []
                yield pa.record_batch([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)],
                                      ["kind", "key", "n"])

    for rows, data, offsets in text_chunks(batches):
        data = LOWER[data]
        padded, at, _ = _symbols(data, offsets)
        held[GRAM].append(np.unique(_grams(padded, at), return_counts=True))
        if with_words:
            starts, ends, _ = word_spans(data, offsets, NOT_BLANK)
            words = SpanHashes(data).of(starts, ends)
            held[WORD].append(np.unique(np.append(words, np.repeat(END_OF_TEXT, len(rows))), return_counts=True))
        yield from flush(GRAM, 3_000_000)
        yield from flush(WORD, 3_000_000)
    yield from flush(GRAM, 0)
    yield from flush(WORD, 0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up by four to be exact to 1e-8 for any x > 0."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _log_evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of all bits seen at a node."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _bits(keys: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of the last byte: its node (context and the bits before it), how often it was 0 and 1, and the bit."""
    for place in range(8):
        bit = keys >> (7 - place) & 1
        yield keys & ~255 | (keys & 255 | 256) >> (8 - place), n * (1 - bit), n * bit, bit


def _at_depth(node, depth: int):
    """The node of the same bits behind the last ``depth`` bytes of the context; for arrays."""
    return node & ((1 << 8 * (depth + 1)) - 1)


def _climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, deepest: int, last: int) -> tuple[list, tuple]:
    """Weigh each node of depths ``deepest`` to ``last`` against all longer contexts.

    Returns, per depth, (place of each deeper node's parent, zeros, ones, share
    of the weight that stays), and the nodes of the last depth with their sums.
    """
    levels = []
    for depth in range(deepest, last - 1, -1):
        nodes, up = np.unique(_at_depth(nodes, depth), return_inverse=True)
        zeros, ones, below = (np.bincount(up, x, len(nodes)) for x in (zeros, ones, below))
        own = _log_evidence(zeros, ones)
        weighted = own if depth == DEPTH else np.logaddexp(own, below) - np.log(2)
        levels.append((up, zeros, ones, np.exp(own - np.log(2) - weighted)))
        below = weighted
    return levels, (nodes, zeros, ones, below)


def _descend(levels: list, spent: np.ndarray, left: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mix the estimates of all depths from the shortest context on.

    ``spent`` is the mixed part of the chance of a 1, ``left`` the weight for
    longer contexts. The longest context that training has takes all that is
    left, so a node without counts has its parent's chance.
    """
    for up, zeros, ones, stop in reversed(levels):
        own = (ones + 0.5) / (zeros + ones + 1)
        chance = np.where(zeros + ones > 0, spent + left * own, chance)
        spent, left = spent + left * stop * own, left * (1 - stop)
        spent, left, chance = spent[up], left[up], chance[up]
    return spent, left, chance


def _groups(batches: Iterator[pa.RecordBatch], least: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts in blocks that hold whole groups; rows come sorted by group."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size, before = 0, -1
    for batch in batches:
        if not batch.num_rows:
            continue
        group, keys, n = (batch.column(c).to_numpy() for c in ("group", "key", "n"))
        cut = int(np.searchsorted(group, group[-1]))
        if size + cut >= least and (cut or group[0] != before):
            yield tuple(map(np.concatenate, zip(*held, (keys[:cut], n[:cut]))))
            held, size, keys, n = [], 0, keys[cut:], n[cut:]
        held.append((keys, n))
        size, before = size + len(keys), group[-1]
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _weigh_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and weighted evidence that the longer contexts pass on to those of depth ``SHORT``."""
    for keys, n in _groups(batches):
        for nodes, zeros, ones, _ in _bits(keys, n):
            _, (nodes, *sums) = _climb(nodes, zeros, ones, np.zeros(len(nodes)), DEPTH, SHORT + 1)
            yield pa.record_batch([_at_depth(nodes, SHORT), *sums], ["node", "zeros", "ones", "below"])


def byte_scores(grams: DataFrame) -> DataFrame:
    """(key, value): log10 probability of the last byte of each key behind the bytes before it.

    ``grams`` has distinct keys and how often training has them, ``n``. Keys with
    n = 0 are scored and change nothing. Every counted context has its own
    weights. Only those of at most ``SHORT`` bytes meet on the driver.
    """
    grouped = grams.select(F.shiftright("key", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1).alias("group"), "key", "n")
    grouped = grouped.repartition("group").sortWithinPartitions("group")
    short = grouped.mapInArrow(_weigh_long, "node long, zeros double, ones double, below double")
    short = short.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).orderBy("node").toArrow()
    nodes, *sums = (short[c].to_numpy() for c in ("node", "zeros", "ones", "below"))
    levels, (roots, *_) = _climb(nodes, *sums, SHORT, 0)
    size = len(roots)
    shared = grams.sparkSession.sparkContext.broadcast((nodes, _descend(levels, np.zeros(size), np.ones(size), np.full(size, 0.5))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, mixed = shared.value
        for keys, n in _groups(batches):
            value = np.zeros(len(keys))
            for nodes, zeros, ones, bit in _bits(keys, n):
                levels, (nodes, *_) = _climb(nodes, zeros, ones, np.zeros(len(nodes)), DEPTH, SHORT + 1)
                at = np.searchsorted(short, _at_depth(nodes, SHORT))
                one = np.clip(_descend(levels, *(x[at] for x in mixed))[2], 1e-12, 1 - 1e-12)
                value += np.log10(np.where(bit == 1, one, 1 - one))
            yield pa.record_batch([keys, value], ["key", "value"])

    return grouped.mapInArrow(run, "key long, value double")


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in sorted keys, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted


def _lists(values: np.ndarray, row: np.ndarray, n: int) -> pa.ListArray:
    """One list per row of the values, whose rows are given."""
    order = np.argsort(row, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(n + 1)).astype(np.int32)), pa.array(values[order].view(np.int64)))


def _sorted_table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select("key", "value").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["value"].to_numpy()[order]


def score_texts(docs: DataFrame, training: DataFrame, most_grams: int = 1 << 22, most_words: int = 1 << 19) -> DataFrame:
    """Score ``docs`` by models of the ``training`` texts; both have ``text``, null counts as empty.

    Replaces ``text`` with n_tokens, n_known (tokens that training has),
    train_tokens, base_score (log10, add-one word frequencies, with the end of
    the text as a token) and score (log10 probability of the text in lower
    case, by context-tree weighting). Columns of these names are replaced.

    All training texts are counted, and every context and word counts in the
    scores. Sent to every task are only the byte sequences and the words that
    hold a fixed share of the texts, so their number is bounded; all others
    meet the documents in a join. ``most_grams`` and ``most_words`` move work
    between the two ways and do not change the scores.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    schema = "kind int, key long, n long"
    trained = training.select("text").mapInArrow(partial(_count, with_words=True), schema).withColumn("uses", F.lit(0).cast("long"))
    used = docs.select("text").mapInArrow(partial(_count, with_words=False), schema).select("kind", "key", F.lit(0).cast("long").alias("n"), F.col("n").alias("uses"))
    counts = trained.unionByName(used).groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")).checkpoint()
    words = counts.where(F.col("kind") == WORD).select("key", "n", F.log10(F.col("n") + 1.0).alias("value"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grams = counts.where(F.col("kind") == GRAM)
    n_bytes = grams.agg(F.sum("uses")).first()[0] or 0
    scores = byte_scores(grams.select("key", "n")).join(grams.where("uses > 0").select("key", "uses"), "key").checkpoint()
    often, often_word = F.col("uses") >= n_bytes / most_grams, F.col("n") >= total / most_words
    shared = spark.sparkContext.broadcast((_sorted_table(scores.where(often)), _sorted_table(words.where(often_word))))
    result = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "_words", "_grams", "_row"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (grams, gram_logs), (words, word_logs) = shared.value
        for rows, data, offsets in text_chunks(batches):
            data, n = LOWER[data], len(rows)
            starts, ends, first = word_spans(data, offsets, NOT_BLANK)
            row = np.concatenate([np.repeat(np.arange(n), np.diff(first)), np.arange(n)])
            hashes = np.concatenate([SpanHashes(data).of(starts, ends), np.repeat(END_OF_TEXT, n)])
            places, known = _found(words, hashes)
            padded, at, _ = _symbols(data, offsets)
            keys, byte_row = _grams(padded, at), np.repeat(np.arange(n), np.diff(offsets) + 1)
            byte_places, common = _found(grams, keys)
            new = [np.diff(first) + 1, np.bincount(row[known], minlength=n), np.bincount(row[known], word_logs[places[known]], n).astype(float),
                   np.bincount(byte_row[common], gram_logs[byte_places[common]], n).astype(float)]
            kept = [c for c in rows.schema.names if c != "text"]
            yield pa.record_batch([*(rows.column(c) for c in kept), *map(pa.array, new), _lists(hashes[~known], row[~known], n), _lists(keys[~common], byte_row[~common], n)],
                                  [*kept, "n_tokens", "n_known", "base_score", "score", "_words", "_grams"])

    docs = docs.drop(*result)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    scored = docs.mapInArrow(run, schema + "n_tokens long, n_known long, base_score double, score double, _words array<long>, _grams array<long>")
    scored = scored.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("_row", F.lit(WORD).alias("kind"), F.explode("_words").alias("key")).unionByName(
        scored.select("_row", F.lit(GRAM).alias("kind"), F.explode("_grams").alias("key")))
    values = words.where(~often_word).select(F.lit(WORD).alias("kind"), "key", "value").unionByName(
        scores.where(~often).select(F.lit(GRAM).alias("kind"), "key", "value"))
    of = lambda kind, value: F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))
    rare = rare.join(values, ["kind", "key"]).groupBy("_row").agg(
        of(WORD, F.lit(1)).alias("_known"), of(WORD, F.col("value")).alias("_base"), of(GRAM, F.col("value")).alias("_score"))
    joined = scored.drop("_words", "_grams").join(rare, "_row", "left").drop("_row")
    return joined.withColumns({
        "n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)), "train_tokens": F.lit(total).cast("long"),
        "base_score": F.col("base_score") + F.coalesce("_base", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + distinct + 1)),
        "score": F.col("score") + F.coalesce("_score", F.lit(0.0)),
    }).drop("_known", "_base", "_score")
