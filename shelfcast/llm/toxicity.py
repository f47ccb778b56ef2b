"""Toxicity scores from confirmed toxic examples and unlabelled text (non-negative positive-unlabelled learning)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import LOWER, SpanHashes, byte_table, text_chunks, word_spans

#: Bytes of a word once A-Z are lower case: a-z and all of every character beyond ASCII.
IN_WORD = byte_table([*range(0x61, 0x7B), *range(0x80, 0x100)])


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of each word of a chunk."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, IN_WORD)
    return np.repeat(np.arange(len(first) - 1), np.diff(first)), SpanHashes(data).of(starts, ends)


class ToxicityModel:
    """A linear classifier over the words that a text has, however often and however long it is."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, intercept: float):
        self.words, self.weights, self.intercept = words, weights, intercept
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[words >> np.uint64(44)] = True

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each row of a chunk to be toxic."""
        row, hashes = _word_hashes(data, offsets)
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        total = np.full(len(offsets) - 1, self.intercept)
        if len(some):
            places = np.minimum(np.searchsorted(self.words, hashes[some]), len(self.words) - 1)
            same = self.words[places] == hashes[some]
            pairs = np.unique(row[some[same]] * len(self.words) + places[same])
            np.add.at(total, pairs // len(self.words), self.weights[pairs % len(self.words)])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300,
        rate: float = 0.1, strictness: float = 4.0) -> ToxicityModel:
    """Minimise the non-negative risk of texts given as arrays of distinct word hashes.

    Risk: prior * loss(positive as toxic) + max(0, loss(unlabelled as clean) -
    prior * loss(positive as clean)). Where the second part falls below zero,
    the step raises it instead.

    A first pass shrinks each weight by ``strictness`` standard errors of its
    word's share of the positive texts, which leaves words that tell nothing
    without one. A second pass fits the words that are left.
    """
    base = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), base)
    words, counts = np.unique(np.concatenate(positive), return_counts=True)
    words = words[counts > 1]
    n_positive, n = len(positive), len(positive) + len(unlabelled)
    row = np.repeat(np.arange(n), [len(x) for x in [*positive, *unlabelled]])
    hashes = np.concatenate([*positive, *unlabelled])
    is_positive = np.arange(n) < n_positive
    share = np.where(is_positive, 1 / n_positive, 1 / (n - n_positive))
    places = np.searchsorted(words, hashes)
    known = np.append(words, 0)[places] == hashes
    row, places = row[known], places[known]
    frequency = np.bincount(places, minlength=len(words)) / n
    weights, intercept = np.zeros(len(words)), base
    for penalty in (strictness * prior * np.sqrt(frequency * (1 - frequency) / n_positive), None):
        penalty = np.zeros(len(words)) if penalty is None else penalty
        first, second = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
        for step in range(1, steps + 1):
            margin = np.bincount(row, weights[places], n) + intercept
            toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            as_clean = share * np.logaddexp(0, margin)
            clean_risk = as_clean[~is_positive].sum() - prior * as_clean[is_positive].sum()
            slope = np.where(is_positive, -prior, 1.0) * share * toxic
            slope = slope - np.where(is_positive, prior * share * (1 - toxic), 0) if clean_risk >= 0 else -slope
            gradient = np.append(np.bincount(places, slope[row], len(words)), slope.sum())
            first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
            pace = rate / (np.sqrt(second / (1 - 0.999**step)) + 1e-4)
            moved = np.append(weights, intercept) - pace * first / (1 - 0.9**step)
            weights, intercept = moved[:-1], moved[-1]
            weights = np.sign(weights) * np.maximum(np.abs(weights) - pace[:-1] * penalty, 0)
        used = np.flatnonzero(weights)
        kept = np.isin(places, used)
        row, places = row[kept], np.searchsorted(used, places[kept])
        words, weights = words[used], weights[used]
    return ToxicityModel(words, weights, float(intercept))


def train(docs: DataFrame, labels: DataFrame, most_positive: int = 4000, most_unlabelled: int = 8000) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    The class prior is the share of toxic ones among the labelled documents.
    At most about ``most_positive`` confirmed toxic texts and
    ``most_unlabelled`` texts of any kind, chosen by a hash, are fitted.
    """
    confirmed = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = docs.where("text IS NOT NULL").select("doc_id").join(confirmed, "doc_id", "left")
    is_toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    toxic, labelled, rows = ids.agg(F.count_if(is_toxic), F.count("toxic"), F.count("*")).first()
    # The unlabelled texts stand for all texts, the confirmed ones among them.
    chance = lambda n, most: F.pmod(F.xxhash64("doc_id"), F.lit(max(1, -(-n // most)))) == 0
    chosen = ids.where(is_toxic & chance(toxic, most_positive)).select("doc_id", F.lit(True).alias("toxic")).union(
        ids.where(chance(rows, most_unlabelled)).select("doc_id", F.lit(False))).distinct()
    # Bounded by the two limits, so the texts need no shuffle to meet it.
    chosen = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            row, hashes = _word_hashes(data, offsets)
            ends = np.searchsorted(row, np.arange(len(rows) + 1))
            yield pa.record_batch([rows.column("toxic"), pa.array([np.unique(hashes[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:])],
                                                                  pa.list_(pa.int64()))], ["toxic", "words"])

    found = chosen.mapInArrow(run, "toxic boolean, words array<long>").toArrow()
    groups: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for is_toxic, words in zip(found["toxic"].to_pylist(), found["words"].combine_chunks() if found.num_rows else []):
        groups[is_toxic].append(words.values.to_numpy().view(np.uint64))
    for texts in groups.values():  # the order of Spark's tasks must not change the sums
        texts.sort(key=np.ndarray.tobytes)
    return fit(groups[True], groups[False], min(max(toxic / max(labelled, 1), 1e-3), 0.9))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to documents with ``text``; null and empty texts get the model's base score."""
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            yield pa.record_batch([*rows.columns, pa.array(shared.value.score(data, offsets))], [*rows.schema.names, "toxicity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, toxicity double")
