"""Language of whole texts, and of spans of mixed text, learned from labelled documents.

Script ranges narrow the languages a word can have; letter trigrams score
them; a Viterbi pass with a penalty for switching labels the words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import text_chunks, word_spans

#: First code point of each script's block; a script ends where the next one begins.
SCRIPT_STARTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "devanagari": 0x0900, "bengali": 0x0980, "gurmukhi": 0x0A00, "gujarati": 0x0A80, "tamil": 0x0B80, "telugu": 0x0C00,
    "kannada": 0x0C80, "malayalam": 0x0D00, "thai": 0x0E00, "lao": 0x0E80, "tibetan": 0x0F00, "georgian": 0x10A0,
    "hangul jamo": 0x1100, "ethiopic": 0x1200, "khmer": 0x1780, "latin extended": 0x1E00, "greek extended": 0x1F00,
    "symbols": 0x2000, "kana": 0x3040, "han": 0x3400, "hangul": 0xAC00, "compatibility": 0xD7B0, "han extended": 0x20000,
}
GRAM_BITS = 16
UNKNOWN = "und"


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: 2 for letters, 1 for marks on them, else 0; and its lower case."""
    kinds = [unicodedata.category(chr(i))[0] for i in range(0x32400)]
    lower = np.arange(0x32400, dtype=np.uint32)
    for i in range(0x2000):
        if len(x := chr(i).lower()) == 1:
            lower[i] = ord(x)
    return np.array([2 if k == "L" else k == "M" for k in kinds], np.uint8), lower


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of a chunk's words: first word per row, letters per word, script; trigram per letter and each word's first letter; rows with a letter."""
    kinds, lower = _characters()
    ends = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    points = lower[np.minimum(points, len(lower) - 1)]
    starts, stops, first = word_spans(points, ends, kinds > 0)
    lengths = stops - starts
    letter_from = np.cumsum(lengths) - lengths
    at = np.repeat(starts - letter_from, lengths) + np.arange(lengths.sum())
    letters = points[at].astype(np.uint64)
    before, after = np.zeros_like(letters), np.zeros_like(letters)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    before[letter_from], after[letter_from + lengths - 1] = 0, 0
    grams = (before * np.uint64(0x9E3779B97F4A7C15) + letters * np.uint64(0xC2B2AE3D27D4EB4F)
             + after * np.uint64(0x165667B19E3779F9)) >> np.uint64(64 - GRAM_BITS)
    scripts = np.searchsorted(list(SCRIPT_STARTS.values()), points[starts], "right") - 1
    letter_rows = np.diff(np.concatenate([[0], np.cumsum(kinds[points] == 2)])[ends]) > 0
    return first, lengths, scripts, grams.astype(np.int64), letter_from, letter_rows


class LanguageModel:
    """Scores of letter trigrams and the scripts of each learned language."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray, switch_penalty: float):
        self.languages, self.penalty = languages, switch_penalty
        share = (grams + 0.5) / (grams + 0.5).sum(0)
        self.scores = np.log(share) - np.log(share).mean(1, keepdims=True)
        self.scores = self.scores.astype(np.float32)
        # A language has the scripts of one in a thousand of its letters or more.
        allowed = scripts >= np.maximum(scripts.sum(0), 1) / 1000
        self.barred = np.where(allowed | ~allowed.any(1, keepdims=True), 0, -1000).astype(np.float32)
        self.unknown_script = ~allowed.any(1)

    def label(self, first: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The best language of each word, by a Viterbi pass over all rows side by side."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begin, active = first[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        best, own = np.zeros((len(order), scores.shape[1]), np.float32), np.arange(scores.shape[1], dtype=np.int16)
        came = np.empty(scores.shape, np.int16)
        for step, n in enumerate(active):
            now, at = best[:n], begin[:n] + step
            switched = now.max(1, keepdims=True) - self.penalty
            stays = now >= switched
            came[at] = np.where(stays, own, now.argmax(1)[:, None])
            best[:n] = np.where(stays, now, switched) + scores[at]
        state, labels = best.argmax(1).astype(np.int16), np.empty(len(scores), np.int16)
        for step in range(len(active) - 1, -1, -1):
            at = begin[:active[step]] + step
            labels[at] = now = state[:active[step]]
            state[:active[step]] = came[at, now]
        return labels


def train(labelled: DataFrame, per_language: int = 4000, switch_penalty: float = 12.0) -> LanguageModel:
    """Learn from the text of (text, lang) rows with neither null; about ``per_language`` rows of each language at most.

    Rows are chosen by a hash of their text, so equal input gives an equal model.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    languages = list(counts)
    number = F.element_at(F.create_map(*(F.lit(x) for k in enumerate(languages) for x in k[::-1])), F.col("lang")) if counts else F.lit(0)
    every = F.element_at(F.array(*(F.lit(max(1, -(-n // per_language))) for n in counts.values())), number + 1) if counts else F.lit(1)
    chosen = labelled.select("text", number.alias("language")).where(F.pmod(F.xxhash64("text"), every) == 0)
    scripts_from = 1 << GRAM_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), scripts_from + len(SCRIPT_STARTS)), np.int64)
        for rows, data, offsets in text_chunks(batches):
            first, lengths, scripts, grams, _, _ = _words(data, offsets)
            of_word = np.repeat(rows.column("language").to_numpy(), np.diff(first)).astype(np.int64)
            np.add.at(totals, (np.repeat(of_word, lengths), grams), 1)
            np.add.at(totals, (of_word, scripts_from + scripts), lengths)
        language, feature = np.nonzero(totals)
        yield pa.record_batch([pa.array(language), pa.array(feature), pa.array(totals[language, feature])], ["language", "feature", "n"])

    found = chosen.mapInArrow(run, "language long, feature long, n long").groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros((scripts_from + len(SCRIPT_STARTS), len(languages)))
    totals[found["feature"].to_numpy(), found["language"].to_numpy()] = found["n"].to_numpy()
    return LanguageModel(languages, totals[:scripts_from], totals[scripts_from:], switch_penalty)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and lang_spans to documents with ``text``; columns of these names are replaced.

    ``lang_pred`` is the language of most letters, "und" where text is null or
    has no letter; ``score`` is its share of the letters. ``lang_spans`` lists
    (words, lang) for each run of words in one language.
    """
    result = ["lang_pred", "score", "lang_spans"]
    docs = docs.drop(*result)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for rows, data, offsets in text_chunks(batches, chunk_bytes=(12 << 20) // max(4, len(names))):
            first, lengths, scripts, grams, letter_from, has_letter = _words(data, offsets)
            n, k = len(rows), len(model.languages)
            row = np.repeat(np.arange(n), np.diff(first))
            if k and len(lengths):
                labels = model.label(first, np.add.reduceat(model.scores[grams], letter_from) + model.barred[scripts])
            else:
                labels = np.zeros(len(lengths), np.int16)
            letters = np.bincount(row * max(k, 1) + labels, lengths, n * max(k, 1)).reshape(n, -1)
            predicted = np.where(has_letter, letters.argmax(1) if k else 0, k)
            score = np.where(has_letter & (k > 0), letters.max(1) / np.maximum(letters.sum(1), 1), 0.0)
            new = np.ones(len(labels), bool)
            new[1:] = (labels[1:] != labels[:-1]) | (row[1:] != row[:-1])
            at = np.flatnonzero(new)
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row[at], np.arange(n + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(np.diff(np.append(at, len(labels))).astype(np.int32)),
                                            pa.array(names[labels[at]], pa.string())], ["words", "lang"]))
            yield pa.record_batch([*rows.columns, pa.array(names[predicted], pa.string()), pa.array(score), spans],
                                  [*rows.schema.names, *result])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, lang_pred string, score double, lang_spans array<struct<words int, lang string>>")


def recognised(lang_pred: Column) -> Column:
    """True where a language was found."""
    return lang_pred != UNKNOWN
