"""Spelling variants: words that differ by one letter, grouped under their usual form.

Pairs are found by asymmetric q-chunks. The longer word of a pair gives two
disjoint chunks, its front and its back half; the other gives its grams at the
places where such a chunk can stand, shifted by one at most. One edit leaves
one of the chunks whole, so every near pair meets in a join on chunk and place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import shared_dir

#: Letters of words: ASCII and Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column, least_letters: int = 1) -> Column:
    """All maximal runs of letters of a text that are long enough, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.translate(w, _CAPITALS, _SMALL))


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): the words of all texts with so many letters and occurrences at least."""
    words = docs.select(F.explode(letter_runs(F.col("text"), least_letters)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _key(length: Column, place: int, front: Column, back: Column) -> Column:
    """Of a word of ``length`` letters without its quarter number ``place``."""
    return F.struct(F.xxhash64(length, F.lit(place), front, back).alias("key"), F.lit(place).alias("place"))


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near) in both orders for all words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct values of ``word``. A half that is as common as
    "tion" would pair all its words, so the key has more: the half with the edit
    consists of two quarters, and one of these is whole too. A key then leaves
    open a single quarter of the word, and few words share it.
    """
    m = F.char_length("word")
    rest = lambda start: F.substring(F.col("word"), start + 1, m)
    cut = lambda length, i: F.floor(length * i / 4).cast("int")
    chunks = words.select("word", F.inline(F.array(*(_key(m, i, F.substring(F.col("word"), F.lit(1), cut(m, i)), rest(cut(m, i + 1))) for i in range(4)))))
    # The word itself has m letters, or one more letter than ``near``.
    grams = words.select(F.col("word").alias("near"), F.inline(F.array(*(
        _key(m + more, i, F.substring(F.col("word"), F.lit(1), cut(m + more, i)), rest(cut(m + more, i + 1) - more)) for i in range(4) for more in (0, 1)))))
    longer = F.char_length("word") > F.char_length("near")
    one_edit = F.levenshtein(F.col("word"), F.col("near"), 1) == 1
    met = chunks.join(grams, ["key", "place"]).where((longer | (F.col("word") < F.col("near"))) & one_edit)
    pairs = met.select("word", "near").distinct()
    return pairs.select(F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): from each word of (word, form) along the forms to the last one.

    Each turn doubles the steps taken. Forms must not lead in circles.
    """
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            return steps


def group_spellings(docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Every word of the texts with its usual form, if it has one.

    Returns word, n (occurrences), n_near (words one letter apart), form, form_n
    and root. The form is the most frequent word one letter apart, the first in
    code-point order among equals, where it has ``times`` the occurrences at
    least; root is the last form on the way from form to form, or the word
    itself. Null and empty texts have no words; repeated rows count each time;
    only the column ``text`` is read.
    """
    shared_dir(docs.sparkSession)
    words = count_words(docs, least_letters, least_count).checkpoint()
    pairs = near_pairs(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    usual = -F.col("best.minus_n") >= times * F.col("n")
    found = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n")).checkpoint()
    return found.join(roots(found.where("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
