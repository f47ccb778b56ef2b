"""Personal data in text: known formats, and identifiers found by the words that introduce them.

Entities of known formats are the seeds. The words before them are candidate
patterns; a graph of patterns and the identifiers behind them is scored in
turns; patterns of high confidence then find identifiers of unknown formats.
Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.spans import apart_from, matches
from shelfcast.session import shared_dir

# \G or the look-behind lets a match begin only where a run of its characters
# does, or where the match before it ended; possessive repeats never go back.
# Both keep the time for very long runs in proportion to their length.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A run of identifier characters with a digit in it.
IDENTIFIER = r"(?<![A-Za-z0-9@._%+-])[A-Za-z@._%+-]*+[0-9][A-Za-z0-9@._%+-]*+"
KINDS = ("email", "ip", "card", "phone")


def _luhn(digits: Column) -> Column:
    """True where the digits pass the Luhn check."""
    digit = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0),
                        lambda s, i: s + F.when(i % 2 == 0, doubled(digit(i))).otherwise(digit(i)))
    return total % 10 == 0


def _context(found: Column) -> Column:
    """The word before a match, in lower case: the first one of the reversed text between it and the match before."""
    return F.lower(F.reverse(F.regexp_extract(F.reverse(found["before"]), r"^[\s(+\"']*(\S+)", 1))).alias("context")


def known_formats(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers, as named spans with a hash of their ``value`` and the ``context`` before them."""
    digits = lambda x: F.regexp_replace(x["value"], "[^0-9]", "")
    ip = F.filter(matches(text, IP), lambda x: F.forall(F.split(x["value"], r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False))))
    card = F.filter(matches(text, CARD), lambda x: F.when(F.char_length(digits(x)).between(12, 19), _luhn(digits(x))).otherwise(False))
    phone = F.filter(matches(text, PHONE), lambda x: F.char_length(digits(x)).between(9, 15))
    spans = lambda i, kind, found: F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(i).alias("order"), F.lit(kind).alias("kind"), x["end"].alias("end"), F.xxhash64(x["value"]).alias("value"), _context(x)))
    return F.concat(*(spans(i, kind, found) for i, (kind, found) in enumerate(zip(KINDS, (matches(text, EMAIL), ip, card, phone)))))


def _in_context(text: Column, known: Column) -> Column:
    """(start, end, value, kind, context) of all known spans, the seeds, and of identifiers apart from them, if a word introduces them.

    ``kind`` is null for identifiers of unknown format.
    """
    others = F.filter(apart_from(matches(text, IDENTIFIER), known), lambda x: F.char_length(x["value"]) >= 6)
    token = lambda x, value, kind, context: F.struct(x["start"].alias("start"), x["end"].alias("end"), value.alias("value"), kind.alias("kind"), context.alias("context"))
    tokens = F.concat(F.transform(known, lambda x: token(x, x["value"], x["kind"], x["context"])),
                      F.transform(others, lambda x: token(x, F.xxhash64(x["value"]), F.lit(None).cast("string"), _context(x))))
    return F.filter(tokens, lambda x: x["context"] != "")


def confident_contexts(tokens: DataFrame, least_score: float = 0.8, turns: int = 3) -> DataFrame:
    """Contexts that introduce one kind of personal data, from (context, value, kind) rows.

    A context's score for a kind is the summed score of its distinct values
    over their number plus two; a value of unknown format has the best score of
    its contexts. A context needs many seeds of one kind and little else.
    """
    edges = tokens.groupBy("context", "value").agg(F.max("kind").alias("kind")).checkpoint()
    sizes = edges.groupBy("context").agg(F.count("*").alias("values"))
    seeds = edges.where("kind IS NOT NULL").select("context", "kind", F.lit(1.0).alias("score"))
    unknown = edges.where("kind IS NULL").select("context", "value")
    found = seeds
    for turn in range(turns):
        scores = found.groupBy("context", "kind").agg(F.sum("score").alias("sum")).join(sizes, "context").select(
            "context", "kind", (F.col("sum") / (F.col("values") + 2)).alias("score")).checkpoint()
        if turn < turns - 1:
            # Only contexts with some confidence pass a score on, so that frequent words do not.
            values = unknown.join(scores.where(F.col("score") >= least_score / 2), "context").groupBy("value", "kind").agg(
                F.max("score").alias("score")).checkpoint()
            found = seeds.unionByName(unknown.join(values, "value").select("context", "kind", "score"))
    return scores.where(F.col("score") >= least_score).groupBy("context").agg(F.max_by("kind", "score").alias("kind"))


def find_personal_data(docs: DataFrame, least_score: float = 0.8) -> DataFrame:
    """Replace ``text`` with ``known`` and ``introduced``: arrays of (start, order, kind, end) in code points.

    ``introduced`` has the identifiers of unknown format behind a confident
    context. Null text counts as empty. Columns of these names are replaced.
    """
    shared_dir(docs.sparkSession)
    found = docs.withColumn("known", known_formats(F.col("text"))).withColumn("_tokens", _in_context(F.col("text"), F.col("known")))
    found = found.withColumn("known", F.transform("known", lambda x: F.struct(*(x[c].alias(c) for c in ("start", "order", "kind", "end")))))
    found = found.drop("text", "introduced").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    tokens = found.select("_row", F.inline("_tokens")).select("_row", "start", "end", "value", "kind", "context")
    contexts = confident_contexts(tokens, least_score).select("context").checkpoint()
    introduced = tokens.where("kind IS NULL").join(contexts, "context").groupBy("_row").agg(F.collect_list(F.struct(
        "start", F.lit(len(KINDS)).alias("order"), F.lit("introduced").alias("kind"), "end")).alias("introduced"))
    empty = F.array().cast(introduced.schema["introduced"].dataType)
    return found.join(introduced, "_row", "left").withColumn("introduced", F.coalesce("introduced", empty)).drop("_tokens", "_row")
