"""Secrets in text: known formats, and tokens that are too random to be ordinary text.

Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.spans import apart_from, let, masked, matches, named
from shelfcast.session import new_work_dir, shared_dir

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Kinds in order. Runs are written so that a match takes a whole run at once.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}"
#: Alphabets of the encodings that a token can have, narrowest first.
ALPHABETS = {
    "^[0-9A-Fa-f]+$": "0123456789abcdef",
    "^[A-Z2-7]+=*$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Ordinary text: chance that two letters are equal, and that three are; share
#: of neighbours of different kinds (digit, capital, small letter); correlation of neighbouring vowels.
SAME_TWO, SAME_THREE, KIND_CHANGES, VOWEL_CORRELATION = 0.065, 0.0058, 0.08, -0.3


def known_formats(text: Column) -> Column:
    """Assigned passwords and tokens, access keys and long hexadecimal runs, as named spans."""
    assigned = F.filter(matches(text, ASSIGNED + "[A-Za-z0-9+/_.=-]+"),
                        lambda x: F.char_length(F.regexp_replace(x["value"], "^" + ASSIGNED, "")) >= 12)
    return F.concat(named(assigned, 0, "assign"), named(matches(text, ACCESS_KEY), 1, "access"), named(matches(text, HEX), 2, "hex"))


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above z, by a quadratic exponent."""
    tail = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z > 0, tail).otherwise(1 - tail)


def randomness(value: Column) -> Column:
    """-log10 of the chance that ordinary text looks as random as the token, from three tests.

    Chi-squared: is the token's encoding used more evenly than text uses
    letters? Runs: does the kind of character change more often? Serial
    correlation: are neighbours less dependent than vowels and consonants are?
    """
    n = F.char_length(value).cast("double")
    alphabet = F.lit(float(len(ALPHABETS[""])))
    for pattern, symbols in reversed([x for x in ALPHABETS.items() if x[0]]):
        alphabet = F.when(value.rlike(pattern), float(len(symbols))).otherwise(alphabet)
    letters = F.split(value, "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda s, c: s + F.pow(n - F.char_length(F.replace(value, c, F.lit(""))), F.lit(2)))
    chi_squared = alphabet * squares / n - n
    expected = alphabet * (1 + (n - 1) * SAME_TWO) - n
    spread = alphabet / n * F.sqrt(4 * n * n * n * (SAME_THREE - SAME_TWO**2) + 2 * n * n * SAME_TWO * (1 - SAME_TWO))
    kinds = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "!"), "[A-Z]", "A"), "[a-z]", "a"), "!", "0")
    runs = F.regexp_count(kinds, F.lit("0+|A+|a+|[^0Aa]+")) - 1
    runs_z = (runs - n * KIND_CHANGES) / F.sqrt(n * KIND_CHANGES * (1 - KIND_CHANGES))
    vowels = F.translate(F.regexp_replace(F.lower(value), "[^aeiou]", "0"), "aeiou", "11111")
    share = F.greatest(F.lit(0.5) / n, F.char_length(F.replace(vowels, F.lit("0"), F.lit(""))) / n)
    pairs = F.regexp_count(vowels, F.lit("1(?=1)")) / (n - 1)
    serial_z = ((pairs - share * share) / (share * (1 - share) + 0.01) - VOWEL_CORRELATION) * F.sqrt(n)
    z = ((expected - chi_squared) / spread + F.greatest(F.lit(-4.0), F.least(F.lit(6.0), runs_z)) + F.greatest(F.lit(-3.0), F.least(F.lit(3.0), serial_z))) / 3**0.5
    return -F.log10(_upper_tail(F.least(z, F.lit(12.0))))


def random_tokens(text: Column, known: Column) -> Column:
    """Tokens of 12 characters or more apart from the known spans, each with its length and the evidence that it is random."""
    return F.transform(apart_from(matches(text, TOKEN), known), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), randomness(x["value"]).alias("evidence")))


def _band(length: Column) -> Column:
    """Each length below 32 by itself, as evidence grows fast there; then one band per doubling."""
    return F.when(length < 32, length).otherwise(F.least(F.lit(39), F.floor(F.log2(length.cast("double"))) + 27)).cast("int")


def evidence_limits(tokens: DataFrame, false_share: float = 0.01, steps: int = 50) -> dict[int, float]:
    """Least evidence per length band at which at most ``false_share`` of the tokens found are ordinary text.

    The Benjamini-Hochberg rule over all tokens of ``tokens.tokens``, on counts
    per 1/``steps`` of evidence: a table of fixed size, whatever the corpus.
    """
    each = tokens.select(F.explode("tokens").alias("x")).select(
        _band(F.col("x.end") - F.col("x.start")).alias("band"), F.floor(F.least(F.col("x.evidence"), F.lit(40.0)) * steps).cast("int").alias("step"))
    limits: dict[int, float] = {}
    counts: dict[int, dict[int, int]] = {}
    for band, step, n in each.groupBy("band", "step").count().collect():
        counts.setdefault(band, {})[step] = n
    for band, found in counts.items():
        total, above = sum(found.values()), 0
        for step in sorted(found, reverse=True):
            above += found[step]
            if 10 ** (-step / steps) <= false_share * above / total:
                limits[band] = step / steps
    return limits


def over_limits(tokens: Column, limits: dict[int, float]) -> Column:
    """Named spans of the tokens whose evidence reaches the limit of their length."""
    least = F.array(*(F.lit(limits.get(band)).cast("double") for band in range(40)))
    reached = lambda x: F.coalesce(x["evidence"] >= F.get(least, _band(x["end"] - x["start"])), F.lit(False))
    return named(F.filter(tokens, reached), 3, "random")


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Replace ``text`` with ``known`` and ``random``: arrays of (start, order, kind, end) in code points.

    Null text counts as empty. Columns named known, random or tokens are replaced.
    """
    shared_dir(docs.sparkSession)
    found = docs.withColumn("known", known_formats(F.col("text"))).withColumn("tokens", random_tokens(F.col("text"), F.col("known")))
    found = found.drop("text", "random").checkpoint()
    return found.withColumn("random", over_limits(F.col("tokens"), evidence_limits(found, false_share))).drop("tokens")


def redact_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Replace all secrets in ``text`` by a mask; ``n_chars``, where there is one, follows the new text."""
    spark = docs.sparkSession
    spans = lambda known: F.struct(known.alias("known"), random_tokens(F.col("text"), known).alias("tokens"))
    # Written once, as the limits follow from all tokens and the texts are masked after that.
    folder = new_work_dir(spark, "secrets")
    docs.select(F.struct("*").alias("doc"), let(known_formats(F.col("text")), spans).alias("spans")).write.parquet(folder)
    found = spark.read.parquet(folder)
    limits = evidence_limits(found.select("spans.tokens"), false_share)
    clean = found.select("doc", masked(F.col("doc.text"), F.concat("spans.known", over_limits(F.col("spans.tokens"), limits)), "[SECRET]").alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.char_length("clean")}
    return clean.select(*((new[f.name].cast(f.dataType) if f.name in new else F.col("doc")[f.name]).alias(f.name) for f in docs.schema))
