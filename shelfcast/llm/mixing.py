"""Mixing document sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Add each source's target to (source, source_size) rows; the targets share the sum of all sizes.

    Sources in code-point order, null last, have the given weights, repeating.
    A target stops at ``most`` times its source's size and the excess goes to
    the others by weight. Works on one row per source, never on documents.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighted = sources.withColumn("_weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    # Sources reach their limit in order of limit / weight. `_level` is the
    # share per unit of weight once all earlier ones have stopped at theirs.
    by_limit = Window.orderBy(F.col("source_size") * most / F.col("_weight"), F.col("source").isNull(), "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    levels = weighted.withColumns({"_level": F.struct(F.row_number().over(by_limit), (left / open_weight).alias("share")),
                                   "_limit": F.col("source_size") * most})
    below = F.col("_limit") >= F.col("_level.share") * F.col("_weight")
    reached = F.min(F.when(below, F.col("_level"))).over(everything)["share"]  # of the first that stays below its limit
    target = F.least("_limit", F.coalesce(reached * F.col("_weight"), F.col("_limit")))
    return levels.withColumn("target", target.cast("double")).drop("_weight", "_level", "_limit")


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str], order: list[str]) -> DataFrame:
    """Add ``quota``: seats by the highest quotients votes / 1, votes / 3, votes / 5, ... in each group ``within``.

    Ties go by ``order``. ``seats`` must be equal in all rows of a group. Seats
    that every party is sure of are counted at once, so two rows per party at
    most are ranked.
    """
    group = Window.partitionBy(*within)
    total, parties_n = F.sum(votes).over(group), F.count("*").over(group)
    sized = parties.withColumns({"_seats": seats, "_total": total, "_half": parties_n / 2 + 1})
    rounded = lambda divisor: F.floor(F.col(votes) / divisor + 0.5)
    sure = F.when(F.col("_seats") > F.col("_half"), rounded(F.col("_total") / (F.col("_seats") - F.col("_half"))))
    sized = sized.withColumns({
        "_sure": F.coalesce(sure, F.lit(0)).cast("long"),
        "_most": F.coalesce(F.when(F.col("_total") > 0, rounded(F.col("_total") / (F.col("_seats") + F.col("_half")))), F.lit(0)).cast("long")})
    open_seats = F.col("_seats") - F.sum("_sure").over(group)
    claims = sized.withColumn("_open", open_seats).withColumn(
        "_claim", F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))))
    quotient = F.col(votes) / (2 * F.col("_claim") - 1)
    ranked = claims.withColumn("_rank", F.row_number().over(group.orderBy(quotient.desc_nulls_last(), *order)))
    won = F.count(F.when(F.col("_claim").isNotNull() & (F.col("_rank") <= F.col("_open")), 1))
    return ranked.groupBy(*parties.columns).agg((F.first("_sure") + won).alias("quota"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, block_words: int = 32,
                shard_docs: int = 4000, seed: int = 17) -> DataFrame:
    """Decide how many words of each document a mix with the sources' target shares takes.

    ``docs`` has ``source``, ``size`` (words) and ``doc_id``. Adds
    source_size, target (of its source) and taken (words, repeats counted, at
    most ``most`` times the size); columns of these names are replaced.

    Each source's documents are dealt to shards and laid end to end in seeded
    order, cut into blocks of ``block_words``. Sources, then the shards of
    each, get whole numbers of blocks; a shard takes every block as often as
    its quota allows and the rest from a seeded place on. Documents without
    words take none. Equal input gives equal results, whatever its partitions.
    """
    docs = docs.drop("source_size", "target", "taken")
    sources = source_targets(docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("_docs")), weights, most)
    seats = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = apportion(sources, "target", seats, [], ["source"]).withColumnRenamed("quota", "_quota").withColumn(
        "_shards", F.ceil(F.col("_docs") / shard_docs))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = docs.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    dealt = dealt.withColumns({"_order": order, "_shard": F.pmod(order, F.col("_shards"))})
    shards = dealt.groupBy("source", "_shard").agg(F.sum("size").alias("_words"), F.first("_quota").alias("_quota"))
    shards = apportion(shards, "_words", F.col("_quota"), ["source"], ["_shard"]).select(
        F.col("source").alias("_source"), F.col("_shard").alias("_in"), "_words", "quota")
    placed = dealt.withColumn("_end", F.sum("size").over(
        Window.partitionBy("source", "_shard").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_in")))
    blocks = F.ceil(F.col("_words") / block_words)
    placed = placed.withColumns({"_blocks": blocks, "_start": F.col("_end") - F.col("size")}).withColumns({
        "_rounds": F.floor(F.col("quota") / F.col("_blocks")), "_rest": F.col("quota") % F.col("_blocks"),
        "_from": F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), F.col("_blocks"))})
    # The rest is a run of blocks from `_from` on, which may go round the end.
    overlap = lambda a, b: F.greatest(F.lit(0), F.least("_end", b * block_words) - F.greatest("_start", a * block_words))
    past = F.greatest(F.lit(0), F.col("_from") + F.col("_rest") - F.col("_blocks"))
    rest = overlap(F.col("_from"), F.least("_blocks", F.col("_from") + F.col("_rest"))) + overlap(F.lit(0), past)
    taken = F.when(F.col("size") > 0, F.least(F.floor(F.col("size") * most), F.col("_rounds") * F.col("size") + rest))
    return placed.select(*docs.columns, "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))
