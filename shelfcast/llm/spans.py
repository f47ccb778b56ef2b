"""Positions of pattern matches in text, as Spark columns.

A text can have very many matches, so arrays are never built up item by item,
nor compared item with item: both go by blocks of about the square root of
their length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for every item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """The items as an array of arrays, each about as long as there are arrays."""
    step = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(items)))).cast("int")
    return let(step, lambda n: F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / n).cast("int")), lambda i: F.slice(items, i * n + 1, n)))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of some whole numbers, the combination of 0 and all before it; one more entry has all of them."""
    def along(block: Column) -> Column:
        return F.aggregate(block, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def joined_up(blocks: Column) -> Column:
        return let(along(F.transform(blocks, lambda x: F.element_at(x, -1))), lambda before: F.concat(
            F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda x, b: F.transform(F.slice(x, F.lit(1), F.size(x) - 1), lambda v: combine(b, v)))),
            F.slice(before, -1, 1)))

    return F.when(F.size(values) > 64, let(F.transform(_blocks(values), along), joined_up)).otherwise(along(values))


def matches(text: Column, pattern: str) -> Column:
    """All non-overlapping matches from the left: start and end in code points, the text, and what lies between it and the match before.

    Spark has no function for positions, so they are added up from the pieces
    between matches. Null text has no match. ``pattern`` must not match empty text.
    """
    def placed(zipped: Column) -> Column:
        sizes = F.transform(zipped, lambda x: F.char_length(x["piece"]) + F.char_length(x["value"]))
        return F.zip_with(zipped, F.slice(running(sizes, lambda a, b: a + b), F.lit(1), F.size(zipped)), lambda x, at: let(at + F.char_length(x["piece"]), lambda start: F.struct(
            start.alias("start"), (start + F.char_length(x["value"])).alias("end"), x["value"].alias("value"), x["piece"].alias("before"))))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    found = let(values, lambda v: placed(F.zip_with(F.slice(pieces, F.lit(1), F.size(v)), v, lambda a, b: F.struct(a.alias("piece"), b.alias("value")))))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string,before:string>>"))


def named(spans: Column, order: int, kind: str) -> Column:
    """The spans as (start, order, kind, end), which sort by start and then by ``order``."""
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of named spans in order, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def apart_from(spans: Column, others: Column) -> Column:
    """Those of the spans, which are in order, that overlap none of the others."""
    meets = lambda x, start, end: (x["start"] < end) & (start < x["end"])
    near = lambda block, others: F.filter(others, lambda y: meets(y, F.get(block, F.lit(0))["start"], F.element_at(block, -1)["end"]))
    alone = lambda block, others: F.filter(block, lambda x: ~F.exists(others, lambda y: meets(x, y["start"], y["end"])))
    by_block = lambda s, o: F.flatten(F.transform(_blocks(s), lambda block: let(near(block, o), lambda some: alone(block, some))))
    return let(spans, lambda s: let(others, lambda o: F.when((F.size(s) == 0) | (F.size(o) == 0), s).when(F.size(s) > 64, by_block(s, o)).otherwise(alone(s, o))))


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    def cut(text: Column, pieces: Column, base: Column) -> Column:
        """Of each piece the text before its span, and the mask."""
        return F.transform(pieces, lambda x: F.concat(F.substring(text, x["from"] - base + 1, x["start"] - x["from"]), F.lit(mask)))

    def by_block(text: Column, pieces: Column) -> Column:
        # Finding a place in a text takes time in proportion to the place, so each block's own stretch is cut out first.
        stretch = lambda block, base: F.substring(text, base + 1, F.element_at(block, -1)["start"] - base)
        return F.flatten(F.transform(_blocks(pieces), lambda block: let(F.get(block, F.lit(0))["from"], lambda base: let(stretch(block, base), lambda part: cut(part, block, base)))))

    def replaced(ordered: Column) -> Column:
        return let(running(F.transform(ordered, lambda x: x["end"]), lambda a, b: F.greatest(a, b)), lambda reach: let(
            F.filter(F.zip_with(F.slice(reach, F.lit(1), F.size(ordered)), ordered, lambda a, x: F.struct(a.alias("from"), x["start"].alias("start"))), lambda x: x["start"] >= x["from"]),
            lambda pieces: F.concat(F.array_join(by_block(text, pieces), ""), F.substring(text, F.element_at(reach, -1) + 1, F.char_length(text)))))

    return let(spans, lambda s: F.when(F.size(s) > 0, let(F.array_sort(s), replaced)).otherwise(text))
