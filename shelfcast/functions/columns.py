"""Column expressions shared by the operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as typed at a till: optional sign, digits with an
# optional fraction. Anything else ('abc', '', 'NaN', 'inf') is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def parsed_number(text: Column) -> Column:
    """The number a text holds, or NULL when it is not a finite decimal."""
    # Adding zero turns -0 into 0; so many digits that the number overflows are no finite number.
    number = text.try_cast("double") + F.lit(0.0)
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < F.lit(math.inf)), number)


def number_key(text: Column) -> Column:
    """A comparison key: the parsed number when the text parses, else the text.

    '2' and '2.0' share a key; 'abc' keeps its own; NULL stays NULL.
    """
    return F.coalesce(parsed_number(text).cast("string"), F.concat(F.lit("\u0000"), text))


def steady_sum(value: Column) -> Column:
    """The sum of a double column, equal bit for bit whatever the order and partitioning of the rows.

    Plain sums of doubles are rounded at every step, so their last digits
    follow the order. Here each value is cut into parts on fixed grids (multiples
    of 2^-10, 2^-36 and 2^-62), whose sums need no rounding: up to a total of
    2^43 and 2^28 rows in a group. Beyond that it is as exact as a plain sum.
    """
    rest, small = value, F.abs(value) < F.lit(2.0 ** 53)
    sums = []
    for bits in (10, 36, 62):
        part = F.rint(rest * F.lit(2.0 ** bits)) / F.lit(2.0 ** bits)
        sums.append(F.sum(F.when(small, part).otherwise(F.lit(0.0) if sums else value)))
        rest = rest - part
    return sums[0] + (sums[1] + sums[2])


def steady_mean(value: Column) -> Column:
    """The mean of the non-NULL values, as steady as ``steady_sum``; NULL without any."""
    return F.try_divide(steady_sum(value), F.count(value))


def week_start(ts: Column) -> Column:
    """Monday on or before the calendar day of a date or timestamp."""
    return F.trunc(ts.cast("date"), "week")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number (1..53) of a date."""
    return F.weekofyear(d)


def yearly_sine(week_of_year: Column, period: int = 52) -> Column:
    return F.sin(F.lit(2 * math.pi) * week_of_year / F.lit(period))


def yearly_cosine(week_of_year: Column, period: int = 52) -> Column:
    return F.cos(F.lit(2 * math.pi) * week_of_year / F.lit(period))


def wape(actual: Column, predicted: Column) -> Column:
    """Pooled weighted absolute percentage error as a fraction; NULL on a zero divisor."""
    return F.try_divide(F.sum(F.abs(actual - predicted)), F.sum(F.abs(actual)))


def mae(actual: Column, predicted: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, for timestamps without time zone."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)
