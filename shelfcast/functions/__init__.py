"""Reusable column expressions."""

from shelfcast.functions.columns import (
    hours_between,
    iso_week,
    mae,
    number_key,
    parsed_number,
    steady_mean,
    steady_sum,
    wape,
    week_start,
    yearly_cosine,
    yearly_sine,
)

__all__ = [
    "hours_between", "iso_week", "mae", "number_key", "parsed_number",
    "steady_mean", "steady_sum", "wape", "week_start", "yearly_cosine", "yearly_sine",
]
