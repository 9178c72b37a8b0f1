"""Null-safe and zero-safe arithmetic, equal-width bucketing and great-circle distances."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

from shelftrail.functions.columns import ColumnOrName, as_column

# Radius of the spherical Earth model, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def safe_add(columns: Sequence[ColumnOrName]) -> Column:
    """Sum the columns, treating nulls as 0."""
    return reduce(operator.add, _nulls_as_zero(columns))


def safe_subtract(columns: Sequence[ColumnOrName]) -> Column:
    """Subtract the remaining columns from the first, treating nulls as 0."""
    return reduce(operator.sub, _nulls_as_zero(columns))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def width_bucket(
    value: ColumnOrName,
    min_value: Column | float,
    max_value: Column | float,
    num_buckets: Column | int,
) -> Column:
    """Return the equal-width bucket number, from 1 to `num_buckets`.

    Values below `min_value` get 0, and values at or above `max_value` get `num_buckets + 1`.
    """
    return F.width_bucket(
        as_column(value), lit(min_value), lit(max_value), lit(num_buckets)
    )


def haversine(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Compute great-circle distance from coordinates in degrees; null unless all are finite."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    lat1, lon1, lat2, lon2 = (radians(as_column(c)) for c in (lat1, lon1, lat2, lon2))
    lat_term = sin((lat2 - lat1) / 2) ** 2
    lon_term = cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    # Clamp the sum: floating-point error can push it outside [0, 1], where the result is undefined.
    half_chord = sqrt(least(greatest(lat_term + lon_term, lit(0.0)), lit(1.0)))
    is_finite = F.abs(lat1 + lon1 + lat2 + lon2) < float("inf")
    return when(
        is_finite, asin(half_chord) * (2 * EARTH_RADIUS_MILES) * UNITS_PER_MILE[unit]
    )


def _nulls_as_zero(columns: Sequence[ColumnOrName]) -> list[Column]:
    if isinstance(columns, str) or not columns:
        raise ValueError("expected a list of one or more columns")
    return [coalesce(as_column(c), lit(0)) for c in columns]
