"""Calendar arithmetic on DATE and TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    floor,
    lit,
    make_interval,
    month,
    pmod,
    rpad,
    substring_index,
    timestamp_add,
    unix_date,
    year,
)

from shelftrail.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)

MONTHS_PER_UNIT = {"year": 12, "quarter": 3, "month": 1}
DAYS_PER_UNIT = {"week": 7, "day": 1}
MICROSECONDS_PER_UNIT = {
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}
UNITS = (*MONTHS_PER_UNIT, *DAYS_PER_UNIT, *MICROSECONDS_PER_UNIT)

# Weeks start on Monday, and 1 January 1970 was a Thursday.
DAYS_FROM_MONDAY_TO_EPOCH = 3


def intervals_between(start: ColumnOrName, end: ColumnOrName, datepart: str) -> Column:
    """Count the `datepart` boundaries crossed from `start` to `end`, negative if `end` is earlier.

    For example, 31 January 23:00 to 1 February 01:00 crosses one day and one month boundary.
    """
    unit = _normalize_datepart(datepart)
    return _units_since_origin(as_column(end), unit) - _units_since_origin(
        as_column(start), unit
    )


def shift_time(timestamp: ColumnOrName, datepart: str, amount: Column | int) -> Column:
    """Add `amount` units to `timestamp`, clamping to the last day of a shorter target month.

    Date inputs keep their type for units of a day or more.
    """
    unit = _normalize_datepart(datepart)
    timestamp = as_column(timestamp)
    amount = lit(amount)
    if unit in MONTHS_PER_UNIT:
        return timestamp + make_interval(
            months=(amount * MONTHS_PER_UNIT[unit]).cast("int")
        )
    if unit in DAYS_PER_UNIT:
        return timestamp + make_interval(
            days=(amount * DAYS_PER_UNIT[unit]).cast("int")
        )
    return timestamp_add(unit, amount, timestamp.cast("timestamp_ntz"))


def epoch_microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a DATE or TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    elapsed = as_column(timestamp).cast("timestamp_ntz") - lit(EPOCH.date())
    return (elapsed.cast("decimal(20,6)") * MICROSECONDS_PER_UNIT["second"]).cast(
        "bigint"
    )


def timestamp_text(timestamp: ColumnOrName) -> Column:
    """Format a TIMESTAMP_NTZ as yyyy-MM-dd HH:mm:ss.SSSSSS, the canonical format for hash keys.

    `date_format` would convert through the session time zone and shift times in a DST gap.
    """
    text = as_column(timestamp).cast("string")
    with_dot = substring_index(concat(text, lit(".")), ".", 2)
    return rpad(with_dot, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")


def _normalize_datepart(datepart: str) -> str:
    if datepart.lower() not in UNITS:
        raise ValueError(
            f"datepart must be one of {', '.join(UNITS)}, not {datepart!r}"
        )
    return datepart.lower()


def _units_since_origin(timestamp: Column, unit: str) -> Column:
    date = timestamp.cast("date")
    if unit in MONTHS_PER_UNIT:
        return floor((year(date) * 12 + month(date) - 1) / MONTHS_PER_UNIT[unit])
    if unit in DAYS_PER_UNIT:
        return floor(
            (unix_date(date) + DAYS_FROM_MONDAY_TO_EPOCH) / DAYS_PER_UNIT[unit]
        )
    micros = epoch_microseconds(timestamp)
    micros_per_unit = lit(MICROSECONDS_PER_UNIT[unit])
    return call_function("div", micros - pmod(micros, micros_per_unit), micros_per_unit)
