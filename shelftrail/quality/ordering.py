"""Sequence and range checks on ordered rows, per group or across a whole table.

Duplicates are aggregated into counts before windowing, and long sequences are split into chunks.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_add

from shelftrail.functions import shift_time
from shelftrail.operators.overlaps import overlapping_pairs
from shelftrail.operators.sequences import COPY_COUNT_COL, count_with_neighbors
from shelftrail.operators.skew import repeat_rows

# Required comparison between a range's upper bound and the next lower bound, per `gaps` mode.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def check_no_overlaps(
    df: DataFrame, key: str, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Return each ordered pair of a key's versions with overlapping, non-identical intervals."""
    return overlapping_pairs(df, key, valid_from, valid_to)


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int | float = 1,
    datepart: str | None = None,
    group_by: Sequence[str] = (),
    ignore_repeats: bool = False,
) -> DataFrame:
    """Return values that are not one step after the preceding value, `previous_<column>`.

    The step size is `interval`, in `datepart` units for dates and timestamps. The first value and
    nulls pass. Each duplicate after a value's first occurrence fails unless `ignore_repeats` is set.
    """
    previous_col = f"previous_{column}"
    non_null_df = df.filter(col(column).isNotNull())
    neighbors_df = count_with_neighbors(
        non_null_df, group_by, [column], previous={previous_col: column}
    )
    if datepart:
        expected = shift_time(previous_col, datepart, interval)
    else:
        expected = try_add(previous_col, lit(interval))
    is_out_of_sequence = col(previous_col).isNotNull() & ~col(column).eqNullSafe(
        expected
    )
    if ignore_repeats:
        return neighbors_df.filter(is_out_of_sequence).drop(COPY_COUNT_COL)

    # Compare the first occurrence with the previous value, and duplicates with their own value.
    pairs_df = neighbors_df.selectExpr(
        *group_by,
        column,
        f"stack(2, {previous_col}, 1L, {column}, {COPY_COUNT_COL} - 1) AS ({previous_col}, _rows)",
    )
    return repeat_rows(pairs_df.filter(is_out_of_sequence), "_rows")


def check_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
) -> DataFrame:
    """Return ranges that are empty, reversed, or violate the `gaps` rule against the next range.

    `gaps` is 'allowed', 'not_allowed' or 'required'. Ranges are ordered by lower then upper bound
    and returned as `lower_bound`, `upper_bound` and `next_lower_bound`. A range with a null bound
    fails, as does the range preceding a null lower bound.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps must be one of {', '.join(GAP_RULES)}, not {gaps!r}")
    bound_cols = ["lower_bound", "upper_bound"]
    ranges_df = df.select(
        *partition_by, col(lower).alias(bound_cols[0]), col(upper).alias(bound_cols[1])
    )
    lead_cols = {"_next_lower": "lower_bound", "_next_copies": COPY_COUNT_COL}
    neighbors_df = count_with_neighbors(
        ranges_df, partition_by, bound_cols, following=lead_cols
    )

    # Compare the last occurrence with the next range, and earlier duplicates with their own range.
    pairs_df = neighbors_df.selectExpr(
        *partition_by,
        *bound_cols,
        f"""stack(2,
            _next_lower, _next_copies IS NULL, 1L,
            lower_bound, false, {COPY_COUNT_COL} - 1
        ) AS (next_lower_bound, _is_last, _rows)""",
    )
    compare_bounds = operator.le if zero_length_range_allowed else operator.lt
    is_valid = compare_bounds(col("lower_bound"), col("upper_bound")) & (
        col("_is_last") | GAP_RULES[gaps](col("upper_bound"), col("next_lower_bound"))
    )
    return repeat_rows(
        pairs_df.filter(~is_valid.eqNullSafe(True)).drop("_is_last"), "_rows"
    )
