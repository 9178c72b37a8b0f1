"""Single-table checks on values and groups. Each uses map-side partial aggregation."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from shelftrail.functions import shift_time
from shelftrail.functions.columns import ColumnOrName, as_column, as_literal


def check_accepted_values(
    df: DataFrame, column: ColumnOrName, values: Sequence[Any]
) -> DataFrame:
    """Return each non-null value (`value_field`) not in `values`, with its `n_records`."""
    value = as_column(column)
    invalid_df = df.filter(value.isNotNull() & ~value.isin(list(values)))
    return invalid_df.groupBy(value.alias("value_field")).agg(
        count("*").alias("n_records")
    )


def check_not_accepted_values(
    df: DataFrame, column: ColumnOrName, values: Sequence[Any]
) -> DataFrame:
    """Return each of the disallowed `values` that occurs in the column, as `value_field`."""
    value = as_column(column)
    return (
        df.filter(value.isin(list(values)))
        .select(value.alias("value_field"))
        .distinct()
    )


def check_unique(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return each duplicated non-null value (`unique_field`), with its `n_records`."""
    values_df = df.select(as_column(column).alias("unique_field")).filter(
        "unique_field IS NOT NULL"
    )
    return check_unique_combination(values_df, ["unique_field"])


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicated combination of `columns` with its `n_records`. Nulls compare equal."""
    return (
        df.groupBy(*columns).agg(count("*").alias("n_records")).filter("n_records > 1")
    )


def check_single_current(
    df: DataFrame, key: str, is_current: ColumnOrName = "is_current"
) -> DataFrame:
    """Return each key (`k`) whose count of current rows (`cnt`) is not 1."""
    current_count = count_if(as_column(is_current)).alias("cnt")
    return df.groupBy(col(key).alias("k")).agg(current_count).filter("cnt <> 1")


def check_at_least_one(
    df: DataFrame, column: ColumnOrName, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each group in which the column is always null, with its `row_count`.

    Without `group_by`, an empty table also fails, and the scan stops at the first non-null value.
    """
    counts_df = df.groupBy(*group_by).agg(
        count("*").alias("row_count"), count(as_column(column)).alias("_values")
    )
    violations_df = counts_df.filter("_values = 0").drop("_values")
    if group_by or df.filter(as_column(column).isNotNull()).isEmpty():
        return violations_df
    return violations_df.limit(0)


def check_not_constant(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each group whose non-null values are all equal, with that value.

    Comparing min and max avoids the extra shuffle of a distinct count.
    """
    min_max_df = df.groupBy(*group_by).agg(
        F.min(column).alias("_min"), F.max(column).alias("_max")
    )
    value_cols = [] if column in group_by else [col("_min").alias(column)]
    return min_max_df.filter("_min = _max").select(*group_by, *value_cols)


def check_not_null_proportion(
    df: DataFrame,
    column: ColumnOrName,
    at_least: float,
    at_most: float = 1.0,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return each group whose `not_null_proportion` is outside [at_least, at_most]."""
    proportion = try_divide(count(as_column(column)), count("*"))
    return (
        df.groupBy(*group_by)
        .agg(proportion.alias("not_null_proportion"))
        .filter(~col("not_null_proportion").between(at_least, at_most))
    )


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    run_time: datetime,
    ignore_time_component: bool = False,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return each group whose `most_recent` timestamp is older than the `threshold`.

    The threshold is `interval` units of `datepart` before `run_time`.
    """
    most_recent = F.max(field)
    threshold = shift_time(as_literal(run_time), datepart, -interval)
    if ignore_time_component:
        most_recent = most_recent.cast("date")
        threshold = threshold.cast("date")
    return (
        df.groupBy(*group_by)
        .agg(most_recent.alias("most_recent"), threshold.alias("threshold"))
        .filter("most_recent < threshold")
    )
