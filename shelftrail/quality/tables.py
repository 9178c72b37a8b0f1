"""Cross-table data quality checks. Both inputs are reduced before they are compared."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import DecimalType, FractionalType, StructField

from shelftrail.functions.columns import as_column
from shelftrail.operators.selection import columns_except, filter_rows
from shelftrail.operators.skew import lookup_join


def check_relationships(
    df: DataFrame,
    parents: DataFrame,
    column: str,
    field: str,
    from_condition: Column | str | None = None,
    to_condition: Column | str | None = None,
) -> DataFrame:
    """Return rows whose non-null `column` matches no parent `field`, after filtering each side."""
    children_df = filter_rows(df, from_condition).filter(col(column).isNotNull())
    parent_keys_df = (
        filter_rows(parents, to_condition).select(col(field).alias(column)).distinct()
    )
    return lookup_join(children_df, parent_keys_df, [column], "left_anti").select(
        *map(as_column, df.columns)
    )


def check_equal_rowcount(
    a: DataFrame, b: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return `count_a`, `count_b` and their absolute difference `diff_count` for every group.

    The difference is null for groups that exist on only one side or have a null in their key. With
    `strict`, key matching is null-safe and a missing side counts as 0.
    """
    counts_df = _count_rows_by_group(a, b, group_by, strict)
    return counts_df.withColumn("diff_count", F.abs(col("count_a") - col("count_b")))


def check_fewer_rows_than(
    a: DataFrame, b: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return both row counts and `row_count_delta` for every group.

    The delta is 0 if `a` has fewer rows, 1 for a tie, and the excess row count otherwise. Groups
    are matched as in `check_equal_rowcount`.
    """
    excess = col("count_a") - col("count_b")
    delta = when(excess >= 0, greatest(excess, lit(1))).otherwise(0)
    return (
        _count_rows_by_group(a, b, group_by, strict)
        .withColumn("row_count_delta", delta)
        .withColumnsRenamed(
            {"count_a": "count_our_model", "count_b": "count_comparison_model"}
        )
    )


def check_equality(
    a: DataFrame,
    b: DataFrame,
    compare_columns: Sequence[str] = (),
    exclude_columns: Sequence[str] = (),
    precision: int | None = None,
    whole_digits: int | None = None,
) -> DataFrame:
    """Return distinct rows found on one side only, with `which_diff` 'a_minus_b' or 'b_minus_a'.

    Both tables must have the same columns unless `compare_columns` is given. With a nonzero
    `precision`, fractional values are first rounded half up to that many decimal places. If
    `whole_digits` is also set, floats are cast to decimals with that many integer digits, and
    overflowing or non-finite values become null.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give either compare_columns or exclude_columns, not both")
    col_names = list(compare_columns) or columns_except(a, exclude_columns)
    if not compare_columns:
        b_col_names = columns_except(b, exclude_columns)
        if unmatched_cols := {name.lower() for name in col_names} ^ {
            name.lower() for name in b_col_names
        }:
            raise ValueError(
                f"only one of the tables has the columns {sorted(unmatched_cols)}"
            )

    columns = [as_column(name) for name in col_names]

    def normalize_and_tag(df: DataFrame, in_a: bool) -> DataFrame:
        rounded_cols = [
            _round_column(field, precision, whole_digits)
            for field in df.select(*columns).schema
        ]
        return df.select(lit(in_a).alias("_in_a"), *rounded_cols)

    which_diff = when(col("_only_in_a"), "a_minus_b").otherwise("b_minus_a")
    return (
        normalize_and_tag(a, in_a=True)
        .union(normalize_and_tag(b, in_a=False))
        .groupBy(*columns)
        .agg(bool_and("_in_a").alias("_only_in_a"), bool_or("_in_a").alias("_in_a"))
        .filter("_only_in_a OR NOT _in_a")
        .select(which_diff.alias("which_diff"), *columns)
    )


def check_cardinality_equality(
    a: DataFrame, b: DataFrame, column: str, field: str
) -> DataFrame:
    """Return value and frequency (`num_rows`) pairs found in only one of `a.column`, `b.field`."""
    tagged_a_df = a.select(column, lit(True).alias("_in_a"))
    return (
        tagged_a_df.union(b.select(field, lit(False)))
        .groupBy(column)
        .agg(count_if("_in_a").alias("_a"), count_if(~col("_in_a")).alias("_b"))
        .filter("_a <> _b")
        .select(column, explode(array("_a", "_b")).alias("num_rows"))
        .filter("num_rows > 0")
    )


def _count_rows_by_group(
    a: DataFrame, b: DataFrame, group_by: Sequence[str], strict: bool
) -> DataFrame:
    """Count rows per group in both tables with a single aggregation, avoiding a join."""
    union_df = a.select(*group_by, lit("a").alias("_side")).union(
        b.select(*group_by, lit("b"))
    )
    split_by_side = lit(False)
    for name in () if strict else group_by:
        split_by_side |= col(name).isNull()
    group_keys = [*group_by, when(split_by_side, col("_side"))] if group_by else []
    counts_df = union_df.groupBy(*group_keys).agg(
        *[count_if(col("_side") == side).alias(f"count_{side}") for side in "ab"]
    )

    def null_if_absent(side: str, column: str) -> Column:
        return when(col(f"count_{side}") > 0, col(column))

    return counts_df.select(
        *[
            null_if_absent(side, name).alias(f"{name}_{side}")
            for name in group_by
            for side in "ab"
        ],
        "count_a" if strict else null_if_absent("a", "count_a").alias("count_a"),
        "count_b" if strict else null_if_absent("b", "count_b").alias("count_b"),
    )


def _round_column(
    field: StructField, precision: int | None, whole_digits: int | None
) -> Column:
    value = as_column(field.name)
    if precision and isinstance(field.dataType, DecimalType):
        value = F.round(value, precision)
    elif precision and isinstance(field.dataType, FractionalType):
        if whole_digits is None:
            value = F.round(value.cast("double"), precision)
        else:
            value = value.try_cast(DecimalType(whole_digits + precision, precision))
    return value.alias(field.name)
