"""Select columns, rows and scalar values from a DataFrame of any schema."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    row_number,
    struct,
    when,
    zeroifnull,
)

from shelftrail.execution import materialize
from shelftrail.functions.columns import (
    ColumnOrName,
    as_column,
    as_literal,
    quoted,
    sort_order,
)
from shelftrail.operators.skew import fingerprint, is_small

# This many 8-byte fingerprints produce a broadcast of a few tens of megabytes.
MAX_BROADCAST_FINGERPRINTS = 1_000_000

# Duplicates are estimated by sampling one in this many fingerprints.
DUPLICATE_SAMPLE_SIZE = 1_024


def columns_except(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return the column names in schema order, omitting those in `exclude` (case-insensitive)."""
    excluded = {name.lower() for name in exclude}
    return [name for name in df.columns if name.lower() not in excluded]


def star(
    df: DataFrame,
    exclude: Sequence[str] = (),
    prefix: str = "",
    suffix: str = "",
    alias: str | None = None,
) -> list[Column]:
    """Build a select list of all columns not in `exclude`, renamed with `prefix` and `suffix`.

    `alias` is the alias of `df` in a join, used to select the columns from that side.
    """
    qualifier = f"{quoted(alias)}." if alias else ""
    return [
        col(qualifier + quoted(name)).alias(prefix + name + suffix)
        for name in columns_except(df, exclude)
    ]


def filter_rows(df: DataFrame, where: Column | str | None) -> DataFrame:
    """Return the rows matching `where`, or all rows if it is None."""
    return df if where is None else df.filter(where)


def filter_not_null(df: DataFrame, *column_names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in column_names)
    )


def distinct_rows(
    df: DataFrame, mostly_unique: Sequence[str] = (), even_if_small: bool = False
) -> DataFrame:
    """Remove exact duplicate rows, treating nulls as equal.

    For a stored table with long strings, pass a few short columns as `mostly_unique`. Only their
    fingerprints are then shuffled, plus the full rows that share a fingerprint. This falls back to
    a full shuffle if there are too many duplicate fingerprints to broadcast, or if the table has
    few rows and `even_if_small` is not set (set it for large rows). The result is the same either
    way.
    """
    duplicate_fingerprints = (
        find_duplicate_fingerprints(df, mostly_unique, even_if_small)
        if mostly_unique
        else None
    )
    if duplicate_fingerprints is None:
        return df.distinct()
    join_condition = fingerprint(mostly_unique) == col("_mark")
    candidates_df = df.join(duplicate_fingerprints, join_condition, "left_semi")
    return df.join(duplicate_fingerprints, join_condition, "left_anti").union(
        candidates_df.distinct()
    )


def find_duplicate_fingerprints(
    df: DataFrame, columns: Sequence[str], even_if_small: bool = False
) -> DataFrame | None:
    """Return each duplicated `fingerprint` of the columns as `_mark`, with a broadcast hint.

    Returns None if there are too many to broadcast or the table is too small to benefit. The scan
    that counts rows also estimates duplicates, so a table with far too many is not scanned twice.
    """
    fingerprint_col = fingerprint(columns)
    sampled_df = df.groupBy(
        when(fingerprint_col % DUPLICATE_SAMPLE_SIZE == 0, fingerprint_col).alias(
            "_mark"
        )
    ).count()
    count_exprs = zeroifnull(F.sum("count")), expr(
        "count_if(_mark IS NOT NULL AND count > 1)"
    )
    total_rows, sampled_duplicate_count = sampled_df.agg(*count_exprs).first()
    if is_small(df.sparkSession, total_rows) and not even_if_small:
        return None
    if sampled_duplicate_count * DUPLICATE_SAMPLE_SIZE > MAX_BROADCAST_FINGERPRINTS:
        return None
    duplicates_df = materialize(
        df.groupBy(fingerprint_col.alias("_mark"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    return (
        broadcast(duplicates_df)
        if duplicates_df.count() <= MAX_BROADCAST_FINGERPRINTS
        else None
    )


def deduplicate(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the first row per key in the given order. Null is treated as a regular key value.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits one
    row per key, so no single task receives all rows of a hot or heavily duplicated key.
    """
    keys = [as_column(key) for key in partition_by]
    window = Window.partitionBy(*keys).orderBy(*(sort_order(order_by) or keys))
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the table's `row_count`."""
    return df.agg(count("*").alias("row_count"))


def with_single_value(
    df: DataFrame, query: DataFrame, name: str, default: Any = None
) -> DataFrame:
    """Add the first value of `query` to every row, or `default` if `query` has no rows.

    A null value is preserved. It is a scalar subquery, so it is computed once, without a join.
    """
    subquery = (
        query.limit(1)
        .select(struct(as_column(query.columns[0]).alias("value")))
        .scalar()
    )
    return df.withColumn(
        name, coalesce(subquery, struct(as_literal(default).alias("value"))).value
    )


def preview(df: DataFrame, rows: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first rows by `order_by`, then all other columns, with the table's `total_rows`."""
    sort_cols = [*order_by, *columns_except(df, order_by)]
    # Compute an upper bound from the leading sort column alone, so the scan can skip rows above it.
    leading_col = as_column(sort_cols[0])
    lowest_values_df = (
        df.select(leading_col)
        .filter(leading_col.isNotNull())
        .orderBy(leading_col)
        .limit(rows)
    )
    upper_bound = lowest_values_df.agg(F.max(leading_col)).scalar()
    candidates_df = (
        df.filter(leading_col <= upper_bound)
        if lowest_values_df.count() == rows
        else df
    )
    top_rows_df = candidates_df.orderBy(*sort_order(sort_cols)).limit(rows)
    return with_single_value(top_rows_df, row_count(df), "total_rows")


def column_values(
    df: DataFrame,
    column: ColumnOrName,
    max_records: int | None = None,
    where: Column | str | None = None,
    rank_by: Column | None = None,
    descending: bool = True,
) -> DataFrame:
    """Return a column's distinct values, including null, as sorted rows of `value` and `n_records`.

    The most frequent value comes first, unless `rank_by` specifies another aggregate to sort by.
    Ties are broken by ascending value. With `max_records`, each task emits at most that many rows.
    """
    rank_expr = count("*") if rank_by is None else rank_by
    direction = desc_nulls_last if descending else asc_nulls_last
    ranked_df = (
        filter_rows(df, where)
        .groupBy(as_column(column).alias("value"))
        .agg(count("*").alias("n_records"), rank_expr.alias("_rank"))
        .orderBy(direction("_rank"), asc_nulls_last("value"))
    )
    return (ranked_df if max_records is None else ranked_df.limit(max_records)).drop(
        "_rank"
    )
