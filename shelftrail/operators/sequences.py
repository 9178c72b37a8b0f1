"""Skew-resistant ordered window operations (lag, lead, running totals).

`Window.partitionBy(key)` sends all rows of a key to one task. These functions instead run the
window per slice of a hot key (see `slicing`), and still shuffle the rows only once. Without hot
keys the plan is a plain window. The input is counted and sampled first, so `materialize` it if it
is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_first,
    expr,
    first,
    isnull,
    lag,
    lead,
    lit,
    struct,
)
from pyspark.sql.types import DateType

from shelftrail.execution import materialize
from shelftrail.functions.columns import as_column, sort_order
from shelftrail.operators.selection import columns_except, deduplicate
from shelftrail.operators.skew import fingerprint
from shelftrail.operators.slicing import IS_OWN_COL, SLICE_COL, HotKeySlices

COPY_COUNT_COL = "_copies"

# An aggregate function (`F.sum`, `F.min`, `F.max` or `F.bit_or`) and its input expression.
AggregateSpec = tuple[Callable[[str], Column], Column]


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on `keys` and `order_by`, then add lag and lead columns within each key.

    `previous` (lag) and `following` (lead) map output names to source columns. Among duplicates,
    the row with the lowest `tiebreak` is kept.
    """
    slices, previous, following = (
        HotKeySlices(df, keys, order_by),
        previous or {},
        following or {},
    )
    # Leads of sort columns are computed during deduplication, which often avoids a second window.
    order_leads = {
        name: source for name, source in following.items() if source in order_by
    }
    value_leads = {
        name: source for name, source in following.items() if source not in order_by
    }
    deduped_df = _deduplicate_positions(df, slices, tiebreak, order_leads)
    result_df = _add_neighbors(deduped_df, slices, previous, value_leads)
    return result_df.select(
        *map(as_column, dict.fromkeys([*df.columns, *previous, *following]))
    )


def count_with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like `with_neighbors` on `keys` and `order_by` only, with row counts in `COPY_COUNT_COL`."""
    df = df.select(*keys, *order_by)
    # When ordered by date, a key has at most one row per calendar day after aggregation.
    is_bounded = bool(keys) and [df.schema[name].dataType for name in order_by] == [
        DateType()
    ]
    slices = HotKeySlices(df, keys, order_by, is_bounded)
    if is_bounded or slices.crowded is not None or not slices.partition:
        counts_df = slices.assign(_count_copies(df), margins=True)
    else:
        # Aggregate after repartitioning to reuse the shuffle that the window needs anyway.
        counts_df = _count_copies(
            slices.assign(df, margins=True).repartition(*slices.partition)
        )
    return _add_neighbors(counts_df, slices, previous or {}, following or {})


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, AggregateSpec],
    nearby: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `totals` over each key's preceding rows; they are null for its first row.

    Ties in `order_by` are broken deterministically. Duplicate rows may be collapsed, so each row
    has the number of input rows it represents in `COPY_COUNT_COL`, which the totals can reference.
    `nearby` adds `lag` and `lead` columns, which are null across a slice boundary. Duplicates
    always fall in the same slice.
    """
    other_cols = columns_except(df, [*keys, *order_by])
    df = df.withColumn("_spread", fingerprint(other_cols))
    order_by = [*order_by, "_spread"]
    slices = HotKeySlices(df, keys, order_by)
    rows_df = (
        df.withColumn(COPY_COUNT_COL, expr("1L"))
        if slices.crowded is None
        else _count_copies(df)
    )
    rows_df = slices.assign(rows_df).withColumns(
        {name: value for name, (_, value) in totals.items()}
    )
    if slices.hot is not None:
        rows_df = rows_df.unionByName(
            _compute_carryover_totals(rows_df, slices, totals), allowMissingColumns=True
        )

    window = Window.partitionBy(*slices.partition).orderBy(
        *sort_order([IS_OWN_COL, *order_by, *other_cols])
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    new_cols = {
        name: agg_fn(name).over(preceding) for name, (agg_fn, _) in totals.items()
    }
    new_cols |= {name: column.over(window) for name, column in (nearby or {}).items()}
    return _drop_borrowed_rows(rows_df.withColumns(new_cols)).drop("_spread")


def merge_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    tiebreak: Sequence[str],
) -> DataFrame:
    """Collapse each run of a key's consecutive versions with unchanged `columns` into one row.

    `valid_from` is the run's first timestamp, `valid_to` is the next run's, and `merged_versions`
    counts its timestamps. Rows with the same timestamp are deduplicated as in `with_neighbors`.
    """
    slices = HotKeySlices(df, [key], [time_col])
    versions_df = (
        _deduplicate_positions(df, slices, tiebreak, {"valid_to": time_col})
        .filter(IS_OWN_COL)
        .withColumnRenamed(time_col, "valid_from")
        .withColumn("merged_versions", lit(1))
    )
    runs_df = _merge_adjacent_runs(versions_df, slices.partition, columns).drop(
        SLICE_COL
    )
    if slices.hot is not None:
        # Only a slice's first and last runs can cross a boundary, so this window stays small.
        runs_df = materialize(runs_df)
        at_boundary = slices.hot & col("_is_outer")
        runs_df = runs_df.filter(~at_boundary).unionByName(
            _merge_adjacent_runs(runs_df.filter(at_boundary), [key], columns)
        )
    return runs_df.drop("_is_outer")


def neighbor_times(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return each key's distinct timestamps with their `previous_at` and `next_at` timestamps."""
    times_df = df.select(key, time_col)
    return with_neighbors(
        times_df,
        [key],
        [time_col],
        previous={"previous_at": time_col},
        following={"next_at": time_col},
    )


def _deduplicate_positions(
    df: DataFrame,
    slices: HotKeySlices,
    tiebreak: Sequence[str],
    order_leads: Mapping[str, str],
) -> DataFrame:
    """Assign rows to slices and keep one row per position in each, including borrowed rows."""
    is_hot_position = slices.crowded
    if is_hot_position is not None:
        deduped_df = deduplicate(
            df.filter(is_hot_position), [*slices.keys, *slices.order], tiebreak
        )
        df = df.filter(~is_hot_position).unionByName(deduped_df)

    sort_cols = [*sort_order(slices.order), *map(desc_nulls_first, tiebreak)]
    window = Window.partitionBy(*slices.partition).orderBy(*sort_cols)
    sort_key = struct(*slices.order)
    new_cols = {name: lead(source).over(window) for name, source in order_leads.items()}
    new_cols["_is_beaten"] = lead(sort_key).over(window).eqNullSafe(sort_key)
    sliced_df = slices.assign(df, margins=True).withColumns(new_cols)
    return sliced_df.filter("NOT _is_beaten").drop("_is_beaten")


def _add_neighbors(
    df: DataFrame,
    slices: HotKeySlices,
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*slices.partition).orderBy(*sort_order(slices.order))
    new_cols = {name: lag(source).over(window) for name, source in previous.items()}
    new_cols |= {name: lead(source).over(window) for name, source in following.items()}
    return _drop_borrowed_rows(df.withColumns(new_cols))


def _compute_carryover_totals(
    df: DataFrame, slices: HotKeySlices, totals: Mapping[str, AggregateSpec]
) -> DataFrame:
    """Return one borrowed row per hot-key slice, holding the totals of the preceding slices."""
    window = Window.partitionBy(*slices.keys).orderBy(SLICE_COL)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.filter(slices.hot)
        .groupBy(*slices.partition)
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()])
        .withColumns(
            {name: agg_fn(name).over(preceding) for name, (agg_fn, _) in totals.items()}
        )
        .withColumn(IS_OWN_COL, lit(False))
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, partition_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge contiguous runs with equal `columns`. `_is_outer` flags a partition's first and last.

    Only the last row of each merged run is kept; its start and version count are derived using
    the previous retained row.
    """
    window = Window.partitionBy(*partition_by).orderBy(*sort_order(["valid_from"]))
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merges_with_next = lead("valid_from").over(window) == col("valid_to")
    for column in map(as_column, columns):
        merges_with_next &= lead(column).over(window).eqNullSafe(column)
    run_ends_df = runs_df.withColumns(
        {
            "_goes_on": merges_with_next,
            "_first_start": first("valid_from").over(cumulative),
            "_next_start": lead("valid_from").over(window),
            "_versions": F.sum("merged_versions").over(cumulative),
        }
    ).filter("_goes_on IS NOT TRUE")

    run_start = lag("_next_start").over(window)
    return run_ends_df.select(
        *partition_by,
        *columns,
        coalesce(run_start, "_first_start").alias("valid_from"),
        "valid_to",
        (col("_versions") - lag("_versions", default=0).over(window)).alias(
            "merged_versions"
        ),
        (run_start.isNull() | isnull("_next_start")).alias("_is_outer"),
    )


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(as_column, df.columns)).agg(count("*").alias(COPY_COUNT_COL))


def _drop_borrowed_rows(df: DataFrame) -> DataFrame:
    return df.filter(IS_OWN_COL).drop(SLICE_COL, IS_OWN_COL)
