"""List and count overlapping validity intervals without comparing all version pairs of a key.

A self-join on the key is quadratic in a key's versions and runs in one task. These operators
instead run a sweep line over each key's start and end events with running counts. This numbers the
starts, so an interval's overlaps form a range of consecutive numbers, which allows an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, nullif

from shelftrail.execution import materialize
from shelftrail.functions.calendar import END_OF_TIME
from shelftrail.functions.columns import as_literal
from shelftrail.operators.selection import filter_not_null
from shelftrail.operators.sequences import COPY_COUNT_COL, with_running_totals
from shelftrail.operators.skew import explode_range, repeat_rows

_INTERVAL_STRUCT_SQL = f"struct(vf, _end, {COPY_COUNT_COL} AS n_rows) AS own"

# Tree levels an interval needs: the bit length of the XOR of the running counts of reversed
# intervals at its start and end.
_LEVELS_SQL = "length(bin(nullif(reversed_at_start ^ reversed_at_end, 0)))"


def overlapping_pairs(
    df: DataFrame, key: str, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Return each ordered pair of rows with the same key and overlapping, non-identical intervals.

    The columns are `k`, `vf`, `vt`, `other_vf` and `other_vt`. A null end means the interval is
    open, and adjacent intervals do not overlap. Cost scales with the input rows and the pairs
    found, not with the number of possible pairs per key.
    """
    candidates_df = _find_overlap_candidates(
        _select_intervals(df, key, valid_from, valid_to), number="1"
    )
    other_df = candidates_df.selectExpr(
        "k",
        "number_at_start AS number",
        f"struct(vf, vt, _end, {COPY_COUNT_COL}) AS other",
    )
    first_index = col("number_at_start") + 1
    last_index = col("number_at_end")
    candidate_pairs = explode_range(
        candidates_df, first_index, last_index, "number"
    ).join(other_df, ["k", "number"])
    unique_pairs = candidate_pairs.filter(
        "vf < other._end AND (vf <> other.vf OR _end <> other._end)"
    )
    symmetric_pairs = unique_pairs.selectExpr(
        "k",
        f"{COPY_COUNT_COL} * other.{COPY_COUNT_COL} AS pairs",
        """stack(2,
            vf, vt, other.vf, other.vt,
            other.vf, other.vt, vf, vt
        ) AS (vf, vt, other_vf, other_vt)""",
    )
    return repeat_rows(symmetric_pairs, "pairs")


def overlapping_intervals(
    df: DataFrame, key: str, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Return each distinct interval in `overlapping_pairs` with its row count (`n_rows`).

    The columns are `k`, `vf`, `vt` (null if open), `n_rows` and `partners`, the number of rows the
    interval overlaps. Pairs are never generated, so a key whose versions all overlap costs no more
    than any other.
    """
    candidates_df = _find_overlap_candidates(
        _select_intervals(df, key, valid_from, valid_to).withColumn("vt", col("_end")),
        forward=f"if(vf <= _end, {COPY_COUNT_COL}, 0)",
        backward=f"if(vf > _end, {COPY_COUNT_COL}, 0)",
        reversed="if(vf > _end, 1, 0)",
    )
    starts_within_sql = (
        "forward_at_end - forward_at_start + backward_at_end - backward_at_start"
    )
    overlap_count_sql = f"if(vf <= _end, valid_at_start + coalesce({starts_within_sql}, 0), 0) AS partners"
    counts_df = candidates_df.selectExpr("k", _INTERVAL_STRUCT_SQL, overlap_count_sql)
    if num_levels := candidates_df.agg(expr(f"max({_LEVELS_SQL})")).first()[0]:
        corrected_df = counts_df.union(
            _reversed_interval_corrections(candidates_df, num_levels)
        )
        counts_df = corrected_df.groupBy("k", "own").agg(
            F.sum("partners").alias("partners")
        )
    end = nullif("own._end", _end_of_time(df, valid_to)).alias("vt")
    return counts_df.filter("partners > 0").select(
        "k", "own.vf", end, "own.n_rows", "partners"
    )


def count_overlaps(
    df: DataFrame, key: str, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Return a single row with the number of `pairs` that `overlapping_pairs` would produce."""
    intervals = overlapping_intervals(df, key, valid_from, valid_to)
    return intervals.selectExpr("coalesce(sum(n_rows * partners), 0) AS pairs")


def _end_of_time(df: DataFrame, end_col: str) -> Column:
    return as_literal(END_OF_TIME).cast(df.schema[end_col].dataType)


def _select_intervals(
    df: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Select the key `k`, the bounds `vf` and `vt`, and `_end`, which is `END_OF_TIME` if open."""
    return filter_not_null(df, key, start_col).select(
        col(key).alias("k"),
        col(start_col).alias("vf"),
        coalesce(end_col, _end_of_time(df, end_col)).alias("_end"),
        col(end_col).alias("vt"),
    )


def _find_overlap_candidates(intervals: DataFrame, **weights: str) -> DataFrame:
    """Return the distinct intervals that may overlap another, with their `COPY_COUNT_COL`.

    Each of `weights` is a numeric SQL expression per interval. Its running sum over a key's start
    events is returned as `<weight>_at_start`, which includes the interval itself, and as
    `<weight>_at_end`, which is null for empty or reversed intervals. `valid_at_start` counts the
    earlier intervals still active at its start. Almost nothing is materialized for a well-formed
    history.
    """
    events = intervals.selectExpr(
        "*", "stack(2, vf, true, _end, false) AS (_at, _starts)"
    )
    active_delta = expr(
        f"CASE WHEN vf >= _end THEN 0 WHEN _starts THEN {COPY_COUNT_COL} ELSE -{COPY_COUNT_COL} END"
    )
    start_weights = {
        name: expr(f"if(_starts, {weight}, 0)") for name, weight in weights.items()
    }
    running_totals_df = with_running_totals(
        events.filter("_starts OR vf < _end"),
        ["k"],
        ["_at", "_starts", "_end"],
        totals={
            name: (F.sum, value)
            for name, value in (start_weights | {"_valid": active_delta}).items()
        },
        nearby={"_step_before": lag(active_delta), "_step_after": lead(active_delta)},
    ).fillna(0, [*weights, "_valid", "_step_before", "_step_after"])

    # An interval is isolated if no other is active at its start and no event occurs before its end.
    is_isolated_start = expr("_valid = 0 AND (vf >= _end OR _step_after < 0)")
    is_isolated_end = expr(
        f"NOT _starts AND _valid = {COPY_COUNT_COL} AND _step_before > 0"
    )
    agg_exprs = [
        f"sum({COPY_COUNT_COL}) FILTER (WHERE _starts) AS {COPY_COUNT_COL}",
        "min(_valid) FILTER (WHERE _starts) AS valid_at_start",
    ]
    for name, weight in weights.items():
        agg_exprs.append(
            f"max({name} + {weight}) FILTER (WHERE _starts) AS {name}_at_start"
        )
        agg_exprs.append(f"max({name}) FILTER (WHERE NOT _starts) AS {name}_at_end")
    candidate_events = running_totals_df.filter(~is_isolated_start & ~is_isolated_end)
    return materialize(
        candidate_events.groupBy(*intervals.columns).agg(*map(expr, agg_exprs))
    )


def _reversed_interval_corrections(
    candidates_df: DataFrame, num_levels: int
) -> DataFrame:
    """Return the adjustments to add to `partners` to account for reversed intervals.

    A reversed interval overlaps only the intervals that contain both of its bounds.

    Each interval contains the starts of a range of the numbered reversed intervals. That range is
    the difference of two prefixes, each made up of a few aligned blocks of 2 ** level numbers, as
    in a Fenwick tree. Within a block, a reversed interval adds the containing intervals that
    started before its end, and a containing interval subtracts the reversed intervals that had
    ended by its start.
    """
    containing_df = (
        candidates_df.filter("reversed_at_end > reversed_at_start")
        .selectExpr("*", f"explode(sequence(0, {_LEVELS_SQL} - 1)) AS level")
        .selectExpr(
            "*", "stack(2, reversed_at_end, 1, reversed_at_start, -1) AS (prefix, sign)"
        )
        .selectExpr(
            "k",
            "level",
            "shiftright(prefix, level) - 1",
            "vf",
            "true",
            "sign",
            _INTERVAL_STRUCT_SQL,
        )
    )
    reversed_df = (
        candidates_df.filter("vf > _end")
        .selectExpr("*", "reversed_at_start - 1 AS number")
        .selectExpr("*", f"explode(sequence(0, {num_levels - 1})) AS level")
        .selectExpr(
            "k",
            "level",
            "shiftright(number, level)",
            "_end",
            "false",
            "0",
            _INTERVAL_STRUCT_SQL,
        )
    )
    block_cols = ["k", "level", "block"]
    events = (
        containing_df.union(reversed_df)
        .toDF(*block_cols, "at", "holds", "sign", "own")
        .filter("block % 2 = 0")
    )
    totals = {
        "holders": (F.sum, expr("sign * own.n_rows")),
        "ended": (F.sum, expr("if(holds, 0, own.n_rows)")),
    }
    running_totals_df = with_running_totals(events, block_cols, ["at", "holds"], totals)
    return running_totals_df.selectExpr(
        "k", "own", "if(holds, -sign * ended, holders) AS partners"
    )
