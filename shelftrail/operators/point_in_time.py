"""Point-in-time (as-of) join of facts to history versions, without a range join.

A join on the key with a range condition is quadratic for a key with many facts and versions, and
runs in one task. Instead, facts and versions are sorted into one timeline per key, and each fact
is matched to the most recently started version. This resolves all facts for a well-formed history.

If versions overlap, that version may have expired while an older one is still valid. A second pass
handles only these *shadowed* facts and the versions that end after a higher-priority version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    least,
    lit,
    struct,
)

from shelftrail.execution import materialize
from shelftrail.functions.calendar import epoch_microseconds
from shelftrail.functions.columns import nulls_last_fields
from shelftrail.operators.selection import filter_not_null
from shelftrail.operators.sequences import with_running_totals

# Timestamps are encoded as ticks: microseconds, offset to be positive and fit in this many bits.
TICK_BITS = 60

_FIRST = "(-_version._rank)"
_LAST = "_version._last"


def point_in_time_lookup(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add to each distinct fact the `valid_from` and `columns` of the version valid at `time_col`.

    If versions overlap, the one with the latest start is used, with ties broken by the lowest
    `columns` values, so facts never fan out. The added columns are null if no version is valid.
    """
    fact_events = facts.select(
        key, _to_tick(time_col).alias("_at"), struct("*").alias("_fact")
    )
    timeline = with_running_totals(
        _rank_versions(history, key, columns).unionByName(
            fact_events, allowMissingColumns=True
        ),
        [key],
        ["_at", "_version"],
        totals={
            "_latest": (F.min, col("_version")),
            "_reach": (F.max, col("_version._last")),
            "_levels": (bit_or, _level_bit()),
        },
        nearby={"_fact_before": lag("_fact")},
    )

    # A version row is compared with the highest-priority version so far. On a fact row, both
    # expressions evaluate to the latter.
    superseded = greatest("_latest", "_version")
    preferred = least("_latest", "_version")
    is_new_fact = expr("_fact IS NOT NULL AND NOT _fact <=> _fact_before")
    is_shadowed = expr(
        "(_latest._last < _at AND _at <= _reach) IS TRUE AS _is_shadowed"
    )
    first_pass_df = materialize(
        timeline.filter(
            is_new_fact | (superseded["_last"] > preferred["_last"])
        ).select(
            key, "_at", "_fact", "_levels", superseded.alias("_version"), is_shadowed
        )
    )

    fact_events = first_pass_df.filter("_fact IS NOT NULL")
    fallback_versions = first_pass_df.filter("_fact IS NULL")
    resolved_facts = fact_events.filter("NOT _is_shadowed").selectExpr(
        "_fact", "if(_at <= _version._last, _version, NULL) AS _version"
    )
    result_df = resolved_facts.unionByName(
        _find_best_covering_version(
            fact_events.filter("_is_shadowed"), fallback_versions, key
        )
    )
    version_cols = [
        col("_version")[name].alias(name) for name in ("valid_from", *columns)
    ]
    return result_df.select("_fact.*", *version_cols)


def _to_tick(time_col: str) -> Column:
    return epoch_microseconds(time_col) + 2 ** (TICK_BITS - 1)


def _tree_level_sql(first_tick: str, last_tick: str) -> str:
    """Return SQL for the position of the highest bit in which two ticks differ."""
    return f"(length(bin({first_tick} ^ {last_tick})) - 1)"


def _level_bit() -> Column:
    """Return a bitmask with the bit set for the interval tree level of `_version`."""
    return expr(f"shiftleft(1L, {_tree_level_sql(_FIRST, _LAST)})")


def _rank_versions(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each version's first tick `_at` and a `_version` that sorts highest priority first."""
    last_tick = coalesce(_to_tick("valid_to"), lit(2**TICK_BITS)) - 1
    recency_rank = expr("-_at AS _rank")
    version = struct(
        recency_rank,
        *nulls_last_fields(columns),
        "valid_from",
        last_tick.alias("_last"),
    )
    return (
        filter_not_null(history, key, "valid_from")
        .filter("valid_to IS NULL OR valid_from < valid_to")
        .withColumn("_at", _to_tick("valid_from"))
        .select(key, "_at", version.alias("_version"))
    )


def _find_best_covering_version(
    shadowed_facts: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    """Match each shadowed `_fact` to its highest-priority valid `_version`, at any nesting depth.

    Implements a centred interval tree as groups of rows. Ticks form aligned blocks of 2 ** level.
    A version is assigned to the highest level at which it crosses a block boundary, so in both
    blocks it spans from one of its endpoints to that boundary. When a block is scanned towards the
    boundary, every version seen so far covers the current fact. A fact probes one block for each
    of the `_levels` that holds an earlier version of its key, so the cost is linear in the rows.
    """
    endpoints = versions.selectExpr(
        key,
        f"{_tree_level_sql(_FIRST, _LAST)} AS _level",
        f"explode(array({_FIRST}, {_LAST})) AS _at",
        "_version",
    )
    # Skip lower levels: a version covering the fact also covers the shadowing version's start.
    candidate_levels_sql = (
        f"sequence({_tree_level_sql(_FIRST, '_at')}, {TICK_BITS - 1})"
    )
    probe_levels_sql = f"explode(filter({candidate_levels_sql}, level -> bit_get(_levels, level) = 1)) AS _level"
    used_levels_mask = col("_levels").bitwiseAND(
        versions.agg(bit_or(_level_bit())).scalar()
    )
    probes = shadowed_facts.withColumn("_levels", used_levels_mask).selectExpr(
        key, probe_levels_sql, "_at", "_fact"
    )
    block_events = (
        endpoints.unionByName(probes, allowMissingColumns=True)
        .withColumn("_block", expr("shiftright(_at, _level)"))
        .withColumn("_at", expr("if(_block % 2 = 0, _at, -_at)"))
    )
    best_version_agg = {"_best": (F.min, col("_version"))}
    running_best_df = with_running_totals(
        block_events, [key, "_level", "_block"], ["_at", "_version"], best_version_agg
    )
    candidates_df = running_best_df.filter("_fact IS NOT NULL AND _best IS NOT NULL")
    return candidates_df.groupBy("_fact").agg(F.min("_best").alias("_version"))
