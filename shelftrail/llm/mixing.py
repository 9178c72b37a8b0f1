"""Upsample and downsample documents so each source reaches its target share of a training mix."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelftrail.execution import materialize
from shelftrail.llm.columns import unique_column_name, word_count
from shelftrail.llm.ordering import with_exclusive_prefix_sum
from shelftrail.operators.skew import lookup_join

# Source names are hashed, so each broadcast row is about 100 bytes regardless of name length.
MAX_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a training mix.

    `weights` is either a mapping from source to weight (`None` is the null source; unlisted sources
    get 0) or a sequence assigned round-robin to sources in code point order, nulls last. The total
    target size is `budget` times the corpus size. Each source is capped at `max_epochs` times its
    own size, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def compute_source_targets(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute `source_size`, `weight`, `target` size and sampling `rate` for each `source`.

    `size` is the document size (word count by default); null counts as 0. A source of size 0 gets
    a target and rate of 0. If every source reaches its cap, the remaining budget is unused.
    """
    sizes = docs.groupBy("source").agg(F.sum(_document_size(size)).alias("source_size"))
    sources = materialize(_with_weights(sizes, config.weights))
    max_size = col("source_size") * float(config.max_epochs)
    target = least(
        col("weight") * _solve_size_per_weight(sources, config, max_size), max_size
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies`.

    `copies` is the source's rate, rounded up with probability equal to its fractional part and down
    otherwise. Sampling hashes the seed, `doc_id` and `text`, so it is deterministic across reruns,
    task retries and duplicate rows. Null is a valid source. Documents are shuffled only if there
    are too many sources to broadcast, and even then documents from large sources are not.
    """
    key_col = unique_column_name(docs, "_source")
    stats_col = unique_column_name(docs, "_share")
    source_key = coalesce(sha2(col("source").cast("string"), 256), lit(""))
    targets = compute_source_targets(docs, config, size).select(
        source_key.alias(key_col),
        struct("source_size", "target", "rate").alias(stats_col),
    )
    keyed = docs.withColumn(key_col, source_key)
    if targets.count() <= MAX_BROADCAST_SOURCES:
        joined = keyed.join(broadcast(targets), key_col)
    else:
        joined = lookup_join(keyed, targets, [key_col], "inner")

    rate = col(stats_col).rate
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 11) / 2.0**53
    )
    plan_columns = {
        "size": _document_size(size),
        "source_size": col(stats_col).source_size,
        "target": col(stats_col).target,
        "copies": floor(rate) + (uniform_draw < rate % 1).cast("long"),
    }
    return joined.withColumns(plan_columns).drop(key_col, stats_col)


def explode_copies(plan: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Explode each `plan_mix` row into `copies` rows, numbered from 1 in the `copy` column.

    With `keep_unused`, rows with zero copies are emitted once with `copy` set to 0.
    """
    first_copy = least(col("copies"), lit(1))
    selected = plan if keep_unused else plan.filter("copies > 0")
    return selected.withColumn("copy", explode(sequence(first_copy, "copies")))


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`, leaving row contents unchanged."""
    rows = docs.select(
        "doc_id",
        "text",
        "source",
        _document_size(size).alias("size"),
        struct("*").alias("row"),
    )
    return explode_copies(plan_mix(rows, config, col("size"))).select("row.*")


def _document_size(size: Column | None) -> Column:
    return word_count("text") if size is None else coalesce(size.cast("long"), lit(0))


def _with_weights(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sizes.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_exclusive_prefix_sum(sizes, ["source"], lit(1), "rank")
    index = (col("rank") % len(weights)).cast("int")
    return ranked.withColumn("weight", lit([float(w) for w in weights])[index]).drop(
        "rank"
    )


def _solve_size_per_weight(
    sources: DataFrame, config: MixConfig, max_size: Column
) -> float:
    """Solve for the size per unit of weight by water-filling until no more sources hit their cap."""
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= max_size
        remaining_budget = F.sum(
            col("source_size") * float(config.budget)
            - when(is_capped, max_size).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_estimate = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_estimate is None or next_estimate <= size_per_weight * (1 + 1e-12):
            return size_per_weight
        size_per_weight = next_estimate
