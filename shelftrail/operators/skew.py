"""Detect and mitigate data skew, so that a frequent key does not overload a single task.

A table is logically divided into equal-sized *splits*, one per shuffle partition but at least
`MIN_SPLITS`. A key is *hot* when it has more rows than a split, so there are never many more hot
keys than splits, regardless of table size. This bounds the hot-key data collected or broadcast.

Hot keys are detected by sampling. The sample only affects where rows are processed: every row is
processed, and results do not depend on which rows are sampled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    grouping,
    lit,
    rand,
    sequence,
    when,
    xxhash64,
)

from shelftrail.functions.columns import as_column

# A single task can handle this many rows, so smaller tables skip hot-key detection.
SMALL_TABLE_SETTING = "spark.shelftrail.smallTableRows"
SMALL_TABLE_ROWS = 100_000

# With few partitions, each needs several splits to balance the load.
MIN_SPLITS = 64

SAMPLES_PER_SPLIT = 32
ROWS_PER_CHUNK = 10_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` is too low to justify an extra job to optimize the plan."""
    return row_count < _small_table_threshold(spark)


def sample_for_splits(df: DataFrame, even_if_small: bool = False) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SPLIT` rows per split of `df`.

    Returns None if the table is empty, or if it is small and `even_if_small` is not set.
    """
    spark, row_count = df.sparkSession, df.count()
    if row_count == 0 or (is_small(spark, row_count) and not even_if_small):
        return None
    # Unlike `sample`, a filter is pushed below projections, so only the sampled rows are parsed.
    return df.filter(
        rand(seed=0) < SAMPLES_PER_SPLIT * _num_splits(spark, row_count) / row_count
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of `columns`. A collision only causes a cold key to be treated as hot."""
    return xxhash64(lit(0), *map(as_column, columns))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], even_if_small: bool = False
) -> list[int]:
    """Return the fingerprints of the hot keys in `df`, counting and sampling in a single pass."""
    spark = df.sparkSession
    fraction = min(
        1.0, SAMPLES_PER_SPLIT * MIN_SPLITS / max(1, _small_table_threshold(spark))
    )
    sampled_key = when(rand(seed=0) < fraction, fingerprint(keys)).alias("key")
    counts_df = (
        df.select(sampled_key).rollup("key").agg(count("*").alias("n"), grouping("key"))
    )
    top_counts = (
        counts_df.toDF("key", "n", "is_total")
        .filter(f"is_total = 1 OR key IS NOT NULL AND n >= {SAMPLES_PER_SPLIT}")
        .orderBy(desc("n"), desc("is_total"))
        .take(max(MIN_SPLITS, shuffle_partitions(spark)) + 1)
    )
    row_count = top_counts[0].n if top_counts else 0
    if is_small(spark, row_count) and not even_if_small:
        return []
    return [
        row.key
        for row in top_counts[1:]
        if row.n >= fraction * row_count / _num_splits(spark, row_count)
    ]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has at most one row per key, without shuffling hot keys.

    `how` is an inner, left, semi or anti join. Hot keys use a broadcast join against their lookup
    rows, one per hot key; all other rows use a regular join. Adaptive query execution cannot do
    this, as it does not split a join that reads an aggregate.
    Pass a precomputed `find_hot_keys` result for `df` as `hot` to skip detection.
    """
    join_keys = list(join_keys)
    hot = find_hot_keys(df, join_keys) if hot is None else list(hot)
    if not hot:
        return df.join(lookup_df, join_keys, how)
    is_hot = fingerprint(join_keys).isin(hot)
    hot_joined_df = df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), join_keys, how
    )
    return df.filter(~is_hot).join(lookup_df, join_keys, how).unionByName(hot_joined_df)


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer `output_col` from `start` to `end` inclusive.

    Ranges are chunked and repartitioned before they are expanded, so a single input row can
    produce billions of output rows.
    """
    chunks_df = df.filter(start <= end).select(
        "*",
        end.alias("_last"),
        explode(sequence(start, end, lit(ROWS_PER_CHUNK))).alias("_chunk"),
    )
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(df.sparkSession), fingerprint(chunks_df.columns)
    )
    numbers = expr(f"sequence(_chunk, least(_chunk + {ROWS_PER_CHUNK - 1}, _last))")
    return repartitioned_df.withColumn(output_col, explode(numbers)).drop(
        "_chunk", "_last"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column."""
    return explode_range(df, lit(1).cast("bigint"), col(count_col), "_copy").drop(
        "_copy", count_col
    )


def _small_table_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_ROWS)))


def _num_splits(spark: SparkSession, row_count: int) -> int:
    return max(
        MIN_SPLITS, min(shuffle_partitions(spark), row_count // SMALL_TABLE_ROWS)
    )
