"""Profile a feed, exactly or with sketches, to choose thresholds and detect scraper failures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from shelftrail.execution import materialize
from shelftrail.functions import natural_key, parse_price, parse_timestamp, slugify
from shelftrail.model import IDENTIFIERS
from shelftrail.operators.skew import lookup_join

# 2^14 buckets give a standard error of 0.8% in a 16 KB HyperLogLog sketch.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Decimals with up to this many digits round-trip through a double without losing precision.
DOUBLE_DIGITS = 15


def column_profile(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute row, null, empty and distinct counts and max length per group and string column.

    All columns are profiled in one scan, and the shuffle is partitioned by value, not just by group.
    """
    frequencies = (
        df.unpivot(list(group_by), list(columns), "column_name", "_value")
        .groupBy(*group_by, "column_name", "_value")
        .agg(count("*").alias("_rows"))
    )
    return frequencies.groupBy(*group_by, "column_name").agg(
        F.sum("_rows").alias("row_count"),
        expr("sum(if(_value IS NULL, _rows, 0))").alias("null_count"),
        expr("sum(if(_value = '', _rows, 0))").alias("empty_count"),
        count("_value").alias("distinct_count"),
        F.max(length("_value")).alias("max_length"),
    )


def count_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value with its `slug` and the number of `spellings` sharing that slug."""
    values_df = materialize(
        df.select(column).distinct().withColumn("slug", slugify(column))
    )
    slug_counts = values_df.groupBy("slug").agg(count("*").alias("spellings"))
    return lookup_join(values_df, slug_counts, ["slug"], "inner").select(
        column, "slug", "spellings"
    )


def feed_quality_counts(raw: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Count the raw rows per delivery that are missing a key, price or timestamp, or arrived late.

    A row is late if it was scraped before its delivery date. Also supports streaming DataFrames,
    with one row of state per delivery.
    """
    flagged_df = raw.select(
        "delivered_on",
        natural_key(*IDENTIFIERS).isNull().alias("no_key"),
        parse_price("price").isNull().alias("no_price"),
        parse_timestamp("scraped_at", time_formats).cast("date").alias("scraped_on"),
    )
    return flagged_df.groupBy("delivered_on").agg(
        count("*").alias("row_count"),
        count_if("no_key").alias("missing_key"),
        count_if("no_price").alias("missing_price"),
        expr("count_if(scraped_on IS NULL)").alias("missing_time"),
        expr("count_if(scraped_on < delivered_on)").alias("late_rows"),
    )


def key_sources(scrapes: DataFrame) -> DataFrame:
    """Count cleaned rows and distinct `products` by delivery and the identifier used as the key.

    If the scraper stops extracting an identifier, keys fall back to the next one and every product
    looks new. This shows up as a shift from one `key_source` to another. Rows without a key have a
    null `key_source`.
    """
    key_source = coalesce(*[when(col(name).isNotNull(), name) for name in IDENTIFIERS])
    return scrapes.groupBy("delivered_on", key_source.alias("key_source")).agg(
        count("*").alias("row_count"), count_distinct("product_nk").alias("products")
    )


def approx_distinct_counts(
    df: DataFrame, period_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Return the `row_count` and each measure's approximate distinct count per period.

    Empty values are not counted. `<measure>_so_far` is the cumulative distinct count. It merges the
    per-period sketches, so the table is scanned once, only sketches are shuffled, and the window
    processes one row per period.
    """
    sketches = df.groupBy(period_col).agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in measures.items()
        ],
    )
    cumulative_window = Window.orderBy(period_col)
    return sketches.select(
        period_col,
        "row_count",
        *[hll_sketch_estimate(name).alias(name) for name in measures],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in measures
        ],
    )


def approx_quantiles(
    df: DataFrame, amount_col: str, group_by: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the `row_count` and approximate quantiles of non-null decimal amounts per group.

    Every estimate is a value present in the data. The sketch uses doubles, so in the rare case that
    an estimate exceeds double precision, the exact amount is looked up in a second scan.
    """
    decimal_type = df.schema[amount_col].dataType
    amounts_df = df.filter(col(amount_col).isNotNull())
    double_amount = col(amount_col).cast("double")
    percentiles = percentile_approx(
        double_amount, list(quantiles.values()), QUANTILE_ACCURACY
    )
    estimates_df = materialize(
        amounts_df.groupBy(group_by)
        .agg(count("*").alias("row_count"), percentiles.alias("_estimates"))
        .select(
            group_by, "row_count", posexplode("_estimates").alias("_which", "_estimate")
        )
    )
    value, precision_limit = col("_estimate").try_cast(decimal_type), 10 ** (
        DOUBLE_DIGITS - decimal_type.scale
    )
    if not estimates_df.filter(F.abs("_estimate") >= precision_limit).isEmpty():
        exact_amounts_df = (
            amounts_df.filter(F.abs(amount_col) >= precision_limit)
            .groupBy(struct(group_by, double_amount.alias("_estimate")).alias("_found"))
            .agg(F.min(amount_col).alias("_exact"))
        )
        join_condition = struct(group_by, "_estimate") == col("_found")
        estimates_df = estimates_df.join(exact_amounts_df, join_condition, "left")
        value = coalesce("_exact", value)
    quantile_cols = [
        F.max(when(col("_which") == i, value)).alias(q) for i, q in enumerate(quantiles)
    ]
    return estimates_df.groupBy(group_by, "row_count").agg(*quantile_cols)
