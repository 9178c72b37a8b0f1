"""Number series and date spines, generated in parallel, and daily counts over a date spine."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from shelftrail.functions import intervals_between, shift_time
from shelftrail.functions.columns import as_literal
from shelftrail.operators.selection import filter_not_null


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return the integers from 1 to `upper_bound` inclusive, as `generated_number`."""
    if upper_bound < 1:
        raise ValueError(f"the upper bound must be at least 1, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession, datepart: str, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Return one `date_<datepart>` row per period from `start` up to, but excluding, `end`'s."""
    num_periods_expr = intervals_between(as_literal(start), as_literal(end), datepart)
    num_periods = spark.sql("VALUES (0)").select(num_periods_expr).first()[0]
    period = shift_time(as_literal(start), datepart, col("generated_number") - 1)
    return generate_series(spark, num_periods).select(period.alias(f"date_{datepart}"))


def daily_key_counts(
    history_df: DataFrame,
    key: str,
    start: date,
    end: date,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Count the keys with a version valid at midnight of each `date_day` in [start, end).

    `measures` maps each count column to the condition that the version must meet. Versions are
    not exploded into days: each contributes +1 on its first day and -1 after its last.
    """

    def first_midnight_offset(time_col: str) -> Column:
        previous_instant = col(time_col) - expr("INTERVAL 1 MICROSECOND")
        return datediff(previous_instant.cast("date"), lit(start)) + 1

    matched_measures = array(
        *[when(condition, name) for name, condition in measures.items()]
    )
    intervals_df = (
        filter_not_null(history_df, key, "valid_from")
        .select(
            col(key).alias("key"),
            explode(matched_measures).alias("measure"),
            greatest(first_midnight_offset("valid_from"), lit(0)).alias("first"),
            least(first_midnight_offset("valid_to"), lit((end - start).days)).alias(
                "stop"
            ),
        )
        .filter("measure IS NOT NULL AND first < stop")
        .groupBy("key", "measure", "first")
        .agg(F.max("stop").alias("stop"))
    )
    # In both windows below, a partition has at most one row per day, regardless of version count.
    window = Window.partitionBy("key", "measure").orderBy("first")
    covered_until = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas_df = (
        intervals_df.withColumn("first", greatest("first", covered_until))
        .filter("first < stop")
        .selectExpr("measure", "stack(2, first, 1, stop, -1) AS (day, step)")
        .groupBy(date_add(lit(start), "day").alias("date_day"))
        .agg(
            *[F.sum(when(col("measure") == m, col("step"))).alias(m) for m in measures]
        )
    )
    cumulative = Window.orderBy("date_day")
    return (
        date_spine(history_df.sparkSession, "day", start, end)
        .join(deltas_df, "date_day", "left")
        .select(
            "date_day",
            *[F.sum(zeroifnull(m)).over(cumulative).alias(m) for m in measures],
        )
    )
