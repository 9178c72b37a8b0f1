"""Compute global prefix sums without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from shelftrail.execution import materialize
from shelftrail.functions.columns import sort_order


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of `value` over all preceding rows. `order_by` must be unique; nulls sort last.

    Sums are computed within each range partition. Only one offset per partition is broadcast.
    """
    sort_keys = sort_order(order_by)
    partitioned = materialize(
        df.repartitionByRange(*sort_keys).withColumn("_range", spark_partition_id())
    )
    preceding_total = F.sum("total").over(Window.orderBy("_range")) - col("total")
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(value).alias("total"))
        .select("_range", preceding_total.alias("_offset"))
    )
    local_sum = (
        F.sum(value).over(Window.partitionBy("_range").orderBy(*sort_keys)) - value
    )
    joined = partitioned.withColumn(output_col, local_sum).join(
        broadcast(offsets), "_range"
    )
    return joined.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_range", "_offset"
    )
