"""Queries that use persisted tables and the Spark catalog."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from shelftrail.execution import run_in_parallel, new_temp_path
from shelftrail.functions.columns import create_literal_df
from shelftrail.model import PRODUCT
from shelftrail.operators.dimensions import scd2_from_snapshot
from shelftrail.plans.warehouse import RAW, SNAPSHOT_DIMENSION
from shelftrail.queries.common import (
    RUN_TIME,
    collect_delivery_dates,
    create_scratch_database,
    materialize_table,
)
from shelftrail.queries.history import SCD2_FROM_SNAPSHOT_SQL
from shelftrail.sources import catalog
from shelftrail.sources.copies import prototype
from shelftrail.sources.declared import SCHEMAS, read_source, source_path


def reload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table with each delivery and return row counts before and after each load."""
    raw_df = read_source(spark, data_dir, "raw_products")
    database = create_scratch_database(spark)
    database.create(RAW, SCHEMAS["raw_products"])

    # Write the loads in parallel, then publish them sequentially. Each read is pinned to its
    # snapshot, so all counts can be deferred to a single job.
    delivery_dates = collect_delivery_dates(raw_df)
    write_tasks = [
        partial(database.write, RAW, raw_df.filter(raw_df.delivered_on == day))
        for day in delivery_dates
    ]
    snapshot_dfs = [create_literal_df(spark, "delivered_on DATE, loaded BOOLEAN")]
    for day, staged_table in zip(delivery_dates, run_in_parallel(spark, write_tasks)):
        before_df = database.read(RAW)
        database.publish({RAW: staged_table})
        after_df = database.read(RAW)
        snapshot_dfs += [
            before_df.select(lit(day), lit(False)),
            after_df.select(lit(day), lit(True)),
        ]
    return (
        reduce(DataFrame.union, snapshot_dfs)
        .groupBy("delivered_on")
        .agg(
            count_if(~col("loaded")).alias("rows_before"),
            count_if("loaded").alias("rows_after"),
        )
    )


RELOAD_TABLE_SQL = """
    SELECT delivered_on, lag(count(*), 1, 0) OVER (ORDER BY delivered_on) AS rows_before,
        count(*) AS rows_after
    FROM raw_products GROUP BY delivered_on
"""


def prototype_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the product dimension with an added `rating` column in a scratch database."""
    snapshot_df = read_source(spark, data_dir, "product_snapshot")
    database = create_scratch_database(spark)
    dimension_df = scd2_from_snapshot(snapshot_df, PRODUCT, RUN_TIME, is_stored=True)
    database.replace(SNAPSHOT_DIMENSION, dimension_df)
    with prototype(database, {SNAPSHOT_DIMENSION: {"rating": "DECIMAL(3,2)"}}) as views:
        # Materialize the result before the view is dropped with the scratch database.
        return materialize_table(
            "core.dim_product_prototype", spark.table(views[SNAPSHOT_DIMENSION])
        )


PROTOTYPE_TABLE_SQL = f"""
    SELECT *, CAST(NULL AS DECIMAL(3,2)) AS rating FROM ({SCD2_FROM_SNAPSHOT_SQL})
"""

SHOP_DATABASES = {
    "shop_exports": ("export_products_v1", "export_products_v2"),
    "shop_staging": ("raw_products", "sku_blocks"),
    "old_shop": ("product_snapshot",),
}


def union_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the identifiers from all product tables in the shop databases, excluding v1 exports."""
    for database, table_names in SHOP_DATABASES.items():
        catalog.create_database(spark, database, new_temp_path(spark, database))
        for name in table_names:
            source_sql = catalog.parquet_sql(source_path(data_dir, name))
            catalog.save_view(
                spark, f"{database}.{name}", f"SELECT * FROM {source_sql}"
            )
    return catalog.union_by_pattern(
        spark,
        "SHOP%",
        "%Product%",
        skip="%V1",
        include=["product_id", "sku", "gtin13", "availability"],
        column_override={"sku": "string"},
    ).select("source_relation", "product_id", "sku", "gtin13", "availability")


UNION_BY_PATTERN_SQL = """
    SELECT 'shop_staging.raw_products' AS source_relation, product_id, sku, gtin13, availability
    FROM raw_products
    UNION ALL
    SELECT 'shop_exports.export_products_v2', product_id, CAST(sku AS VARCHAR), gtin13, NULL
    FROM export_products_v2
"""
