"""Register stored tables in the Spark catalog for SQL access and look up catalog tables by name."""

import hashlib
import re
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from shelftrail.execution import run_in_parallel
from shelftrail.functions.columns import quoted, text_sql, timestamp_sql
from shelftrail.operators.cleaning import staging_columns
from shelftrail.operators.reshape import union_relations
from shelftrail.operators.selection import column_values
from shelftrail.sources.database import Database
from shelftrail.sources.files import literal_path


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {text_sql(location)}"
    )


def save_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view that runs `query` on every read.

    The view is persistent if `name` is database-qualified, and session-scoped otherwise.
    """
    view_modifier = "" if "." in name else "TEMPORARY "
    spark.sql(f"CREATE OR REPLACE {view_modifier}VIEW {name} AS {query}")


def save_staging_view(
    spark: SparkSession,
    name: str,
    raw_table: str,
    run_time: datetime,
    time_formats: Sequence[str] = (),
) -> None:
    """Create or replace a staging view that cleans the contents of `raw_table` at query time."""
    columns = ", ".join(staging_columns(timestamp_sql(run_time), time_formats))
    save_view(spark, name, f"SELECT {columns} FROM {raw_table}")


def parquet_sql(path: str) -> str:
    """Return the SQL relation for a Parquet file or folder."""
    return f"parquet.{quoted(literal_path(path))}"


def stored_table_sql(database: Database, name: str, holder: str) -> str:
    """Return a SQL query that reads only a stored table's current folders.

    The catalog can only combine folders as partitions, so they are registered as partitions of an
    external table in the catalog database `holder`.
    """
    spark = database.spark
    table = database.table(name)
    external_table = (
        f"{holder}.folders_{_short_hash(database.path(name) + table.schema)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({table.schema}, _folder STRING) USING parquet "
        f"PARTITIONED BY (_folder) LOCATION {text_sql(database.location)}"
    )
    paths = {
        f"'{_short_hash(path)}'": text_sql(path)
        for path in map(database.path, table.folders)
    }
    if paths:
        partitions = [
            f"PARTITION (_folder = {key}) LOCATION {path}"
            for key, path in paths.items()
        ]
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
    partition_filter = f"_folder IN ({', '.join(paths)})" if paths else "false"
    return f"SELECT * EXCEPT (_folder) FROM {external_table} WHERE {partition_filter}"


def register_database(database: Database, name: str, layers: Sequence[str]) -> None:
    """Register the current snapshot of each 'layer.table' as the catalog view `name_layer.table`.

    Catalog names allow only letters, digits and underscores; tables with other names are skipped.
    """
    spark = database.spark
    backing_database = f"folders_of_{name}"
    for catalog_database in (
        backing_database,
        *[f"{name}_{layer}" for layer in layers],
    ):
        create_database(
            spark, catalog_database, f"{database.location}/_catalog/{catalog_database}"
        )

    def register_view(table: str) -> None:
        save_view(
            spark,
            f"{name}_{table}",
            stored_table_sql(database, table, backing_database),
        )

    run_in_parallel(
        spark,
        [
            partial(register_view, table)
            for table in _filter_tables_by_layer(database.tables(), layers)
        ],
    )


def unregister_tables(
    spark: SparkSession, tables: Iterable[str], name: str, layers: Sequence[str]
) -> None:
    """Drop the views that `register_database` created for these tables, leaving all files intact."""
    for table in _filter_tables_by_layer(tables, layers):
        spark.sql(f"DROP VIEW IF EXISTS {name}_{table}")


def find_tables(
    spark: SparkSession, database_pattern: str, table_pattern: str, exclude: str = ""
) -> list[str]:
    """Return sorted 'database.table' names that match case-insensitive SQL LIKE patterns."""
    databases_df = spark.sql("SHOW DATABASES").toDF("name")
    table_name = col("tableName")
    table_filter = (
        table_name.ilike(table_pattern)
        & ~table_name.ilike(exclude)
        & ~col("isTemporary")
    )
    return sorted(
        f"{table.namespace}.{table.tableName}"
        for database in databases_df.filter(
            col("name").ilike(database_pattern)
        ).collect()
        for table in spark.sql(f"SHOW TABLES IN {database.name}")
        .filter(table_filter)
        .collect()
    )


def union_by_pattern(
    spark: SparkSession,
    database_pattern: str,
    table_pattern: str,
    skip: str = "",
    **options: Any,
) -> DataFrame:
    """Union the tables matched by `find_tables`, passing `options` to `union_relations`."""
    table_names = find_tables(spark, database_pattern, table_pattern, skip)
    return union_relations({name: spark.table(name) for name in table_names}, **options)


def union_by_prefix(
    spark: SparkSession, database: str, prefix: str, skip: str = "", **options: Any
) -> DataFrame:
    """Union a database's tables whose names start with `prefix`, excluding the LIKE pattern `skip`."""
    table_names = find_tables(
        spark, _escape_like(database), f"{_escape_like(prefix)}%", skip
    )
    return union_relations(
        {name.partition(".")[2]: spark.table(name) for name in table_names}, **options
    )


def table_values(
    spark: SparkSession,
    table: str,
    column: str,
    default: Sequence[Any] | None = None,
    **options: Any,
) -> DataFrame:
    """Return `column_values` for a catalog table, falling back to `default` if it does not exist."""
    if default is None or spark.catalog.tableExists(table):
        return column_values(spark.table(table), column, **options)
    defaults_df = spark.range(1).select(explode(lit(list(default))).alias("value"))
    return defaults_df.withColumn("n_records", lit(0).cast("bigint"))


def _filter_tables_by_layer(tables: Iterable[str], layers: Sequence[str]) -> list[str]:
    layer_pattern = re.compile(rf"({'|'.join(layers)})\.\w+", re.ASCII)
    return list(filter(layer_pattern.fullmatch, tables))


def _escape_like(text: str) -> str:
    return re.sub(r"([%_\\])", r"\\\1", text)


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:24]
