"""Shared query utilities: the run timestamp, staged products and scratch output tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrail.execution import new_temp_path
from shelftrail.model import ATTRIBUTES
from shelftrail.operators.cleaning import stage_products
from shelftrail.sources.database import Database
from shelftrail.sources.declared import read_source

# Use a fixed run timestamp so query results are reproducible.
RUN_TIME = datetime(2024, 2, 1)


def read_staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw products, keeping the `delivered_on` column."""
    return stage_products(
        read_source(spark, data_dir, "raw_products"), RUN_TIME, ["delivered_on"]
    )


def collect_delivery_dates(df: DataFrame) -> list[date]:
    """Return the distinct `delivered_on` dates in ascending order.

    Collecting to the driver is safe because there is at most one value per day.
    """
    return sorted(
        row.delivered_on for row in df.select("delivered_on").distinct().collect()
    )


def create_scratch_database(spark: SparkSession) -> Database:
    """Create an empty database in the shared scratch directory."""
    return Database(spark, new_temp_path(spark, "database"))


def materialize_table(name: str, df: DataFrame) -> DataFrame:
    """Write `df` to a table in a new scratch database and read it back."""
    return create_scratch_database(df.sparkSession).replace(name, df)


RUN_TIME_SQL = f"TIMESTAMP '{RUN_TIME}'"
MIDNIGHT_AFTER_DELIVERY_SQL = "CAST(delivered_on + 1 AS TIMESTAMP)"
END_OF_TIME_SQL = "TIMESTAMP '9999-12-31'"
ATTRIBUTES_SQL = ", ".join(ATTRIBUTES)
VERSION_SQL = f"product_nk, {ATTRIBUTES_SQL}, valid_from, valid_to"

SCRAPE_TIME_SQL = r"""
CASE WHEN regexp_full_match(
    scraped_at,
    '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
) THEN try_cast(regexp_extract(scraped_at, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP) END
"""


def staged_sql(source_table: str = "raw_products", run_time: str = RUN_TIME_SQL) -> str:
    """Build the DuckDB SQL equivalent of `read_staged_products`."""
    return f"""
        SELECT row_index AS row_idx, url, title, images, description,
            coalesce(nullif(r.product_id, ''), nullif(r.sku, ''), nullif(r.uniq_id, ''))
                AS product_nk,
            nullif(product_id, '') AS product_id, nullif(sku, '') AS sku,
            nullif(gtin13, '') AS gtin13, nullif(brand, '') AS brand,
            try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS price,
            CASE WHEN currency <> '' THEN upper(currency) ELSE 'USD' END AS currency,
            CASE WHEN availability <> '' THEN lower(availability) END AS availability,
            nullif(uniq_id, '') AS uniq_id,
            coalesce({SCRAPE_TIME_SQL}, {run_time}) AS updated_at,
            {run_time} AS loaded_at, delivered_on
        FROM {source_table} r
    """


STAGED_SQL = staged_sql()
STAGED_BY_DELIVERY_SQL = staged_sql(run_time=MIDNIGHT_AFTER_DELIVERY_SQL)
