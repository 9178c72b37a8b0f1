"""Clean and cast scraped rows. This is a projection: no rows are dropped or values trimmed."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, nullif
from pyspark.sql.types import StringType

from shelftrail.functions.columns import as_column, as_literal, timestamp_sql
from shelftrail.functions.keys import natural_key_sql
from shelftrail.functions.parsing import parse_timestamp_sql, price_sql
from shelftrail.model import DEFAULT_CURRENCY, IDENTIFIERS

MIDNIGHT_AFTER_DELIVERY = "CAST(date_add(delivered_on, 1) AS TIMESTAMP_NTZ)"


def staging_columns(run_time_sql: str, time_formats: Sequence[str] = ()) -> list[str]:
    """Return the SQL cleaning expressions shared by `stage_products` and the catalog view."""
    scraped_at_sql = parse_timestamp_sql("scraped_at", time_formats)
    return [
        "row_index AS row_idx",
        "url",
        "title",
        "images",
        "description",
        f"{natural_key_sql(*IDENTIFIERS)} AS product_nk",
        *[
            f"nullif({name}, '') AS {name}"
            for name in ("product_id", "sku", "gtin13", "brand")
        ],
        f"{price_sql('price')} AS price",
        f"if(currency <> '', upper(currency), '{DEFAULT_CURRENCY}') AS currency",
        "if(availability <> '', lower(availability), NULL) AS availability",
        "nullif(uniq_id, '') AS uniq_id",
        f"coalesce({scraped_at_sql}, {run_time_sql}) AS updated_at",
        f"{run_time_sql} AS loaded_at",
    ]


def stage_products(
    raw_df: DataFrame,
    run_time: datetime,
    extra_cols: Sequence[str] = (),
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Stage raw rows with a natural key, decimal price, case-normalized codes and `updated_at`.

    Empty identifiers and codes become null. Scrape timestamps that match neither ISO format nor
    `time_formats` (see `parse_timestamp`) fall back to `run_time`. The raw columns in `extra_cols`
    are appended unchanged. Supports streaming DataFrames.
    """
    return raw_df.selectExpr(
        *staging_columns(timestamp_sql(run_time), time_formats), *extra_cols
    )


def stage_deliveries(raw_df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Stage multiple deliveries at once, using the midnight after each as its run time."""
    return raw_df.selectExpr(
        *staging_columns(MIDNIGHT_AFTER_DELIVERY, time_formats), "delivered_on"
    )


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings with null in `columns`, which defaults to all string columns."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    return df.withColumns({name: nullif(as_column(name), lit("")) for name in columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with per-column defaults. Unlike `fillna`, also accepts timestamps and columns."""
    return df.withColumns(
        {
            name: coalesce(as_column(name), as_literal(value))
            for name, value in defaults.items()
        }
    )


def with_loaded_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add a `loaded_at` audit column set to `run_time`."""
    return df.withColumn("loaded_at", as_literal(run_time))
