"""Parquet sources read by the queries. Explicit schemas avoid schema inference from file footers."""

from pyspark.sql import DataFrame, SparkSession

from shelftrail.model import ATTRIBUTES, FEED_TEXT_COLUMNS

FEED_SCHEMA = "row_index BIGINT, " + ", ".join(
    f"{name} STRING" for name in FEED_TEXT_COLUMNS
)

_CLEAN_ATTRIBUTES = ", ".join(
    f"{name} {'DECIMAL(18,2)' if name == 'price' else 'STRING'}" for name in ATTRIBUTES
)

SCHEMAS = {
    "raw_products": f"{FEED_SCHEMA}, delivered_on DATE",
    "product_snapshot": (
        f"product_nk STRING, {_CLEAN_ATTRIBUTES}, updated_at TIMESTAMP_NTZ, "
        "version_updated_at TIMESTAMP_NTZ, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, "
        "scd_id STRING"
    ),
    "export_products_v1": (
        "product_id STRING, sku STRING, title STRING, brand STRING, price DOUBLE, "
        "currency STRING, in_stock BOOLEAN, exported_on DATE"
    ),
    "export_products_v2": (
        "sku BIGINT, product_id STRING, brand STRING, title STRING, gtin13 STRING, "
        "currency STRING, price DOUBLE, rating DECIMAL(3,2), exported_on DATE"
    ),
    "shipping_quotes": (
        "quote_id BIGINT, product_nk STRING, quoted_at TIMESTAMP_NTZ, quote_status STRING, "
        "units INT, item_total DECIMAL(18,2), shipping_fee DECIMAL(18,2), "
        "handling_fee DECIMAL(18,2), discount DECIMAL(18,2), origin_lat DOUBLE, "
        "origin_lon DOUBLE, dest_lat DOUBLE, dest_lon DOUBLE"
    ),
    "sku_blocks": "block_id BIGINT, department STRING, lower_bound BIGINT, upper_bound BIGINT",
}


def source_path(data_dir: str, name: str) -> str:
    """Return the path to a declared source's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a declared source from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))
