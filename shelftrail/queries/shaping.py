"""Select, aggregate, pivot and union the product feed and exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    row_number,
)

from shelftrail.functions import safe_divide
from shelftrail.functions.calendar import EPOCH
from shelftrail.model import FEED_TEXT_COLUMNS
from shelftrail.operators import reshape, selection, series
from shelftrail.operators.cleaning import blank_to_null
from shelftrail.queries.checks import AVAILABILITIES
from shelftrail.queries.common import STAGED_SQL, read_staged_products
from shelftrail.sources.declared import read_source

FEED_TEXT_SQL = ", ".join(FEED_TEXT_COLUMNS)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw rows with the table's total row count."""
    return selection.preview(
        read_source(spark, data_dir, "raw_products"), 10, ["delivered_on"]
    )


PREVIEW_SQL = f"""
    SELECT *, count(*) OVER () AS total_rows FROM raw_products
    ORDER BY delivered_on, row_index, {FEED_TEXT_SQL} LIMIT 10
"""


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently delivered raw row for each scraped page (`uniq_id`)."""
    order_by = [desc("delivered_on"), desc_nulls_last("row_index"), *FEED_TEXT_COLUMNS]
    raw_df = read_source(spark, data_dir, "raw_products")
    return selection.deduplicate(raw_df, ["uniq_id"], order_by)


DEDUPLICATE_SQL = f"""
    SELECT DISTINCT ON (uniq_id) * FROM raw_products
    ORDER BY delivered_on DESC, row_index DESC NULLS LAST, {FEED_TEXT_SQL}
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with exact duplicates removed."""
    raw_df = read_source(spark, data_dir, "raw_products")
    return selection.distinct_rows(
        raw_df, mostly_unique=["delivered_on", "row_index", "scraped_at"]
    )


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM raw_products"


def select_and_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw feed's long text columns, prefix the rest and convert empty strings to null."""
    raw_df = read_source(spark, data_dir, "raw_products")
    columns = selection.star(
        raw_df, exclude=["IMAGES", "Description", "rating"], prefix="src_"
    )
    return blank_to_null(raw_df.select(*columns))


_SHORT_TEXT_COLUMNS = [
    name for name in FEED_TEXT_COLUMNS if name not in ("images", "description")
]

SELECT_AND_BLANK_TO_NULL_SQL = f"""
    SELECT row_index AS src_row_index,
        {", ".join(f"nullif({name}, '') AS src_{name}" for name in _SHORT_TEXT_COLUMNS)},
        delivered_on AS src_delivered_on
    FROM raw_products
"""


def column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent brands in the feed with their rank."""
    top_brands_df = selection.column_values(
        read_source(spark, data_dir, "raw_products"), "brand", 25
    )
    rank = row_number().over(Window.orderBy(desc("n_records"), asc_nulls_last("value")))
    return top_brands_df.select(rank.alias("place"), "*")


COLUMN_VALUES_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, brand) AS INT) AS place,
        brand AS value, count(*) AS n_records
    FROM raw_products GROUP BY brand QUALIFY place <= 25
"""


def with_single_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each staged row is newer than the history's high-water mark."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    watermark_df = history_df.agg(F.max("updated_at").alias("mark")).filter(
        "mark IS NOT NULL"
    )
    staged_df = read_staged_products(spark, data_dir).select(
        "row_idx", "product_nk", "updated_at"
    )
    with_watermark_df = selection.with_single_value(
        staged_df, watermark_df, "high_water_mark", default=EPOCH
    )
    return with_watermark_df.withColumn(
        "is_newer", col("updated_at") > col("high_water_mark")
    )


WITH_SINGLE_VALUE_SQL = f"""
    SELECT *, updated_at > high_water_mark AS is_newer FROM (
        SELECT row_idx, product_nk, updated_at,
            (SELECT coalesce(max(updated_at), '{EPOCH}') FROM product_snapshot) AS high_water_mark
        FROM ({STAGED_SQL})
    )
"""


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate consecutive integers from 1 to the raw row count."""
    return series.generate_series(
        spark, read_source(spark, data_dir, "raw_products").count()
    )


GENERATE_SERIES_SQL = (
    "SELECT row_number() OVER () AS generated_number FROM raw_products"
)


def group_by_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged row counts, product counts and prices by delivery, brand and currency."""
    return reshape.group_by_first_columns(
        read_staged_products(spark, data_dir).select(
            "delivered_on", "brand", "currency", "product_nk", "price"
        ),
        3,
        count("*").alias("row_count"),
        count_distinct("product_nk").alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        safe_divide(F.sum("price"), count("price")).alias("avg_price"),
    )


GROUP_BY_FIRST_SQL = f"""
    SELECT delivered_on, brand, currency, count(*) AS row_count,
        count(DISTINCT product_nk) AS products,
        min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
    FROM ({STAGED_SQL}) GROUP BY ALL
"""


def pivot_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by delivery date and brand, pivoted on availability."""
    staged_df = read_staged_products(spark, data_dir)
    group_by = ["delivered_on", "brand"]
    return reshape.pivot(
        staged_df, group_by, "availability", AVAILABILITIES, prefix="n_"
    )


PIVOT_AVAILABILITY_SQL = f"""
    SELECT delivered_on, brand,
        {", ".join(f"count(*) FILTER (availability = '{v}') AS n_{v}" for v in AVAILABILITIES)}
    FROM ({STAGED_SQL}) GROUP BY ALL
"""


def pivot_title_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct products per brand whose title matches each pattern in any version."""
    return reshape.pivot(
        read_source(spark, data_dir, "product_snapshot"),
        ["brand"],
        "title",
        ["%steel%", "%stainless steel%", "%cordless%", "%heavy-duty%"],
        agg="count",
        cmp="ilike",
        then_value=col("product_nk"),
        else_value=None,
        distinct=True,
        slug=True,
    )


PIVOT_TITLE_PATTERNS_SQL = """
    SELECT brand,
        count(DISTINCT product_nk) FILTER (title ILIKE '%steel%') AS steel,
        count(DISTINCT product_nk) FILTER (title ILIKE '%stainless steel%') AS stainless_steel,
        count(DISTINCT product_nk) FILTER (title ILIKE '%cordless%') AS cordless,
        count(DISTINCT product_nk) FILTER (title ILIKE '%heavy-duty%') AS heavy_duty
    FROM product_snapshot GROUP BY brand
"""


def pivot_discovered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by brand, pivoted on the availability values found in the staged data."""
    return reshape.pivot_dynamic(
        read_staged_products(spark, data_dir), ["brand"], "availability"
    )


def unpivot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the v1 product export to one row per product and field, excluding price."""
    export_df = read_source(spark, data_dir, "export_products_v1")
    return reshape.unpivot(
        export_df, keep=["product_id", "exported_on"], remove=["price"]
    )


UNPIVOT_ATTRIBUTES_SQL = """
    SELECT product_id, exported_on,
        unnest(['sku', 'title', 'brand', 'currency', 'in_stock']) AS field_name,
        unnest([sku, title, brand, currency, CAST(in_stock AS VARCHAR)]) AS value
    FROM export_products_v1
"""


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both product exports, reconciling differences in columns and data types."""
    table_names = ("export_products_v1", "export_products_v2")
    return reshape.union_relations(
        {name: read_source(spark, data_dir, name) for name in table_names}
    )


UNION_RELATIONS_SQL = """
    SELECT 'export_products_v1' AS source_relation, * FROM export_products_v1
    UNION ALL BY NAME
    SELECT 'export_products_v2' AS source_relation, * REPLACE (CAST(sku AS VARCHAR) AS sku)
    FROM export_products_v2
"""
