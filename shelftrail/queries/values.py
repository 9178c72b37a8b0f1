"""Derived columns: URL components, surrogate keys, amounts, distances, slugs and date intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count

from shelftrail import functions
from shelftrail.functions.columns import as_literal
from shelftrail.functions.keys import NULL_PLACEHOLDER
from shelftrail.model import IDENTIFIERS
from shelftrail.operators.profiling import count_spelling_variants
from shelftrail.queries.common import (
    RUN_TIME,
    RUN_TIME_SQL,
    SCRAPE_TIME_SQL,
    STAGED_SQL,
    read_staged_products,
)
from shelftrail.sources.declared import read_source


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path and tracking parameters from each scraped URL."""
    return read_source(spark, data_dir, "raw_products").select(
        "row_index",
        "url",
        functions.url_host("url").alias("url_host"),
        functions.url_path("url").alias("url_path"),
        functions.url_parameter("url", "utm_source").alias("utm_source"),
        functions.url_parameter("url", "utm_medium").alias("utm_medium"),
        functions.url_parameter("url", "id").alias("id_param"),
    )


URL_PARTS_SQL = """
    SELECT row_index, url, string_split_regex(no_scheme, '[/?]')[1] AS url_host,
        CASE WHEN address LIKE '%/%' THEN string_split(address[instr(address, '/') + 1:], '?')[1]
            WHEN address LIKE '%?%' THEN '' ELSE address END AS url_path,
        nullif(string_split(string_split(url, 'utm_source=')[2], '&')[1], '') AS utm_source,
        nullif(string_split(string_split(url, 'utm_medium=')[2], '&')[1], '') AS utm_medium,
        nullif(string_split(string_split(url, 'id=')[2], '&')[1], '') AS id_param
    FROM (
        SELECT *, url.replace('http://', '').replace('https://', '') AS address,
            url.replace('android-app://', '').replace('http://', '').replace('https://', '')
                AS no_scheme
        FROM raw_products
    )
"""


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each raw row's identifiers into a surrogate key in all three supported formats."""
    return read_source(spark, data_dir, "raw_products").select(
        *IDENTIFIERS,
        functions.concat_key(IDENTIFIERS).alias("concat_key"),
        functions.surrogate_key(IDENTIFIERS).alias("surrogate_key"),
        functions.surrogate_key(IDENTIFIERS, nulls_as_empty=True).alias("legacy_key"),
    )


SURROGATE_KEYS_SQL = f"""
    SELECT product_id, sku, uniq_id, md5(concat(product_id, sku, uniq_id)) AS concat_key,
        md5(concat_ws('-', {", ".join(f"ifnull({c}, '{NULL_PLACEHOLDER}')" for c in IDENTIFIERS)}))
            AS surrogate_key,
        md5(concat(product_id, '-', sku, '-', uniq_id)) AS legacy_key
    FROM raw_products
"""


def safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's gross amount, net item total and unit price, handling nulls and zeros."""
    gross = functions.safe_add(["item_total", "shipping_fee", "handling_fee"])
    net_items = functions.safe_subtract(["item_total", "discount"])
    return read_source(spark, data_dir, "shipping_quotes").select(
        "quote_id",
        gross.cast("decimal(20,2)").alias("gross"),
        net_items.cast("decimal(20,2)").alias("net_items"),
        functions.safe_divide("item_total", "units").alias("unit_price"),
    )


SAFE_ARITHMETIC_SQL = """
    SELECT quote_id,
        CAST(list_sum([0, item_total, shipping_fee, handling_fee]) AS DECIMAL(20,2)) AS gross,
        CAST(list_sum([0, item_total, -discount]) AS DECIMAL(20,2)) AS net_items,
        CASE WHEN units <> 0 THEN CAST(item_total AS DOUBLE) / units END AS unit_price
    FROM shipping_quotes
"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned prices per currency in 20 equal-width buckets from 10 to 510."""
    bucket = functions.width_bucket("price", 10, 510, 20).alias("bucket")
    return (
        read_staged_products(spark, data_dir)
        .groupBy("currency", bucket)
        .agg(count("*").alias("row_count"))
    )


PRICE_HISTOGRAM_SQL = f"""
    SELECT currency,
        CASE WHEN price < 10 THEN 0 WHEN price >= 510 THEN 21
            ELSE (CAST(floor(price) AS BIGINT) - 10) // 25 + 1 END AS bucket,
        count(*) AS row_count
    FROM ({STAGED_SQL}) GROUP BY ALL
"""


def haversine_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from origin to destination for each quote."""
    coordinate_columns = ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
    return read_source(spark, data_dir, "shipping_quotes").select(
        "quote_id",
        functions.haversine(*coordinate_columns, unit="mi").alias("distance_mi"),
        functions.haversine(*coordinate_columns, unit="km").alias("distance_km"),
    )


HAVERSINE_DISTANCES_SQL = """
    SELECT quote_id, angle * 3961 AS distance_mi, angle * 3961 * 1.60934 AS distance_km
    FROM (
        SELECT quote_id, CASE WHEN isfinite(a + b + d) THEN atan2(
            sqrt((cos(b) * sin(d)) ^ 2 + (cos(a) * sin(b) - sin(a) * cos(b) * cos(d)) ^ 2),
            sin(a) * sin(b) + cos(a) * cos(b) * cos(d)
        ) END AS angle
        FROM (
            SELECT quote_id, radians(origin_lat) AS a, radians(dest_lat) AS b,
                radians(dest_lon - origin_lon) AS d
            FROM shipping_quotes
        )
    )
"""


def brand_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's identifier-safe slug and the number of spelling variants that share it."""
    return count_spelling_variants(
        read_source(spark, data_dir, "raw_products"), "brand"
    )


BRAND_SLUGS_SQL = """
    SELECT brand, slug, count(*) OVER (PARTITION BY slug) AS spellings
    FROM (
        SELECT DISTINCT brand, if(safe[1] BETWEEN '0' AND '9', '_', '') || safe AS slug
        FROM (
            SELECT brand, lower(concat(brand))
                .regexp_replace('[ -]+', '_', 'g').regexp_replace('[^a-z0-9_]', '', 'g') AS safe
            FROM raw_products
        )
    )
"""

US_DATE_FORMATS = ("MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy")


def parse_feed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw SKUs as numbers and scrape times as timestamps, accepting all feed formats."""
    scraped_ts = functions.parse_timestamp(
        "scraped_at", US_DATE_FORMATS, epoch_seconds=True
    )
    return read_source(spark, data_dir, "raw_products").select(
        "sku",
        functions.parse_number("sku").alias("sku_number"),
        "scraped_at",
        scraped_ts.alias("scraped_ts"),
    )


PARSE_FEED_FORMATS_SQL = rf"""
    SELECT sku,
        CASE WHEN regexp_full_match(sku, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(try_cast(sku AS DECIMAL(38,0)) AS BIGINT) END AS sku_number,
        scraped_at,
        CASE WHEN regexp_full_match(scraped_at, '\d\d/\d\d/\d{{4}}( \d\d:\d\d:\d\d)?')
                THEN try_strptime(scraped_at, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y'])
            WHEN regexp_full_match(scraped_at, '\d{{10}}')
                THEN make_timestamp(CAST(scraped_at AS BIGINT) * 1000000)
            ELSE {SCRAPE_TIME_SQL} END AS scraped_ts
    FROM raw_products
"""


def version_calendar_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's duration in days, months and years, and offsets from its start time."""
    end_time = coalesce("valid_to", as_literal(RUN_TIME))
    return read_source(spark, data_dir, "product_snapshot").select(
        "product_nk",
        "valid_from",
        "valid_to",
        *[
            functions.intervals_between("valid_from", end_time, unit).alias(
                f"span_{unit}s"
            )
            for unit in ("day", "month", "year")
        ],
        functions.shift_time("valid_from", "month", 1).alias("month_later"),
        functions.shift_time("valid_from", "year", -1).alias("year_earlier"),
    )


VERSION_CALENDAR_SPANS_SQL = f"""
    SELECT product_nk, valid_from, valid_to,
        date_diff('day', valid_from, stop) AS span_days,
        date_diff('month', valid_from, stop) AS span_months,
        date_diff('year', valid_from, stop) AS span_years,
        valid_from + INTERVAL 1 MONTH AS month_later, valid_from - INTERVAL 1 YEAR AS year_earlier
    FROM (SELECT *, coalesce(valid_to, {RUN_TIME_SQL}) AS stop FROM product_snapshot)
"""
