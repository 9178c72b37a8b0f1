"""Analytical queries over product scrapes and version history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelftrail.execution import materialize
from shelftrail.functions import parse_timestamp
from shelftrail.model import (
    ATTRIBUTES,
    FEED_TEXT_COLUMNS,
    IDENTIFIERS,
    OFFER_COLUMNS,
    PRODUCT,
)
from shelftrail.operators import (
    changes,
    linking,
    point_in_time,
    profiling,
    sequences,
    series,
)
from shelftrail.operators.cleaning import stage_products
from shelftrail.operators.dimensions import snapshot_version_key
from shelftrail.queries.common import (
    RUN_TIME,
    STAGED_SQL,
    read_staged_products,
    staged_sql,
)
from shelftrail.queries.history import (
    DELIVERY_BATCH_KEYS,
    SCD2_CONTIGUOUS_SQL,
    SCD2_FROM_SNAPSHOT_SQL,
    YEAR_END,
    initial_snapshot_sql,
)
from shelftrail.sources.declared import read_source

PRICE_RATIO_SQL = """
    CASE WHEN old_currency = new_currency
    THEN CAST(new_price AS DOUBLE) / nullif(CAST(old_price AS DOUBLE), 0) END AS price_ratio
"""


def neighbor_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's scrape times with the previous and next, to show scrape frequency."""
    return sequences.neighbor_times(
        read_staged_products(spark, data_dir), "product_nk", "updated_at"
    )


NEIGHBOR_TIMES_SQL = f"""
    SELECT *, lag(updated_at) OVER w AS previous_at, lead(updated_at) OVER w AS next_at
    FROM (SELECT DISTINCT product_nk, updated_at FROM ({STAGED_SQL}))
    WINDOW w AS (PARTITION BY product_nk ORDER BY updated_at)
"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change in the scrapes, with the old and new price."""
    return changes.price_changes(read_staged_products(spark, data_dir), PRODUCT)


PRICE_CHANGES_SQL = f"""
    SELECT *, {PRICE_RATIO_SQL}
    FROM (
        SELECT product_nk, valid_from AS changed_at,
            lag(price) OVER w AS old_price, lag(currency) OVER w AS old_currency,
            price AS new_price, currency AS new_currency
        FROM ({SCD2_CONTIGUOUS_SQL}) WHERE product_nk IS NOT NULL AND price IS NOT NULL
        WINDOW w AS (PARTITION BY product_nk ORDER BY valid_from)
    )
    WHERE old_price <> new_price OR old_currency <> new_currency
"""


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level product changes, with the change time and the old and new values."""
    return changes.attribute_changes(read_staged_products(spark, data_dir), PRODUCT)


ATTRIBUTE_CHANGES_SQL = f"""
    SELECT product_nk, valid_from AS changed_at, field_name,
        lag(new_value) OVER w AS old_value, new_value
    FROM (
        SELECT product_nk, valid_from, unnest({list(ATTRIBUTES)}) AS field_name,
            unnest([{", ".join(f"CAST({name} AS VARCHAR)" for name in ATTRIBUTES)}]) AS new_value
        FROM ({SCD2_CONTIGUOUS_SQL}) WHERE product_nk IS NOT NULL
    )
    WINDOW w AS (PARTITION BY product_nk, field_name ORDER BY valid_from)
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
"""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed, changed and unchanged products between consecutive deliveries."""
    return changes.delivery_changes(
        read_staged_products(spark, data_dir), PRODUCT, "delivered_on", OFFER_COLUMNS
    )


DELIVERY_CHANGES_SQL = f"""
    WITH days AS (
        SELECT delivered_on, lag(delivered_on) OVER (ORDER BY delivered_on) AS day_before
        FROM raw_products GROUP BY delivered_on
    ),
    offers AS (
        SELECT delivered_on, product_nk, ({", ".join(OFFER_COLUMNS)}) AS offer
        FROM ({initial_snapshot_sql(STAGED_SQL, DELIVERY_BATCH_KEYS)})
    ),
    earlier AS (
        SELECT days.delivered_on, product_nk, offer
        FROM offers JOIN days ON offers.delivered_on = day_before
    ),
    compared AS (
        SELECT delivered_on,
            CASE WHEN earlier.product_nk IS NULL THEN 'added'
                WHEN offers.product_nk IS NULL THEN 'removed'
                WHEN offers.offer IS DISTINCT FROM earlier.offer THEN 'changed'
                ELSE 'unchanged' END AS status
        FROM offers FULL JOIN earlier USING (delivered_on, product_nk)
    )
    SELECT delivered_on,
        count(*) FILTER (status = 'added') AS added,
        count(*) FILTER (status = 'removed') AS removed,
        count(*) FILTER (status = 'changed') AS changed,
        count(*) FILTER (status = 'unchanged') AS unchanged
    FROM days LEFT JOIN compared USING (delivered_on) GROUP BY delivered_on
"""

YEAR_END_BEFORE = YEAR_END.replace(year=YEAR_END.year - 1)


def year_over_year_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices at two year ends and label each product as added, dropped or kept."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    return changes.compare_prices_at(
        history_df, "product_nk", YEAR_END_BEFORE, YEAR_END
    )


def _prices_at_sql(as_of: datetime, side: str) -> str:
    return f"""
        SELECT DISTINCT ON (product_nk)
            product_nk, price AS {side}_price, currency AS {side}_currency
        FROM product_snapshot
        WHERE product_nk IS NOT NULL
            AND valid_from <= '{as_of}' AND (valid_to IS NULL OR valid_to > '{as_of}')
        ORDER BY valid_from DESC, price, currency
    """


YEAR_OVER_YEAR_PRICES_SQL = f"""
    SELECT product_nk,
        CASE WHEN a.product_nk IS NULL THEN 'added'
            WHEN b.product_nk IS NULL THEN 'dropped' ELSE 'kept' END AS status,
        old_price, old_currency, new_price, new_currency, {PRICE_RATIO_SQL}
    FROM ({_prices_at_sql(YEAR_END_BEFORE, "old")}) a
    FULL JOIN ({_prices_at_sql(YEAR_END, "new")}) b USING (product_nk)
"""


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to the product version and list price valid at `quoted_at`."""
    quote_cols = ["quote_id", "product_nk", "quoted_at"]
    quotes_df = read_source(spark, data_dir, "shipping_quotes").select(*quote_cols)
    history_df = read_source(spark, data_dir, "product_snapshot")
    priced_quotes_df = point_in_time.point_in_time_lookup(
        quotes_df, history_df, "product_nk", "quoted_at", ["price", "currency"]
    )
    version_key = when(col("valid_from").isNotNull(), snapshot_version_key(PRODUCT))
    return priced_quotes_df.select(
        *quote_cols,
        version_key.alias("dim_product_sk"),
        "valid_from",
        "price",
        "currency",
    )


POINT_IN_TIME_LOOKUP_SQL = f"""
    SELECT DISTINCT ON (quote_id)
        quote_id, q.product_nk, quoted_at, dim_product_sk, valid_from, price, currency
    FROM shipping_quotes q LEFT JOIN ({SCD2_FROM_SNAPSHOT_SQL}) d
        ON d.product_nk = q.product_nk
        AND valid_from <= quoted_at AND (valid_to IS NULL OR valid_to > quoted_at)
    ORDER BY valid_from DESC, price, currency
"""

HISTORY_START = date(2021, 12, 1)


def date_spine_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed and in-stock products at the start of each day in the history."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    measures = {
        "listed_products": lit(True),
        "in_stock_products": col("availability") == "instock",
    }
    return series.daily_key_counts(
        history_df, "product_nk", HISTORY_START, RUN_TIME.date(), measures
    )


DATE_SPINE_LISTING_COUNTS_SQL = f"""
    SELECT CAST(midnight AS DATE) AS date_day, count(DISTINCT product_nk) AS listed_products,
        count(DISTINCT product_nk) FILTER (availability = 'instock') AS in_stock_products
    FROM range(TIMESTAMP '{HISTORY_START}', TIMESTAMP '{RUN_TIME}', INTERVAL 1 DAY) days(midnight)
    LEFT JOIN product_snapshot
        ON valid_from <= midnight AND coalesce(valid_to, TIMESTAMP '{RUN_TIME}') > midnight
    GROUP BY midnight
"""


def link_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster natural keys whose rows share identifiers."""
    # Rows that share the first identifier already have the same key.
    return linking.link_keys(
        read_staged_products(spark, data_dir), "product_nk", IDENTIFIERS[1:]
    )


LINK_PRODUCT_KEYS_SQL = f"""
    WITH RECURSIVE ids AS (
        SELECT DISTINCT product_nk, unnest(['p' || product_id, 's' || sku, 'u' || uniq_id]) AS id
        FROM ({STAGED_SQL})
    ),
    links(a, b) AS (SELECT DISTINCT a.product_nk, b.product_nk FROM ids a JOIN ids b USING (id)),
    reach AS (
        SELECT a, b FROM links
        UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
    )
    SELECT a AS product_nk, min(b) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY a
"""


def key_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scrapes where a product switched from one linked natural key to another.

    At each switch, the product's history ends under one key and continues under the next. Scrapes
    without a parseable timestamp are used to link keys but are excluded from change detection.
    """
    raw_df = read_source(spark, data_dir, "raw_products")
    scrapes_df = stage_products(raw_df, RUN_TIME, ["scraped_at"]).filter(
        "product_nk IS NOT NULL"
    )
    clustered_df = linking.with_cluster_keys(scrapes_df, "product_nk", IDENTIFIERS[1:])
    timestamped_df = clustered_df.filter(parse_timestamp("scraped_at").isNotNull())
    key_history_df = materialize(
        timestamped_df.select("cluster_key", "updated_at", "product_nk")
    )
    return changes.detect_value_changes(
        key_history_df, "cluster_key", "updated_at", "product_nk"
    )


KEY_HANDOVERS_SQL = f"""
    SELECT cluster_key, updated_at AS changed_at,
        lag(min(product_nk)) OVER (PARTITION BY cluster_key ORDER BY updated_at) AS old_product_nk,
        min(product_nk) AS new_product_nk
    FROM ({staged_sql(run_time="NULL")}) JOIN ({LINK_PRODUCT_KEYS_SQL}) USING (product_nk)
    WHERE updated_at IS NOT NULL
    GROUP BY cluster_key, updated_at QUALIFY old_product_nk <> new_product_nk
"""


def key_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and products per delivery by the identifier used as their natural key."""
    return profiling.key_sources(read_staged_products(spark, data_dir))


KEY_SOURCES_SQL = f"""
    SELECT delivered_on,
        CASE product_nk WHEN product_id THEN 'product_id' WHEN sku THEN 'sku'
            WHEN uniq_id THEN 'uniq_id' END AS key_source,
        count(*) AS row_count, count(DISTINCT product_nk) AS products
    FROM ({STAGED_SQL}) GROUP BY ALL
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, empty and distinct counts and max length for each text column per delivery."""
    raw_df = read_source(spark, data_dir, "raw_products")
    return profiling.column_profile(raw_df, FEED_TEXT_COLUMNS, ["delivered_on"])


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT delivered_on, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(*) FILTER ({name} = '') AS empty_count,
        count(DISTINCT {name}) AS distinct_count, CAST(max(length({name})) AS INT) AS max_length
    FROM raw_products GROUP BY delivered_on
    """ for name in FEED_TEXT_COLUMNS)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and URLs per delivery to cheaply detect key cardinality spikes."""
    measures = {"products": col("product_nk"), "urls": col("url")}
    counts_df = profiling.approx_distinct_counts(
        read_staged_products(spark, data_dir), "delivered_on", measures
    )
    return counts_df.drop("urls_so_far")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p01, p50 and p99 prices per currency, for choosing ranges and buckets."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates_df = profiling.approx_quantiles(
        read_staged_products(spark, data_dir), "price", "currency", quantiles
    )
    return estimates_df.withColumnRenamed("row_count", "priced_rows")
