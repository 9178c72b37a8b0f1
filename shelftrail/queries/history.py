"""Queries that stage raw scrapes, maintain snapshot history and build SCD2 product dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrail.functions.keys import NULL_PLACEHOLDER
from shelftrail.model import PRODUCT
from shelftrail.operators import dimensions, history
from shelftrail.operators.cleaning import stage_deliveries
from shelftrail.plans.warehouse import HISTORY, SNAPSHOT_DIMENSION, WINDOW_DIMENSION
from shelftrail.queries.common import (
    ATTRIBUTES_SQL,
    RUN_TIME,
    RUN_TIME_SQL,
    STAGED_BY_DELIVERY_SQL,
    STAGED_SQL,
    VERSION_SQL,
    create_scratch_database,
    read_staged_products,
    materialize_table,
)
from shelftrail.sources.catalog import save_staging_view
from shelftrail.sources.declared import SCHEMAS, read_source, source_path
from shelftrail.sources.snapshots import update_history

KEY_TIME_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed rows with natural keys from a staging view over the raw source."""
    read_source(spark, data_dir, "raw_products").createOrReplaceTempView(
        "source_raw_products"
    )
    save_staging_view(spark, "stg_products", "source_raw_products", RUN_TIME)
    return spark.table("stg_products")


STAGE_PRODUCTS_SQL = f"SELECT * EXCLUDE (delivered_on) FROM ({STAGED_SQL})"


def snapshot_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the initial snapshot with one current version per product from its latest scrape."""
    database = create_scratch_database(spark)
    update_history(database, HISTORY, read_staged_products(spark, data_dir), PRODUCT)
    return database.read(HISTORY)


def initial_snapshot_sql(source_sql: str, batch_keys: str = "product_nk") -> str:
    """Build DuckDB SQL that selects the latest scrape per `batch_keys` as a current version.

    The result includes `delivered_on`.
    """
    return f"""
        SELECT product_nk, {ATTRIBUTES_SQL}, updated_at, updated_at AS version_updated_at,
            updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
            md5(product_nk || '-' || strftime(updated_at, '{KEY_TIME_FORMAT}')) AS scd_id,
            delivered_on
        FROM ({source_sql}) WHERE product_nk IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {batch_keys} ORDER BY updated_at DESC, row_idx, {ATTRIBUTES_SQL}
        ) = 1
    """


SNAPSHOT_INIT_SQL = (
    f"SELECT * EXCLUDE (delivered_on) FROM ({initial_snapshot_sql(STAGED_SQL)})"
)


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged rows into the history, closing superseded versions and ignoring late data."""
    return _build_merged_history(spark, data_dir, close_absent_at=None)


def merged_history_sql(
    source_sql: str, batch_keys: str = "product_nk", start: str = "product_snapshot"
) -> str:
    """Build DuckDB SQL that merges source batches in order into the initial history `start`."""
    return f"""
        WITH stored AS (SELECT * FROM {start}),
        latest AS ({initial_snapshot_sql(source_sql, batch_keys)}),
        accepted AS (
            SELECT * FROM latest b
            WHERE NOT EXISTS (
                SELECT 1 FROM stored h
                WHERE h.product_nk = b.product_nk AND h.valid_to IS NULL
                    AND h.valid_from >= b.updated_at
            ) AND NOT EXISTS (
                SELECT 1 FROM latest e
                WHERE e.product_nk = b.product_nk AND e.delivered_on < b.delivered_on
                    AND e.updated_at >= b.updated_at
            )
        )
        SELECT * REPLACE (coalesce(valid_to, (
            SELECT min(a.updated_at) FROM accepted a
            WHERE a.product_nk = v.product_nk AND a.updated_at > v.valid_from
        )) AS valid_to)
        FROM (SELECT * FROM stored UNION ALL SELECT * EXCLUDE (delivered_on) FROM accepted) v
    """


SNAPSHOT_MERGE_SQL = merged_history_sql(STAGED_SQL)


def snapshot_merge_closing_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge like `snapshot_merge`, also closing products missing from the feed at `RUN_TIME`."""
    merged_df = _build_merged_history(spark, data_dir, close_absent_at=RUN_TIME)
    return merged_df.select(*PRODUCT.version_columns)


SNAPSHOT_MERGE_CLOSING_ABSENT_SQL = f"""
    SELECT product_nk, {ATTRIBUTES_SQL}, valid_from,
        CASE WHEN valid_to IS NULL AND product_nk IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM ({STAGED_SQL}) s WHERE s.product_nk = m.product_nk)
        THEN {RUN_TIME_SQL} ELSE valid_to END AS valid_to
    FROM ({SNAPSHOT_MERGE_SQL}) m
"""


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts per outcome for a dry run of `snapshot_merge`."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    outcomes_df = history.merge_outcomes(
        history_df, read_staged_products(spark, data_dir), PRODUCT
    )
    return outcomes_df.withColumnRenamed("keys", "products")


MERGE_OUTCOMES_SQL = f"""
    SELECT CASE WHEN updated_at IS NULL THEN 'absent' WHEN since IS NULL THEN 'opened'
            WHEN updated_at > since THEN 'replaced' ELSE 'ignored' END AS outcome,
        count(*) AS products, CAST(sum(coalesce(versions, 0)) AS BIGINT) AS open_versions
    FROM ({SNAPSHOT_INIT_SQL}) FULL JOIN (
        SELECT product_nk, max(valid_from) AS since, count(*) AS versions FROM product_snapshot
        WHERE valid_to IS NULL AND product_nk IS NOT NULL GROUP BY product_nk
    ) USING (product_nk)
    GROUP BY outcome
"""


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history in a single pass, equivalent to merging each delivery in order."""
    database = create_scratch_database(spark)
    staged_df = stage_deliveries(read_source(spark, data_dir, "raw_products"))
    update_history(database, HISTORY, staged_df, PRODUCT, delivery="delivered_on")
    return database.read(HISTORY).select(*PRODUCT.version_columns)


DELIVERY_BATCH_KEYS = "product_nk, delivered_on"
_EMPTY_HISTORY_SQL = "product_snapshot WHERE false"

SNAPSHOT_BACKFILL_SQL = f"""
    SELECT {VERSION_SQL}
    FROM ({merged_history_sql(STAGED_BY_DELIVERY_SQL, DELIVERY_BATCH_KEYS, _EMPTY_HISTORY_SQL)})
"""


def scd2_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the preferred SCD2 product dimension from the distinct versions in the history."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    dimension_df = dimensions.scd2_from_snapshot(
        history_df, PRODUCT, RUN_TIME, is_stored=True
    )
    return materialize_table(SNAPSHOT_DIMENSION, dimension_df)


def snapshot_dimension_sql(versions: str, run_time: str = RUN_TIME_SQL) -> str:
    """Build DuckDB SQL that derives an SCD2 dimension from snapshot history."""
    return f"""
        SELECT DISTINCT
            md5(concat(product_nk, strftime(valid_from, '{KEY_TIME_FORMAT}'))) AS dim_product_sk,
            {VERSION_SQL}, valid_to IS NULL AS is_current, {run_time} AS loaded_at
        FROM ({versions})
    """


SCD2_FROM_SNAPSHOT_SQL = snapshot_dimension_sql("SELECT * FROM product_snapshot")


def scd2_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alternate SCD2 dimension directly from staged rows.

    Each version is valid from the previous scrape's timestamp to the next scrape's timestamp.
    """
    dimension_df = dimensions.scd2_window(
        read_staged_products(spark, data_dir), PRODUCT, RUN_TIME
    )
    return materialize_table(WINDOW_DIMENSION, dimension_df)


def scrape_dimension_sql(source_sql: str, start: str = "lag(updated_at) OVER w") -> str:
    """Build DuckDB SQL for a dimension with one version per product and scrape timestamp.

    The surrogate key is a hash of the natural key and the `start` expression.
    """
    return f"""
        SELECT md5(
                coalesce(product_nk, '{NULL_PLACEHOLDER}') || '-'
                || coalesce(strftime({start}, '{KEY_TIME_FORMAT}'), '{NULL_PLACEHOLDER}')
            ) AS dim_product_sk,
            product_nk, {ATTRIBUTES_SQL}, coalesce({start}, updated_at) AS valid_from,
            lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
            loaded_at
        FROM (
            SELECT DISTINCT ON (product_nk, updated_at) * FROM ({source_sql})
            ORDER BY row_idx, {ATTRIBUTES_SQL}
        )
        WINDOW w AS (PARTITION BY product_nk ORDER BY updated_at)
    """


SCD2_WINDOW_SQL = scrape_dimension_sql(STAGED_SQL)


def scd2_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD2 dimension of past and current prices, each scrape valid until the next."""
    dimension_df = dimensions.scd2_contiguous(
        read_staged_products(spark, data_dir), PRODUCT, RUN_TIME
    )
    return materialize_table("core.dim_product_scd2_contiguous", dimension_df)


SCD2_CONTIGUOUS_SQL = scrape_dimension_sql(STAGED_SQL, start="updated_at")


def collapse_unchanged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous versions, merging consecutive scrapes with identical attributes."""
    return dimensions.collapse_unchanged_versions(
        read_staged_products(spark, data_dir), PRODUCT
    )


COLLAPSE_UNCHANGED_VERSIONS_SQL = f"""
    SELECT product_nk, {ATTRIBUTES_SQL}, min(valid_from) AS valid_from,
        CASE WHEN NOT bool_or(is_current) THEN max(valid_to) END AS valid_to,
        count(*) AS merged_versions
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY product_nk ORDER BY valid_from)
            - row_number() OVER (PARTITION BY product_nk, {ATTRIBUTES_SQL} ORDER BY valid_from)
                AS run
        FROM ({SCD2_CONTIGUOUS_SQL}) WHERE product_nk IS NOT NULL
    )
    GROUP BY product_nk, {ATTRIBUTES_SQL}, run
"""


def compare_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each product's scraped versions the daily snapshot merges capture."""
    staged_df = stage_deliveries(read_source(spark, data_dir, "raw_products"))
    return dimensions.compare_dimensions(staged_df, PRODUCT, "delivered_on")


COMPARE_DIMENSIONS_SQL = f"""
    SELECT product_nk, count(*) AS window_versions, count(m.valid_from) AS snapshot_versions,
        count(m.valid_from) FILTER (m.valid_to IS NOT DISTINCT FROM s.valid_to) AS same_intervals
    FROM ({scrape_dimension_sql(STAGED_BY_DELIVERY_SQL, start="updated_at")}) s
    LEFT JOIN ({SNAPSHOT_BACKFILL_SQL}) m USING (product_nk, valid_from)
    WHERE product_nk IS NOT NULL GROUP BY product_nk
"""

YEAR_END = datetime(2023, 12, 31, 23, 59, 59)


def state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = YEAR_END
) -> DataFrame:
    """Materialize the product versions valid at `moment` in a table suffixed with its year."""
    versions_df = history.state_as_of(
        read_source(spark, data_dir, "product_snapshot"), moment
    )
    return materialize_table(
        f"core.products_eoy_{moment.year}", versions_df.select(*PRODUCT.version_columns)
    )


STATE_AS_OF_SQL = f"""
    SELECT {VERSION_SQL} FROM product_snapshot
    WHERE valid_from <= '{YEAR_END}' AND (valid_to IS NULL OR valid_to > '{YEAR_END}')
"""


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's history with unique start times, one current row and no overlaps."""
    history_df = read_source(spark, data_dir, "product_snapshot")
    return materialize_table(
        f"{HISTORY}_repaired", history.repair_history(history_df, PRODUCT)
    )


REPAIR_HISTORY_SQL = f"""
    SELECT product_nk, {ATTRIBUTES_SQL}, valid_from,
        lead(valid_from) OVER (PARTITION BY product_nk ORDER BY valid_from) AS valid_to
    FROM (
        SELECT DISTINCT ON (product_nk, valid_from) * FROM product_snapshot
        WHERE product_nk IS NOT NULL ORDER BY {ATTRIBUTES_SQL}
    )
"""


def _build_merged_history(
    spark: SparkSession, data_dir: str, close_absent_at: datetime | None
) -> DataFrame:
    database = create_scratch_database(spark)
    database.attach(
        HISTORY, SCHEMAS["product_snapshot"], source_path(data_dir, "product_snapshot")
    )
    staged_df = read_staged_products(spark, data_dir)
    update_history(
        database, HISTORY, staged_df, PRODUCT, close_absent_at=close_absent_at
    )
    return database.read(HISTORY)
