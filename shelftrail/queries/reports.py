"""Run data quality check suites and store one result row per check."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from shelftrail.execution import run_in_parallel, materialize
from shelftrail.functions import content_digest
from shelftrail.model import PRODUCT
from shelftrail.operators.dimensions import scd2_from_snapshot, scd2_window
from shelftrail.operators.history import get_new_versions, close_versions
from shelftrail.operators.selection import find_duplicate_fingerprints
from shelftrail.operators.skew import fingerprint
from shelftrail.plans.warehouse import (
    DIMENSIONS,
    PRODUCT_CHECKS,
    QUALITY_REPORT,
    STAGED,
)
from shelftrail.quality.suite import Check, load_checks, run_checks, get_required_tables
from shelftrail.queries import checks
from shelftrail.queries.common import (
    RUN_TIME,
    STAGED_SQL,
    create_scratch_database,
    read_staged_products,
    materialize_table,
)
from shelftrail.queries.history import (
    SCD2_WINDOW_SQL,
    SNAPSHOT_MERGE_SQL,
    snapshot_dimension_sql,
)
from shelftrail.sources.declared import read_source

TRADE_CHECKS = load_checks(files(__package__).joinpath("trade_checks.toml").read_text())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure counts for each declared check on staged products and both dimensions."""
    staged_df = read_staged_products(spark, data_dir)
    history_df = read_source(spark, data_dir, "product_snapshot")
    key_only_entity = replace(PRODUCT, attributes=(), prefer=())

    # Several checks read each dimension, so materialize it once with only the columns they need.
    def build_window_dimension() -> DataFrame:
        return materialize(scd2_window(staged_df, key_only_entity, RUN_TIME))

    def build_snapshot_dimension() -> DataFrame:
        new_versions_df = materialize(
            get_new_versions(history_df, staged_df, key_only_entity)
        )
        updated_history_df = close_versions(
            _with_content_hash(history_df), new_versions_df, staged_df, key_only_entity
        )
        merged_df = updated_history_df.unionByName(
            new_versions_df, allowMissingColumns=True
        )
        content_hash_entity = replace(key_only_entity, attributes=("content",))
        return materialize(
            scd2_from_snapshot(merged_df, content_hash_entity, RUN_TIME).drop("content")
        )

    dimension_dfs = run_in_parallel(
        spark, [build_window_dimension, build_snapshot_dimension]
    )
    tables = {STAGED: staged_df, **dict(zip(DIMENSIONS, dimension_dfs))}
    return materialize_table(
        QUALITY_REPORT, run_checks(spark, tables, PRODUCT_CHECKS, RUN_TIME)
    )


def _with_content_hash(history_df: DataFrame) -> DataFrame:
    """Add an attribute hash, needed only for versions with the same key and `valid_from`."""
    version_keys = [PRODUCT.key, "valid_from"]
    content_hash = content_digest(PRODUCT.attributes)
    duplicates_df = find_duplicate_fingerprints(history_df, version_keys)
    if duplicates_df is None:
        return history_df.withColumn("content", content_hash)
    joined_df = history_df.join(
        duplicates_df, fingerprint(version_keys) == col("_mark"), "left"
    )
    return joined_df.withColumn("content", when(isnotnull("_mark"), content_hash)).drop(
        "_mark"
    )


def _report_sql(failures: Mapping[str, str], error_if: str) -> str:
    results_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, CAST(coalesce(({query}), 0) AS BIGINT) AS failures"
        for name, query in failures.items()
    )
    return f"""
        SELECT *, failures <> 0 AS should_warn, failures {error_if} AS should_error FROM ({results_sql})
    """


_PRODUCT_VIOLATIONS_SQL = {
    "stg_product_nk_not_null": "FROM stg WHERE product_nk IS NULL",
    "stg_updated_at_not_null": "FROM stg WHERE updated_at IS NULL",
    "stg_price_range": "FROM stg WHERE price < 0",
    "win_product_nk_not_null": "FROM win WHERE product_nk IS NULL",
    "win_dim_product_sk_not_null": "FROM win WHERE dim_product_sk IS NULL",
    "win_dim_product_sk_unique": (
        "SELECT 1 FROM win GROUP BY dim_product_sk HAVING count(dim_product_sk) > 1"
    ),
    "dim_product_nk_not_null": "FROM dim WHERE product_nk IS NULL",
    "dim_is_current_not_null": "FROM dim WHERE is_current IS NULL",
    "dim_unique_combination": (
        "SELECT 1 FROM dim GROUP BY product_nk, valid_from HAVING count(*) > 1"
    ),
    "dim_single_current": (
        "SELECT 1 FROM dim GROUP BY product_nk HAVING count(*) FILTER (is_current) <> 1"
    ),
    "dim_no_overlaps": checks.overlapping_pairs_sql("FROM dim"),
}

QUALITY_REPORT_SQL = f"""
    WITH stg AS ({STAGED_SQL}), win AS ({SCD2_WINDOW_SQL}),
    dim AS ({snapshot_dimension_sql(SNAPSHOT_MERGE_SQL)})
""" + _report_sql(
    {
        name: f"SELECT count(*) FROM ({query})"
        for name, query in _PRODUCT_VIOLATIONS_SQL.items()
    },
    error_if="<> 0",
)


def check_suite_with_thresholds(
    spark: SparkSession, data_dir: str, suite: Sequence[Check] = TRADE_CHECKS
) -> DataFrame:
    """Run a configured suite across tables, storing the report and each check's failing rows."""
    tables = {
        name: read_source(spark, data_dir, name) for name in get_required_tables(suite)
    }
    database = create_scratch_database(spark)
    return database.replace(
        QUALITY_REPORT, run_checks(spark, tables, suite, RUN_TIME, database)
    )


CHECK_SUITE_WITH_THRESHOLDS_SQL = _report_sql(
    {
        "accepted_key_not_null": """
            SELECT count(*) - count(product_nk) FROM shipping_quotes WHERE quote_status = 'accepted'
        """,
        "discount_range": f"SELECT count(*) FROM ({checks.CHECK_ACCEPTED_RANGE_SQL})",
        "known_product": f"SELECT count(*) FROM ({checks.CHECK_RELATIONSHIPS_SQL})",
        "export_rowcount": f"SELECT sum(diff_count) FROM ({checks.CHECK_EQUAL_ROWCOUNT_SQL})",
        "fewer_expired": f"SELECT sum(row_count_delta) FROM ({checks.CHECK_FEWER_ROWS_THAN_SQL})",
        "export_equality": f"""
            SELECT 2 * max(n)
            FROM (SELECT count(*) AS n FROM ({checks.CHECK_EQUALITY_SQL}) GROUP BY which_diff)
        """,
    },
    error_if="> 10",
)
