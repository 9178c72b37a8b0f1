"""SCD Type 2 dimensions: versioned rows with a surrogate key, current flag and load timestamp."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, max_by

from shelftrail.functions import concat_key, surrogate_key, timestamp_text
from shelftrail.model import Entity
from shelftrail.operators.cleaning import with_loaded_at
from shelftrail.operators.history import drop_late_deliveries
from shelftrail.operators.selection import distinct_rows, filter_not_null
from shelftrail.operators.sequences import merge_runs, with_neighbors


def build_scrape_versions(
    scrapes: DataFrame, entity: Entity, previous: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per key and update time, with the key's next update time as `valid_to`.

    `previous` adds columns from the previous version, as {output column: source column}.
    """
    return with_neighbors(
        scrapes,
        [entity.key],
        [entity.updated_at],
        previous=previous,
        following={"valid_to": entity.updated_at},
        tiebreak=entity.tiebreak,
    )


def scd2_contiguous(
    scrapes: DataFrame, entity: Entity, run_time: datetime
) -> DataFrame:
    """Build a dimension where each scrape is valid until the next, with no gaps or overlaps."""
    versions_df = build_scrape_versions(scrapes, entity).withColumn(
        "valid_from", col(entity.updated_at)
    )
    version_key = surrogate_key([entity.key, timestamp_text("valid_from")])
    return _as_dimension(versions_df, entity, version_key, run_time)


def scd2_window(scrapes: DataFrame, entity: Entity, run_time: datetime) -> DataFrame:
    """Build a dimension where each scrape is valid from the previous scrape until the next.

    This is the widest interval in which its values could have been valid, so adjacent versions
    overlap. Use `scd2_contiguous` when point-in-time lookups must return a single version.
    """
    versions_df = build_scrape_versions(
        scrapes, entity, previous={"_previous_at": entity.updated_at}
    )
    versions_df = versions_df.withColumn(
        "valid_from", coalesce("_previous_at", entity.updated_at)
    )
    version_key = surrogate_key([entity.key, timestamp_text("_previous_at")])
    return _as_dimension(versions_df, entity, version_key, run_time)


def scd2_from_snapshot(
    history_df: DataFrame, entity: Entity, run_time: datetime, is_stored: bool = False
) -> DataFrame:
    """Build a dimension from the distinct versions in a snapshot history.

    Conflicting versions with the same key and `valid_from` are all retained so that data quality
    checks can detect them. Set `is_stored` if the history is persisted and cheap to rescan, which
    avoids shuffling versions whose key and `valid_from` are already unique.
    """
    key_cols = [entity.key, "valid_from"] if is_stored else []
    versions_df = distinct_rows(
        history_df.select(*entity.version_columns), mostly_unique=key_cols
    )
    return _as_dimension(versions_df, entity, snapshot_version_key(entity), run_time)


def snapshot_version_key(entity: Entity) -> Column:
    """Return the surrogate key expression used by `scd2_from_snapshot`."""
    return concat_key([entity.key, timestamp_text("valid_from")])


def collapse_unchanged_versions(scrapes: DataFrame, entity: Entity) -> DataFrame:
    """Build contiguous versions, collapsing consecutive unchanged scrapes into one row.

    `merged_versions` counts the distinct scrape timestamps in each version. Reverting to earlier
    values starts a new version.
    """
    keyed_df = filter_not_null(scrapes, entity.key)
    return merge_runs(
        keyed_df, entity.key, entity.updated_at, entity.attributes, entity.tiebreak
    )


def compare_dimensions(scrapes: DataFrame, entity: Entity, delivery: str) -> DataFrame:
    """Compare each key's full scrape history with a snapshot history merged once per delivery.

    `window_versions` counts the versions built from all scrapes, `snapshot_versions` those retained
    by the merges, and `same_intervals` those with the same validity interval in both.
    """
    key, time_col = entity.key, entity.updated_at
    times_df = filter_not_null(scrapes, key).select(key, time_col, delivery)
    # Assign each timestamp to the first delivery containing it, the only one that can merge it.
    versions_df = build_scrape_versions(
        times_df, Entity(key, updated_at=time_col, prefer=(delivery,))
    )
    latest_df = versions_df.groupBy(key, delivery).agg(
        count("*").alias("brought"),
        max_by("valid_to", time_col).alias("next_scrape"),
        F.max(time_col).alias(time_col),
    )

    # The data is now aggregated to one row per key and delivery.
    key_window = Window.partitionBy(key).orderBy(delivery)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_df = latest_df.withColumn(
        "window_versions", F.sum("brought").over(unbounded_window)
    )
    return (
        drop_late_deliveries(latest_df, entity, delivery)
        .withColumn(
            "is_same", lead(time_col).over(key_window).eqNullSafe(col("next_scrape"))
        )
        .groupBy(key, "window_versions")
        .agg(
            count("*").alias("snapshot_versions"),
            count_if("is_same").alias("same_intervals"),
        )
    )


def _as_dimension(
    versions_df: DataFrame, entity: Entity, version_key: Column, run_time: datetime
) -> DataFrame:
    dimension_df = versions_df.select(
        version_key.alias(entity.surrogate_key),
        *entity.version_columns,
        col("valid_to").isNull().alias("is_current"),
    )
    return with_loaded_at(dimension_df, run_time)
