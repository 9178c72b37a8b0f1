"""Build SCD Type 2 history from batches of observations.

A history table has the entity's key and attributes, its update time, `version_updated_at`, the
interval [`valid_from`, `valid_to`) and a version id `scd_id`. A version with a null `valid_to` is
*open*.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lead,
    lit,
    struct,
    when,
)

from shelftrail.functions import surrogate_key, timestamp_text
from shelftrail.functions.calendar import epoch_microseconds
from shelftrail.functions.columns import as_literal, nulls_last_fields, quoted
from shelftrail.model import Entity
from shelftrail.operators.selection import deduplicate, filter_not_null
from shelftrail.operators.sequences import with_neighbors
from shelftrail.operators.skew import lookup_join


def get_latest_rows(
    scrapes: DataFrame, entity: Entity, delivery: str | None = None
) -> DataFrame:
    """Return the latest row per key, or per key and delivery if a `delivery` column is given."""
    return deduplicate(
        scrapes,
        [entity.key, delivery] if delivery else [entity.key],
        [desc_nulls_last(entity.updated_at), *entity.tiebreak],
    )


def drop_late_deliveries(
    latest_df: DataFrame, entity: Entity, delivery: str
) -> DataFrame:
    """Drop late-arriving rows that are no newer than an earlier delivery of the same key.

    Expects one row per key and delivery.
    """
    # Skew is not a concern: even a hot key has at most one row per delivery.
    window = Window.partitionBy(entity.key).orderBy(delivery)
    updated_at = col(entity.updated_at)
    previous_max = F.max(updated_at).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = latest_df.withColumn("_is_late", updated_at <= previous_max)
    return flagged_df.filter("_is_late IS NOT TRUE").drop("_is_late")


def snapshot_init(
    scrapes: DataFrame, entity: Entity, delivery: str | None = None
) -> DataFrame:
    """Initialize a history with one open version per key, taken from the key's latest row.

    Rows with a null key are dropped. If a `delivery` column is given, the result is equivalent to
    running one merge per delivery.
    """
    return _as_versions(
        get_latest_rows(_filter_valid_scrapes(scrapes, entity), entity, delivery),
        entity,
        delivery,
    )


def snapshot_merge(
    history: DataFrame,
    scrapes: DataFrame,
    entity: Entity,
    delivery: str | None = None,
    close_absent_at: datetime | None = None,
) -> DataFrame:
    """Merge a batch of scrapes into the history and return the result. The merge is idempotent.

    A key's latest row is accepted if it is newer than the start of all the key's open versions.
    It then closes them and becomes the open version, whether or not an attribute changed.
    Late-arriving rows are ignored. All existing rows are returned, including invalid ones.
    Attributes added to the entity are null in existing rows, and attributes removed from it are
    null in new versions.

    If a `delivery` column is given, each of its values is treated as a separate batch, applied in
    ascending order within a single pass. With `close_absent_at`, the scrapes are treated as a full
    snapshot, and the open versions of keys missing from it are closed at that time.
    """
    new_versions = get_new_versions(history, scrapes, entity, delivery)
    # Closing versions needs no attributes, so compute the timestamps from a narrower projection.
    version_starts = get_new_versions(
        history, scrapes, replace(entity, attributes=(), prefer=()), delivery
    )
    updated_history = close_versions(
        history, version_starts, scrapes, entity, close_absent_at
    )
    return updated_history.unionByName(new_versions, allowMissingColumns=True)


def get_new_versions(
    history: DataFrame, scrapes: DataFrame, entity: Entity, delivery: str | None = None
) -> DataFrame:
    """Return the versions to insert. This is the first step of `snapshot_merge`."""
    max_valid_from = F.max("valid_from").alias("_open_since")
    open_since_df = (
        history.filter(is_closable(entity)).groupBy(entity.key).agg(max_valid_from)
    )
    latest_df = get_latest_rows(
        _filter_valid_scrapes(scrapes, entity), entity, delivery
    )
    is_newer = coalesce(col(entity.updated_at) > col("_open_since"), lit(True))
    newer_df = latest_df.join(open_since_df, entity.key, "left").filter(is_newer)
    return _as_versions(newer_df, entity, delivery)


def close_versions(
    history: DataFrame,
    new_versions: DataFrame,
    scrapes: DataFrame,
    entity: Entity,
    close_absent_at: datetime | None = None,
) -> DataFrame:
    """Return all history rows, closing open versions at the start of their key's `new_versions`.

    This is the second step of `snapshot_merge`. `scrapes` is used only to find which keys are
    present, and only when `close_absent_at` is set.
    """
    key = entity.key
    starts_df = new_versions.select(key, "valid_from")
    if close_absent_at is not None:
        starts_df = starts_df.unionByName(
            _filter_valid_scrapes(scrapes, entity).select(key), allowMissingColumns=True
        )
    ends_df = starts_df.groupBy(key).agg(
        F.min("valid_from").alias("_end"), lit(True).alias("_seen")
    )
    valid_to = when(col("_seen"), col("_end")).otherwise(as_literal(close_absent_at))
    open_versions = lookup_join(history.filter(is_closable(entity)), ends_df, [key])
    return history.filter(~is_closable(entity)).unionByName(
        open_versions.withColumn("valid_to", valid_to).drop("_end", "_seen")
    )


def merge_outcomes(history: DataFrame, scrapes: DataFrame, entity: Entity) -> DataFrame:
    """Count the `keys` per outcome in a dry run of `snapshot_merge`.

    The `outcome` is 'opened' (no open version yet), 'replaced', 'ignored' (not newer) or 'absent'
    (not scraped), and `open_versions` counts those keys' open versions. Only keys and timestamps
    are read, so this is much cheaper than the merge.
    """
    open_df = history.filter(is_closable(entity)).selectExpr(
        entity.key, "valid_from", "NULL AS seen"
    )
    scraped_df = _filter_valid_scrapes(scrapes, entity).selectExpr(
        entity.key, "NULL", entity.updated_at
    )
    outcome = (
        when(count("seen") == 0, "absent")
        .when(count("valid_from") == 0, "opened")
        .when(F.max("seen") > F.max("valid_from"), "replaced")
        .otherwise("ignored")
    )
    return (
        open_df.union(scraped_df)
        .groupBy(entity.key)
        .agg(outcome.alias("outcome"), count("valid_from").alias("versions"))
        .groupBy("outcome")
        .agg(count("*").alias("keys"), F.sum("versions").alias("open_versions"))
    )


def upsert_latest(
    current_df: DataFrame | None, scrapes: DataFrame, entity: Entity
) -> DataFrame:
    """Upsert scrapes into a table of each key's latest row and earliest time, `first_seen_at`.

    The table retains the tiebreak columns, so the upsert is idempotent and independent of input
    order and batching.
    """
    time_col = entity.updated_at
    state_cols = [*entity.attributes, time_col, *entity.prefer]
    candidates_df = _filter_valid_scrapes(scrapes, entity).select(
        entity.key, *state_cols, col(time_col).alias("first_seen_at")
    )
    if current_df is not None:
        candidates_df = candidates_df.unionByName(current_df)
    latest_first = struct(
        -epoch_microseconds(time_col), *nulls_last_fields(entity.tiebreak), time_col
    )
    return (
        candidates_df.groupBy(entity.key)
        .agg(
            F.min(latest_first).alias("latest"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        .select(
            entity.key,
            *[f"latest.{quoted(name)}" for name in state_cols],
            "first_seen_at",
        )
    )


def repair_history(history: DataFrame, entity: Entity) -> DataFrame:
    """Rebuild a history with unique starts, no gaps or overlaps, and one open version per key.

    Rows with a null key are dropped. Versions with the same start are deduplicated, keeping the
    lowest attribute values. Every `valid_to` is overwritten with the next version's `valid_from`.
    """
    starts_df = filter_not_null(history, entity.key).select(
        entity.key, *entity.attributes, "valid_from"
    )
    return with_neighbors(
        starts_df,
        [entity.key],
        ["valid_from"],
        following={"valid_to": "valid_from"},
        tiebreak=entity.attributes,
    )


def is_closable(entity: Entity) -> Column:
    """Return a predicate for open versions with a non-null key, the only ones a merge can change."""
    return expr(f"valid_to IS NULL AND {quoted(entity.key)} IS NOT NULL")


def valid_at(as_of: datetime) -> Column:
    """Return a predicate for versions whose validity interval contains `as_of`."""
    timestamp = as_literal(as_of)
    valid_to = col("valid_to")
    return (col("valid_from") <= timestamp) & (
        valid_to.isNull() | (valid_to > timestamp)
    )


def state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at `as_of`. The predicate is pushed down to the Parquet scan."""
    return history.filter(valid_at(as_of))


def _filter_valid_scrapes(scrapes: DataFrame, entity: Entity) -> DataFrame:
    return filter_not_null(scrapes, entity.key, entity.updated_at)


def _as_versions(
    latest_df: DataFrame, entity: Entity, delivery: str | None
) -> DataFrame:
    """Convert each key's latest rows to versions, dropping late-arriving rows."""
    valid_from = col(entity.updated_at)
    valid_to = lit(None).cast(latest_df.schema[entity.updated_at].dataType)
    if delivery:
        latest_df = drop_late_deliveries(latest_df, entity, delivery)
        valid_to = lead(valid_from).over(
            Window.partitionBy(entity.key).orderBy(delivery)
        )
    return latest_df.select(
        entity.key,
        *entity.attributes,
        valid_from,
        valid_from.alias("version_updated_at"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        surrogate_key([entity.key, timestamp_text(valid_from)]).alias("scd_id"),
    )
