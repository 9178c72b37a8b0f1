"""Maintain an SCD Type 2 history table, rewriting only the versions that can still change."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from shelftrail.model import Entity
from shelftrail.operators.history import (
    get_new_versions,
    is_closable,
    close_versions,
    snapshot_init,
)
from shelftrail.sources.database import Database, Table


def update_history(
    database: Database,
    table: str,
    scrapes: DataFrame,
    entity: Entity,
    delivery: str | None = None,
    close_absent_at: datetime | None = None,
) -> None:
    """Atomically create a history table, or merge scrapes into it as `snapshot_merge` does.

    Versions that can no longer change go to separate partitions, which later merges neither read
    nor rewrite. The cost of a run therefore scales with the number of keys, not the history length.
    New versions are written first and then used to close the old ones, which avoids reading and
    shuffling the scrapes a second time.
    """
    existing = database.tables().get(table)
    if existing is None:
        database.replace(table, snapshot_init(scrapes, entity, delivery))
        return

    def write_versions(versions: DataFrame) -> Table:
        return database.write(
            table, versions.withColumn("settled", ~is_closable(entity)), "settled"
        )

    immutable = existing.only("settled=true")
    mutable = replace(
        existing, folders=[f for f in existing.folders if f not in immutable.folders]
    )
    history = database.scan(mutable)
    new_versions = get_new_versions(history, scrapes, entity, delivery)
    # This write determines the table's schema, so it must include the existing columns too.
    inserted = write_versions(
        history.limit(0).unionByName(new_versions, allowMissingColumns=True)
    )
    updated = write_versions(
        close_versions(
            history, database.scan(inserted), scrapes, entity, close_absent_at
        )
    )
    database.publish({table: inserted.plus(updated).plus(immutable)})
