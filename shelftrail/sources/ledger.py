"""Track which files have been loaded into a table, by full path and content checksum.

The ledger is a separate table published atomically with the data, so the two stay consistent after
a crash, copy or restore. A file is reread only if its size or modification time has changed, and
reloaded only if its records have changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from shelftrail.execution import materialize
from shelftrail.sources import feed
from shelftrail.sources.database import Database, Table

LEDGER_SCHEMA = f"{feed.LISTING_SCHEMA}, checksum DECIMAL(38,0)"
_LISTING_COLUMNS = ["path", "length", "modified_ms"]


def ledger_table_name(table: str) -> str:
    """Return the name of the ledger table that tracks the files loaded into `table`."""
    return f"{table}_files"


def read_ledger(database: Database, table: str) -> DataFrame:
    """Read the ledger for `table`, with one row per observed version of each file."""
    return database.scan(
        database.tables().get(ledger_table_name(table), Table(LEDGER_SCHEMA))
    )


def find_changed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files with no ledger entry matching their path, size and modification time."""
    return materialize(
        files.select(*_LISTING_COLUMNS).join(ledger, _LISTING_COLUMNS, "left_anti")
    )


def skip_unchanged_content(
    changed: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the files with new content, and the ledger with updated metadata for the rest."""
    tracked_files = changed.join(ledger, "path", "left_semi")
    if tracked_files.isEmpty():
        return changed, ledger
    current_entries = build_entries(tracked_files, feed.scan_files(tracked_files))
    same_content = materialize(
        current_entries.join(ledger, ["path", "checksum"], "left_semi")
    )
    return changed.join(same_content, "path", "left_anti"), ledger.unionByName(
        same_content
    )


def build_entries(files: DataFrame, records: DataFrame) -> DataFrame:
    """Build ledger entries for `files` from the `_path` and `_hash` of their scanned records."""
    hashes = records.selectExpr(
        "_path AS path", "CAST(_hash AS DECIMAL(38,0)) AS checksum"
    )
    return (
        files.select(*_LISTING_COLUMNS)
        .unionByName(hashes, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.max("length").alias("length"),
            F.max("modified_ms").alias("modified_ms"),
            zeroifnull(F.sum("checksum")).alias("checksum"),
        )
    )


def build_entries_from_write(
    database: Database, files: DataFrame, written: Table
) -> DataFrame:
    """Run `build_entries` on already written records to avoid rereading the source files."""
    return build_entries(
        files, database.scan(Table("_path STRING, _hash BIGINT", written.folders))
    )
