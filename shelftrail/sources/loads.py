"""Load delivered CSV files into a raw table, as a lenient overwrite or a strict or lenient append."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, expr, isnull

from shelftrail.sources import feed, ledger
from shelftrail.sources.database import Database, Table
from shelftrail.sources.declared import FEED_SCHEMA
from shelftrail.sources.feed import FILE_ID_COLUMNS

log = logging.getLogger(__name__)

RAW_SCHEMA = f"{FEED_SCHEMA}, delivered_on DATE, file_name STRING"
REJECTED_SCHEMA = "delivered_on DATE, file_name STRING, error STRING, record STRING"

# Matches the names of the product files delivered by the scraper.
PRODUCT_FILE_PATTERN = ".*scrape_products.*"


class LoadAborted(Exception):
    """Raised when a strict load finds malformed records. No rows are appended."""

    def __init__(self, malformed: int, example: str):
        super().__init__(f"{malformed} malformed records, such as {example}")
        self.malformed = malformed


def rejected_table_name(table: str) -> str:
    """Return the name of the table of records rejected since `table` was last overwritten."""
    return f"{table}_rejected"


def load_skip_errors(
    database: Database, table: str, folder: str, pattern: str = PRODUCT_FILE_PATTERN
) -> int:
    """Overwrite the table with valid records from files matching `pattern`; return the row count.

    Malformed records go to `rejected_table_name(table)`. Both tables are written in a single pass.
    """
    files = feed.list_files(database.spark, [folder]).filter(feed.name_matches(pattern))
    written, metrics = _write_records(database, table, files)
    entries = ledger.build_entries_from_write(database, files, written)
    return _publish(
        database, table, _split_valid_and_rejected(table, written), entries, metrics
    )


def load_report(
    database: Database, table: str, folder: str, pattern: str = PRODUCT_FILE_PATTERN
) -> DataFrame:
    """Summarize the stored results of `load_skip_errors` for every file in `folder`.

    Reports `matched`, `rows_loaded`, `wrong_field_count` and `bad_index` for each file.
    Records that cannot be split into fields count toward `wrong_field_count`.
    """
    files = feed.list_files(database.spark, [folder]).selectExpr(
        *FILE_ID_COLUMNS, "'listed' AS outcome"
    )
    loaded = database.read(table).selectExpr(*FILE_ID_COLUMNS, "'loaded'")
    rejected = database.read(rejected_table_name(table)).select(
        *FILE_ID_COLUMNS, "error"
    )
    outcome = col("outcome")
    return (
        files.union(loaded)
        .union(rejected)
        .groupBy(*FILE_ID_COLUMNS)
        .agg(
            feed.name_matches(pattern).alias("matched"),
            count_if(outcome == "loaded").alias("rows_loaded"),
            count_if(outcome.isin(*feed.STRUCTURAL_ERRORS)).alias("wrong_field_count"),
            count_if(outcome == "bad_row_index").alias("bad_index"),
        )
    )


def load_abort_on_error(database: Database, table: str, paths: Sequence[str]) -> int:
    """Atomically append the given files and folders and return the number of rows added.

    Already loaded files are skipped, so retries are idempotent; a file whose records have changed
    is treated as new. Any malformed record raises `LoadAborted`: records are validated during the
    write, and the output is never published if validation fails.
    """
    return _append_new_files(database, table, paths, abort_on_error=True)


def load_new_files(database: Database, table: str, paths: Sequence[str]) -> int:
    """Like `load_abort_on_error`, but append malformed records to `rejected_table_name(table)`."""
    return _append_new_files(database, table, paths, abort_on_error=False)


def load_keys(database: Database, table: str, base: str, keys: Sequence[str]) -> int:
    """Run `load_abort_on_error` on a list of object keys under a base location."""
    return load_abort_on_error(
        database, table, [f"{base}/{key}" for key in dict.fromkeys(keys)]
    )


def _append_new_files(
    database: Database, table: str, paths: Sequence[str], abort_on_error: bool
) -> int:
    ledger_df = ledger.read_ledger(database, table)
    changed_files = ledger.find_changed_files(
        feed.list_files(database.spark, paths), ledger_df
    )
    if changed_files.isEmpty():
        return 0
    files, ledger_df = ledger.skip_unchanged_content(changed_files, ledger_df)
    written, metrics = _write_records(database, table, files)
    if abort_on_error and metrics["malformed"]:
        raise LoadAborted(metrics["malformed"], metrics["example"])
    existing = database.tables()
    tables = {
        name: replace(
            existing.get(name, Table(added.schema)), schema=added.schema
        ).plus(added)
        for name, added in _split_valid_and_rejected(table, written).items()
        if name == table or added.folders
    }
    entries = ledger_df.unionByName(
        ledger.build_entries_from_write(database, files, written)
    )
    return _publish(database, table, tables, entries, metrics)


def _write_records(
    database: Database, table: str, files: DataFrame
) -> tuple[Table, dict]:
    """Write valid and malformed records to separate partitions, counting them in the same pass."""
    observation = Observation()
    is_valid = isnull("error")
    example = expr(
        "min(concat(error, ' in ', delivered_on, '/', file_name)) AS example"
    )
    metrics = (
        count_if(is_valid).alias("good"),
        count("error").alias("malformed"),
        example,
    )
    records = (
        feed.scan_files(files)
        .observe(observation, *metrics)
        .withColumn("good", is_valid)
    )
    if not records.inputFiles():
        return Table(RAW_SCHEMA), {"good": 0, "malformed": 0}
    return database.write(table, records, split_by="good"), observation.get


def _split_valid_and_rejected(table: str, written: Table) -> dict[str, Table]:
    return {
        table: replace(written.only("good=true"), schema=RAW_SCHEMA),
        rejected_table_name(table): replace(
            written.only("good=false"), schema=REJECTED_SCHEMA
        ),
    }


def _publish(
    database: Database,
    table: str,
    tables: dict[str, Table],
    entries: DataFrame,
    metrics: dict,
) -> int:
    ledger_name = ledger.ledger_table_name(table)
    database.publish(tables | {ledger_name: database.write(ledger_name, entries)})
    log.info("loaded %d records into %s", metrics["good"], table)
    if metrics["malformed"]:
        log.warning(
            "skipped %(malformed)d malformed records, such as %(example)s", metrics
        )
    return metrics["good"]
