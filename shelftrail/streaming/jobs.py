"""Update tables from streams with exactly-once semantics across restarts.

Spark replays the last micro-batch after a crash, so every job here publishes each batch atomically
and idempotently. No job sets a watermark, so late rows are never dropped.

After a restore, or in a new copy, a stream reprocesses the files in its source folder. This is also
a replay, so the table catches up without duplicates.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrail.execution import materialize
from shelftrail.model import PRODUCT
from shelftrail.operators.cleaning import stage_deliveries, stage_products
from shelftrail.operators.history import upsert_latest
from shelftrail.operators.profiling import feed_quality_counts
from shelftrail.sources.database import Database
from shelftrail.sources.declared import SCHEMAS
from shelftrail.sources.feed import file_stream_options
from shelftrail.sources.files import literal_path
from shelftrail.sources.loads import RAW_SCHEMA, load_new_files
from shelftrail.sources.snapshots import update_history

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def raw_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw rows from Parquet files arriving in `folder` or its subfolders."""
    reader = spark.readStream.schema(SCHEMAS["raw_products"])
    return reader.options(**file_stream_options(files_per_batch)).parquet(folder)


def ingest_new_files(
    database: Database, table: str, folder: str, files_per_batch: int | None = None
) -> None:
    """Append the valid records from every CSV file in `folder` that has not been loaded yet.

    The stream contains only file paths. Each micro-batch uses the regular batch loader, so large
    files are split across tasks and the table's ledger deduplicates replayed files.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_new_files(database, table, [file.path for file in batch_df.collect()])

    database.create(table, RAW_SCHEMA)
    reader = database.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    file_stream = reader.options(**file_stream_options(files_per_batch)).load(
        literal_path(folder)
    )
    _process_available(file_stream.select("path"), database, table, load_batch)
    # Spark's file source misses hidden files and files modified in place, so load those here.
    load_new_files(database, table, [folder])


def snapshot_stream(
    database: Database, table: str, raw: DataFrame, time_formats: Sequence[str] = ()
) -> None:
    """Merge a stream of complete deliveries, arriving in date order, into the product history.

    Each delivery is treated as a separate run at the following midnight, so the history does not
    depend on how deliveries are batched. Replayed rows count as late and are ignored.
    """

    def merge_batch(scrapes: DataFrame, _: int) -> None:
        update_history(database, table, scrapes, PRODUCT, delivery="delivered_on")

    _process_available(
        stage_deliveries(raw, time_formats), database, table, merge_batch
    )


def current_products_stream(
    database: Database,
    table: str,
    raw: DataFrame,
    run_time: datetime,
    time_formats: Sequence[str] = (),
) -> None:
    """Upsert each product's latest cleaned row and `first_seen_at`. Rows may arrive in any order."""

    def upsert_batch(scrapes: DataFrame, _: int) -> None:
        current = database.read(table) if table in database.tables() else None
        database.replace(table, upsert_latest(current, scrapes, PRODUCT))

    staged = stage_products(raw, run_time, time_formats=time_formats)
    _process_available(staged, database, table, upsert_batch)


def quality_counts_stream(
    database: Database, table: str, raw: DataFrame, time_formats: Sequence[str] = ()
) -> None:
    """Maintain running `feed_quality_counts`, with the totals held in the stream's state store.

    After a reset, the stream recounts the deliveries it finds and preserves the rows for the rest.
    """

    def write_counts(counts: DataFrame, _: int) -> None:
        if table in database.tables():
            counts = materialize(counts)
            counts = counts.union(
                database.read(table).join(counts, "delivered_on", "left_anti")
            )
        database.replace(table, counts)

    counts_stream = feed_quality_counts(raw, time_formats)
    _process_available(counts_stream, database, table, write_counts, mode="complete")


def _process_available(
    stream: DataFrame,
    database: Database,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run `process_batch` on all data that arrived since the table's last stream checkpoint."""
    (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", database.stream_checkpoint(table))
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
