"""Tests that streaming output matches batch output regardless of batching, restarts and replays."""

import os
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelftrail.model import PRODUCT
from shelftrail.operators.cleaning import stage_deliveries, stage_products
from shelftrail.operators.history import snapshot_init
from shelftrail.operators.profiling import feed_quality_counts
from shelftrail.sources.copies import DatabaseCopyManager
from shelftrail.sources.database import Database
from shelftrail.sources.declared import SCHEMAS
from shelftrail.streaming import jobs
from tests.feeds import write_feed_file, make_raw_row, make_raw_df, make_scrape_record
from tests.support import arrow_table, row_multiset

RUN_TIME = datetime(2024, 2, 1)


class CrashAfterPublish(Database):
    """Fail after publishing a micro-batch but before Spark commits it, forcing a replay."""

    def publish(self, tables, drop_others=False):
        super().publish(tables, drop_others)
        if any(table.folders for table in tables.values()):
            raise InterruptedError


def generate_deliveries():
    rng = random.Random(1)
    return [
        [
            make_raw_row(
                rng.choice([None, 0, 1]),
                date(2024, 1, day),
                sku=rng.choice([None, "hot", "hot", *"abcdefgh"]),
                price=rng.choice([None, "1", "2"]),
                scraped_at=rng.choice(
                    ["junk", *[f"2024-01-0{n}" for n in range(1, day + 2)] * 9]
                ),
            )
            for _ in range(25)
        ]
        for day in (1, 2, 3, 4)
    ]


def run_stream_with_restart(
    spark, database, input_dir, deliveries, job, files_per_batch
):
    """Process the first delivery, crash on the second, then restart with the last two added.

    Return the output table and a batch DataFrame of all input rows.
    """
    input_dir.mkdir()

    def write_and_stream(*indices):
        for index in indices:
            path = input_dir / f"{index}.parquet"
            pq.write_table(
                arrow_table(SCHEMAS["raw_products"], deliveries[index]), path
            )
            os.utime(path, (index + 1, index + 1))
        return jobs.raw_stream(spark, str(input_dir), files_per_batch)

    job(database, "t", write_and_stream(0))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(CrashAfterPublish(spark, database.location), "t", write_and_stream(1))
    job(database, "t", write_and_stream(2, 3))
    return database.read("t"), make_raw_df(
        spark, [row for rows in deliveries for row in rows]
    )


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_streamed_history_matches_backfill(spark, database, tmp_path, files_per_batch):
    deliveries = generate_deliveries()
    streamed_df, raw_df = run_stream_with_restart(
        spark,
        database,
        tmp_path / "in",
        deliveries,
        jobs.snapshot_stream,
        files_per_batch,
    )
    assert row_multiset(streamed_df) == row_multiset(
        snapshot_init(stage_deliveries(raw_df), PRODUCT, "delivered_on")
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_current_products_are_independent_of_arrival_order(
    spark, database, tmp_path, direction
):
    def job(target, table, raw_df):
        jobs.current_products_stream(target, table, raw_df, RUN_TIME)

    deliveries = generate_deliveries()[::direction]
    streamed_df, raw_df = run_stream_with_restart(
        spark, database, tmp_path / "in", deliveries, job, 1
    )

    staged_df = stage_products(raw_df, RUN_TIME)
    state_cols = [PRODUCT.key, *PRODUCT.attributes, "updated_at"]
    assert row_multiset(streamed_df.select(*state_cols)) == row_multiset(
        snapshot_init(staged_df, PRODUCT).select(*state_cols)
    )
    first_seen_df = staged_df.groupBy("product_nk").agg({"updated_at": "min"}).dropna()
    assert row_multiset(
        streamed_df.select("product_nk", "first_seen_at")
    ) == row_multiset(first_seen_df)


def test_quality_counts_include_each_row_exactly_once(spark, database, tmp_path):
    streamed_df, raw_df = run_stream_with_restart(
        spark,
        database,
        tmp_path / "in",
        generate_deliveries(),
        jobs.quality_counts_stream,
        None,
    )
    assert row_multiset(streamed_df) == row_multiset(feed_quality_counts(raw_df))


def test_each_file_is_ingested_exactly_once(spark, database, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    jobs.ingest_new_files(database, "raw", str(input_dir))
    assert database.read("raw").isEmpty()

    write_feed_file(
        input_dir / "2024-01-02" / "feed.csv",
        make_scrape_record("a", ""),
        make_scrape_record("a", ""),
        "1,too,few",
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        jobs.ingest_new_files(
            CrashAfterPublish(spark, database.location), "raw", str(input_dir)
        )

    write_feed_file(input_dir / "2024-01-03" / "feed.csv", make_scrape_record("b", ""))
    late_file = input_dir / "2024-01-01" / "feed.csv.gz"
    write_feed_file(late_file, make_scrape_record("c", ""))
    os.utime(late_file, (1, 1))
    for _ in range(2):
        jobs.ingest_new_files(database, "raw", str(input_dir), files_per_batch=1)
        assert row_multiset(
            database.read("raw").selectExpr("product_id", "day(delivered_on)")
        ) == row_multiset([("a", 2), ("a", 2), ("b", 3), ("c", 1)])


def test_ingestion_resumes_in_restored_and_copied_databases(spark, database, tmp_path):
    copies = DatabaseCopyManager(spark, str(tmp_path / "copies"))
    input_dir = tmp_path / "in"

    def ingest(target):
        jobs.ingest_new_files(target, "raw", str(input_dir))
        return sorted(row.product_id for row in target.read("raw").collect())

    write_feed_file(input_dir / "2024-01-01" / "feed.csv", make_scrape_record("a", ""))
    assert ingest(database) == ["a"]
    copies.backup_tables(database, date(2024, 1, 1), also=["dev"])
    write_feed_file(input_dir / "2024-01-02" / "feed.csv", make_scrape_record("b", ""))
    assert ingest(database) == ["a", "b"]
    copies.restore_tables(date(2024, 1, 1), database)
    assert (
        ingest(Database(spark, database.location))
        == ingest(copies["dev"])
        == ["a", "b"]
    )

    write_feed_file(
        input_dir / "2024-01-02" / "feed.csv", make_scrape_record("corrected", "")
    )
    assert ingest(database) == ["a", "b", "corrected"]


@pytest.mark.parametrize("job", [jobs.snapshot_stream, jobs.quality_counts_stream])
def test_restored_table_catches_up_with_stream(spark, database, tmp_path, job):
    copies = DatabaseCopyManager(spark, str(tmp_path / "copies"))
    deliveries = generate_deliveries()
    for day in (1, 2):
        make_raw_df(spark, deliveries[day]).write.parquet(
            str(tmp_path / "in" / str(day))
        )
        job(database, "t", jobs.raw_stream(spark, str(tmp_path / "in")))
        copies.backup_tables(database, date(2024, 1, day))
    expected = row_multiset(database.read("t"))
    for input_subdir in ("in", "in/2"):
        copies.restore_tables(date(2024, 1, 1), database)
        job(database, "t", jobs.raw_stream(spark, str(tmp_path / input_subdir)))
        assert row_multiset(database.read("t")) == expected
