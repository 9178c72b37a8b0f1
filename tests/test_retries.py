"""Tests that results are unchanged when tasks fail midway and retry, e.g. after executor loss."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from datetime import datetime

from pyspark import TaskContext
from pyspark.sql import SparkSession

from shelftrail.model import Entity
from shelftrail.operators.dimensions import collapse_unchanged_versions, scd2_contiguous
from shelftrail.operators.skew import SMALL_TABLE_SETTING
from shelftrail.sources.database import Database
from shelftrail.sources.snapshots import update_history
from tests.support import row_multiset

ITEM = Entity("k", ("price",), prefer=("n",))


def build_and_collect_tables(scrapes, location):
    database = Database(scrapes.sparkSession, str(location))
    database.append("scrapes", scrapes)
    for batch_filter in ("n < 3000", "n >= 3000"):
        update_history(database, "history", scrapes.filter(batch_filter), ITEM)
    database.replace("dimension", scd2_contiguous(scrapes, ITEM, datetime(2024, 2, 1)))
    database.replace("collapsed", collapse_unchanged_versions(scrapes, ITEM))
    return {name: row_multiset(database.read(name)) for name in database.tables()}


def with_and_without_failures(folder):
    """Build and return the tables with and without injected task failures.

    Must run in a separate process because a local session's task retries are set at startup.
    """

    def fail_on_first_attempt(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if batch_index == 5 and task_context.attemptNumber() == 0:
                (folder / f"failed-{task_context.taskAttemptId()}").touch()
                raise RuntimeError("a failure made up for the test")
            yield batch

    settings = {
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
        SMALL_TABLE_SETTING: "1",
    }
    with SparkSession.builder.master("local[4,2]").config(
        map=settings
    ).getOrCreate() as spark:
        spark.sparkContext.setLogLevel("OFF")
        scrapes = spark.range(6000, numPartitions=3).selectExpr(
            "id AS n",
            "if(id % 3 = 0, 'hot', string(id % 100)) AS k",
            "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id / 4)) AS updated_at",
            "id DIV 500 AS price",
        )
        failing_df = scrapes.mapInArrow(fail_on_first_attempt, scrapes.schema)
        return build_and_collect_tables(
            failing_df, folder / "retried"
        ), build_and_collect_tables(scrapes, folder / "smooth")


def test_task_retries_do_not_drop_or_duplicate_rows(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retried, baseline = pool.submit(with_and_without_failures, tmp_path).result()
    assert list(tmp_path.glob("failed-*"))
    assert retried == baseline and all(baseline.values())
