"""The product warehouse: its tables and the pipeline steps that make up the jobs.

Every step depends only on persisted state, publishes atomically and is idempotent, so a job that
fails at any point can be recovered by rerunning it.
"""

from collections.abc import Sequence
from datetime import date, datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from shelftrail.execution import run_in_parallel
from shelftrail.model import PRODUCT
from shelftrail.operators.cleaning import stage_deliveries, stage_products
from shelftrail.operators.dimensions import scd2_from_snapshot, scd2_window
from shelftrail.operators.history import repair_history, snapshot_init, state_as_of
from shelftrail.quality.suite import Check, load_checks, run_checks, get_required_tables
from shelftrail.sources.catalog import (
    register_database,
    save_staging_view,
    unregister_tables,
)
from shelftrail.sources.copies import DatabaseCopyManager
from shelftrail.sources.database import Database, Table
from shelftrail.sources.loads import RAW_SCHEMA
from shelftrail.sources.snapshots import update_history

LAYERS = ("staging", "snapshots", "core", "reports", "violations")

RAW = "staging.raw_products"
STAGED = "staging.stg_products"
HISTORY = "snapshots.product_snapshot"
WINDOW_DIMENSION = "core.dim_product_scd2_window"
SNAPSHOT_DIMENSION = "core.dim_product_scd2_from_snapshot"
QUALITY_REPORT = "core.quality_report"
BUILD_STEPS = "core.build_steps"
CURRENT_PRODUCTS = "core.current_products"
FEED_QUALITY = "core.feed_quality"

DIMENSIONS = (WINDOW_DIMENSION, SNAPSHOT_DIMENSION)

PRODUCT_CHECKS = load_checks(
    files(__package__).joinpath("product_checks.toml").read_text()
)
STAGING_CHECKS = [check for check in PRODUCT_CHECKS if check.table == STAGED]
DIMENSION_CHECKS = [check for check in PRODUCT_CHECKS if check.table in DIMENSIONS]


class Warehouse:
    """The live database and its copies under `location`.

    The table 'layer.table' is registered in the catalog as `<name>_layer.table`. With `copy`, that
    copy is used instead of the live database, under the name `<copy>_<name>`; run the jobs on 'dev'
    to test a change safely. `time_formats` lists the accepted non-ISO scrape timestamp formats.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str = "products",
        copy: str | None = None,
        time_formats: Sequence[str] = (),
    ):
        self.spark = spark
        self.time_formats = time_formats
        self.is_live = copy is None
        self.name = name if self.is_live else f"{copy}_{name}"
        self.copies = DatabaseCopyManager(spark, f"{location}/copies")
        if not self.is_live and copy not in self.copies.names():
            raise LookupError(f"no copy {copy}; there are {self.copies.names()}")
        self.database = (
            Database(spark, f"{location}/live") if self.is_live else self.copies[copy]
        )

    def create(self) -> None:
        """Create the raw table if it does not exist."""
        self.database.create(RAW, RAW_SCHEMA)

    def read(self, table: str, run_time: datetime) -> DataFrame:
        """Read a table. For `STAGED`, clean the raw rows at `run_time`, keeping `delivered_on`."""
        if table == STAGED:
            raw_df = self.database.read(RAW)
            return stage_products(raw_df, run_time, ["delivered_on"], self.time_formats)
        return self.database.read(table)

    def update_history(self, run_time: datetime, close_absent: bool = False) -> None:
        """Merge each product's latest staged row into the history, initializing it if needed.

        With `close_absent`, products missing from the raw table are closed at `run_time`.
        """
        staged_df = self.read(STAGED, run_time)
        closing_time = run_time if close_absent else None
        update_history(
            self.database, HISTORY, staged_df, PRODUCT, close_absent_at=closing_time
        )

    def rebuild_dimensions(self, run_time: datetime) -> None:
        """Write both dimensions in parallel and publish them atomically."""
        staged_df = self.read(STAGED, run_time)
        history_df = self.database.read(HISTORY)

        def write_window_dimension() -> Table:
            return self.database.write(
                WINDOW_DIMENSION, scd2_window(staged_df, PRODUCT, run_time)
            )

        def write_snapshot_dimension() -> Table:
            dimension_df = scd2_from_snapshot(
                history_df, PRODUCT, run_time, is_stored=True
            )
            return self.database.write(SNAPSHOT_DIMENSION, dimension_df)

        tables = run_in_parallel(
            self.spark, [write_window_dimension, write_snapshot_dimension]
        )
        self.database.publish(dict(zip(DIMENSIONS, tables)))

    def backfill_history(self) -> None:
        """Write a separate history table, equivalent to merging each raw delivery in turn."""
        scrapes_df = stage_deliveries(self.database.read(RAW), self.time_formats)
        backfilled_df = snapshot_init(scrapes_df, PRODUCT, delivery="delivered_on")
        self.database.replace(f"{HISTORY}_backfilled", backfilled_df)

    def repair_history(self) -> None:
        """Write a separate history table without duplicate start times, gaps or overlaps."""
        repaired_df = repair_history(self.database.read(HISTORY), PRODUCT)
        self.database.replace(f"{HISTORY}_repaired", repaired_df)

    def freeze_year(self, year: int) -> None:
        """Write a year-end snapshot of the versions valid in the last second of `year`."""
        versions_df = state_as_of(
            self.database.read(HISTORY), datetime(year, 12, 31, 23, 59, 59)
        )
        self.database.replace(f"core.products_eoy_{year}", versions_df)

    def restore(self, backup_date: date, run_time: datetime) -> None:
        """Restore the backup from `backup_date` and unregister any tables created since."""
        previous_tables = self.database.tables()
        self.copies.restore_tables(backup_date, self.database)
        self.register(run_time)
        unregister_tables(
            self.spark,
            previous_tables.keys() - self.database.tables(),
            self.name,
            LAYERS,
        )

    def check(
        self,
        run_time: datetime,
        checks: Sequence[Check] = PRODUCT_CHECKS,
        store_violations: bool = False,
    ) -> DataFrame:
        """Run checks on the warehouse's tables and return their report."""
        models = {
            table: self.read(table, run_time) for table in get_required_tables(checks)
        }
        violations_db = self.database if store_violations else None
        return run_checks(self.spark, models, checks, run_time, violations_db)

    def register(self, run_time: datetime) -> None:
        """Create any missing catalog layers and point their views at the published tables."""
        register_database(self.database, self.name, LAYERS)
        if RAW in self.database.tables():
            staging_view = f"{self.name}_{STAGED}"
            raw_table = f"{self.name}_{RAW}"
            save_staging_view(
                self.spark, staging_view, raw_table, run_time, self.time_formats
            )
