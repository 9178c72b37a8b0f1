"""Independent database copies for development, year-end snapshots, backups and prototyping."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession

from shelftrail.execution import run_in_parallel, new_temp_path
from shelftrail.functions.columns import quoted
from shelftrail.sources.catalog import create_database, save_view, stored_table_sql
from shelftrail.sources.database import Database, Table, unused_folders
from shelftrail.sources.files import Folder

BACKUP_NAME_PATTERN = re.compile(r"backup_(\d{8})")
BACKUP_RETENTION_DAYS = 7


def copy_tables(source: Database, *targets: Database) -> None:
    """Overwrite each target with a deep copy of the same consistent snapshot of `source`.

    Spark rewrites every table for every target, so no files are shared. Each target is published
    atomically once all its tables are written, which also drops tables missing from the source.
    """
    tables = _tables_to_copy(source)

    def copy_table(target: Database, name: str) -> Table:
        table = tables[name]
        folders = (
            target.write(name, source.scan(table)).folders if table.folders else []
        )
        return replace(table, folders=folders)

    def copy_to_target(target: Database) -> None:
        staged_tables = run_in_parallel(
            source.spark, [partial(copy_table, target, name) for name in tables]
        )
        target.publish(dict(zip(tables, staged_tables)), drop_others=True)

    run_in_parallel(
        source.spark, [partial(copy_to_target, target) for target in targets]
    )


class DatabaseCopyManager:
    """Manage named database copies under one location. Backups are named 'backup_yyyyMMdd'.

    Each copy is self-contained in its own folder, so corruption in one does not affect the others.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._opened: dict[str, Database] = {}

    def __getitem__(self, name: str) -> Database:
        if name not in self._opened:
            self._opened[name] = Database(self.spark, f"{self.location}/{name}")
        return self._opened[name]

    def names(self) -> list[str]:
        """Return the names of all complete, unexpired copies."""
        return [
            name
            for name in Folder(self.spark, self.location).names()
            if self[name].tables()
        ]

    def backups(self) -> dict[date, Database]:
        """Return the restorable backups keyed by date, oldest first."""
        matches = filter(None, map(BACKUP_NAME_PATTERN.fullmatch, self.names()))
        return {date.fromisoformat(match[1]): self[match[0]] for match in matches}

    def take(self, source: Database, names: Sequence[str]) -> None:
        """Create or replace each named copy from the same snapshot of `source`."""
        copy_tables(source, *[self[name] for name in names])

    def backup_tables(
        self,
        source: Database,
        run_date: date,
        keep_days: int = BACKUP_RETENTION_DAYS,
        also: Sequence[str] = (),
    ) -> None:
        """Create or replace the backup for `run_date`, then expire those at least `keep_days` older.

        Retention by age rather than by count also expires backups left over after missed runs.
        The copies named in `also` are created from the same snapshot.
        """
        if keep_days < 1:
            raise ValueError(
                "keep_days must be at least 1, or the new backup would expire"
            )
        self.take(source, [f"backup_{run_date:%Y%m%d}", *also])
        for backup_date, backup in self.backups().items():
            if backup_date <= run_date - timedelta(days=keep_days):
                backup.publish({}, drop_others=True)

    def restore_tables(self, backup_date: date, target: Database) -> None:
        """Overwrite `target` with the backup for `backup_date`; fail without changes if it is missing."""
        backups = self.backups()
        if backup_date not in backups:
            raise LookupError(
                f"no backup of {backup_date}; there are {[str(d) for d in backups]}"
            )
        copy_tables(backups[backup_date], target)

    def unused_folders(self) -> list[str]:
        """Return folders that no copy references. Delete them only while no job is running."""
        copies = {
            name: self[name] for name in Folder(self.spark, self.location).names()
        }
        expired = [
            name
            for name in filter(BACKUP_NAME_PATTERN.fullmatch, copies)
            if not copies[name].tables()
        ]
        return [copies.pop(name).location for name in expired] + unused_folders(
            [*copies.values()]
        )


@contextmanager
def prototype(
    database: Database, new_columns: Mapping[str, Mapping[str, str]]
) -> Iterator[dict[str, str]]:
    """Preview schema changes in a scratch catalog database that is dropped on exit.

    `new_columns` maps each table to {column: SQL type}. Yields {table: view name}; each view has all
    the table's rows with the new columns set to null. No data is written and no table is modified.
    """
    spark = database.spark
    scratch_database = f"prototype_{uuid.uuid4().hex}"
    create_database(spark, scratch_database, new_temp_path(spark, "prototype"))
    try:
        views = {
            name: f"{scratch_database}.{name.replace('.', '_')}" for name in new_columns
        }
        for name, columns in new_columns.items():
            null_exprs = [
                f"CAST(NULL AS {sql_type}) AS {quoted(column)}"
                for column, sql_type in columns.items()
            ]
            table_sql = stored_table_sql(database, name, holder=scratch_database)
            save_view(
                spark,
                views[name],
                f"SELECT {', '.join(['*', *null_exprs])} FROM ({table_sql})",
            )
        yield views
    finally:
        spark.sql(f"DROP DATABASE {scratch_database} CASCADE")


def _tables_to_copy(source: Database) -> dict[str, Table]:
    tables = source.tables()
    if not tables:
        raise LookupError(f"there is nothing to copy in {source.location}")
    return tables
