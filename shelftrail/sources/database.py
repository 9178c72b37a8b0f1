"""Parquet tables stored under one location, with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and the job cannot read
the data it replaces. Each write therefore goes to a new folder and becomes visible when a small,
versioned JSON manifest listing each table's folders is published. A failed job leaves the last
published snapshot intact, and readers stay on the snapshot they started with.

Files are never modified or deleted; `unused_folders` lists what can be removed. Assumes one writer.
"""

import json
import logging
import re
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelftrail.functions.columns import create_literal_df
from shelftrail.sources.files import Folder, literal_path

log = logging.getLogger(__name__)

# Manifest key for the version of the last snapshot that replaced the whole database.
GENERATION_COLUMN = "_generation"


@dataclass(frozen=True)
class Table:
    """Table metadata: the DDL schema, data folders and last appended batch ID for each stream."""

    schema: str
    folders: Sequence[str] = ()
    batches: Mapping[str, int] = field(default_factory=dict)

    def plus(self, other: "Table") -> "Table":
        """Return a copy of this table that includes the folders and batch IDs of `other`."""
        folders = [*self.folders, *other.folders]
        return Table(self.schema, folders, {**self.batches, **other.batches})

    def only(self, partition: str) -> "Table":
        """Return a table restricted to the folders of one partition, such as 'good=true'."""
        return Table(
            self.schema, [f for f in self.folders if f.endswith(f"/{partition}")]
        )


@dataclass(frozen=True)
class _State:
    number: int
    generation: int
    tables: Mapping[str, Table]


class Database:
    """The tables stored at `location`. Names may have a layer prefix, as in 'core.products'."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.uri
        self._published = Folder(spark, f"{self.location}/_published")
        self._publishing = threading.Lock()
        self._known: _State | None = None

    def tables(self) -> dict[str, Table]:
        """Return the latest published metadata for all tables."""
        return dict(self._latest().tables)

    def table(self, name: str) -> Table:
        """Return the latest published metadata for one table."""
        tables = self.tables()
        if name not in tables:
            raise LookupError(f"no table {name} in {self.location}")
        return tables[name]

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later changes do not affect the result."""
        return self.scan(self.table(name))

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if name not in self.tables():
            self.publish({name: Table(schema)})

    def attach(self, name: str, schema: str, path: str) -> None:
        """Register external Parquet data as a table without copying or modifying it."""
        self.publish({name: Table(schema, [Folder(self.spark, path).uri])})

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return the stored rows. `df` may read from the same table."""
        table = self.write(name, df)
        self.publish({name: table})
        return self.scan(table)

    def append(
        self, name: str, df: DataFrame, batch: tuple[str, int] | None = None
    ) -> None:
        """Append rows to a table, creating it if it does not exist.

        `batch` is a (stream ID, batch ID) pair for idempotency: already appended batches are skipped.
        """
        current_table = self.tables().get(name) or Table(_ddl(df))
        if batch and current_table.batches.get(batch[0], -1) >= batch[1]:
            return
        schema = StructType.fromDDL(current_table.schema)
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(f"{name} has the columns {schema.names}, not {df.columns}")
        staged_table = replace(
            self.write(name, df.to(schema)), batches=dict([batch] if batch else [])
        )
        self.publish({name: current_table.plus(staged_table)})

    def scan(self, table: Table) -> DataFrame:
        """Read a table's folders, whether or not they have been published."""
        paths = [literal_path(self.path(folder)) for folder in table.folders]
        if not paths:
            return create_literal_df(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def write(self, name: str, df: DataFrame, split_by: str | None = None) -> Table:
        """Write rows to a new folder without publishing them.

        If `split_by` is set, partition by that column and omit it from the stored schema.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(self.path(folder), partitionBy=split_by)
        if split_by is None:
            return Table(_ddl(df), [folder])
        partitions = [
            n
            for n in Folder(self.spark, self.path(folder)).names()
            if n.startswith(split_by)
        ]
        return Table(
            _ddl(df.drop(split_by)),
            [f"{folder}/{partition}" for partition in partitions],
        )

    def publish(self, tables: Mapping[str, Table], drop_others: bool = False) -> None:
        """Atomically commit the given tables in a new snapshot."""
        with self._publishing:
            previous = self._latest()
            state = _State(
                previous.number + 1, previous.generation, {**previous.tables, **tables}
            )
            if drop_others:
                state = replace(state, generation=state.number, tables=dict(tables))
            table_metadata = {
                name: asdict(table) for name, table in state.tables.items()
            }
            manifest_json = json.dumps(
                {GENERATION_COLUMN: state.generation, **table_metadata}, indent=1
            )
            self._published.create_text(_state_file(state.number), manifest_json)
            self._known = state
        log.info(
            "published %s in %s", sorted(tables) or "an empty state", self.location
        )

    def path(self, folder: str) -> str:
        """Resolve a table folder to its full path."""
        return self._root.resolve(folder)

    def stream_checkpoint(self, table: str) -> str:
        """Return the checkpoint location for the stream that writes to `table`.

        A restore or copy invalidates existing checkpoints, so each generation uses a new location.
        """
        return f"{self.location}/_streams/{self._latest().generation}/{table}"

    def _latest(self) -> _State:
        """Return the latest snapshot, refreshing the cache only if a newer manifest exists."""
        state = self._known
        if state is None or self._published.exists(_state_file(state.number + 1)):
            manifest_file = self._published.last_name("*.json")
            manifest = (
                json.loads(self._published.read_text(manifest_file))
                if manifest_file
                else {}
            )
            version = int(manifest_file.removesuffix(".json")) if manifest_file else 0
            generation = manifest.pop(GENERATION_COLUMN, 0)
            tables = {name: Table(**metadata) for name, metadata in manifest.items()}
            state = self._known = _State(version, generation, tables)
        return state


def unused_folders(databases: Sequence[Database]) -> list[str]:
    """Return folders of replaced, dropped or uncommitted tables. Delete only while no job is running.

    Partitioned writes are listed by partition while any partition is referenced: a history table
    needs each merge's closed versions permanently, but its open ones only until the next merge.
    """
    referenced_paths = {
        db.path(f)
        for db in databases
        for table in db.tables().values()
        for f in table.folders
    }
    ancestor_paths = {
        path[: slash.start()]
        for path in referenced_paths
        for slash in re.finditer("/", path)
    }
    data_folders = [
        Folder(db.spark, db.path(f"{table}/{write_id}"))
        for db in databases
        for table in Folder(db.spark, db.location).names()
        if not table.startswith("_")
        for write_id in Folder(db.spark, db.path(table)).names()
        if re.fullmatch("[0-9a-f]{32}", write_id)
    ]

    def list_cleanup_candidates(folder: Folder) -> list[str]:
        if folder.uri in referenced_paths or folder.uri not in ancestor_paths:
            return [folder.uri]
        return [folder.resolve(name) for name in folder.names() if "=" in name]

    retained_paths = referenced_paths | ancestor_paths
    return [
        path
        for folder in data_folders
        for path in list_cleanup_candidates(folder)
        if path not in retained_paths
    ]


def _state_file(version: int) -> str:
    return f"{version:010d}.json"


def _ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
