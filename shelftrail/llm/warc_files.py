"""Read and write WARC files for use with other tools, uncompressed or gzipped per record."""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelftrail.execution import materialize
from shelftrail.llm.warc import RECORD_END
from shelftrail.llm.workers import (
    create_file,
    require_empty_folder,
    open_file,
    ship_package,
)
from shelftrail.sources.files import literal_path

# File rollover size recommended by the WARC standard.
FILE_BYTES = 10**9

BATCH_BYTES = 8 * 2**20

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)


def write_warc_files(
    df: DataFrame, location: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write each non-null `record` to `.warc.gz` files. `location` must be empty.

    Returns one row per `file` with its record count in `n_records`.
    """
    ship_package(df.sparkSession)
    uri = require_empty_folder(df.sparkSession, location).uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        for file_index, first_record in enumerate(records):
            name = f"part-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
            count = 0
            with create_file(f"{uri}/{name}") as file:
                for record in chain([first_record], records):
                    file.write(gzip.compress(record, compresslevel=6, mtime=0))
                    count += 1
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [name], "n_records": [count]})

    non_null_df = df.select("record").filter("record IS NOT NULL")
    return materialize(
        non_null_df.mapInArrow(write_partition, "file STRING, n_records LONG")
    )


def read_warc_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each `record` byte for byte from the `.warc` and `.warc.gz` files under `location`.

    Tasks stream their files, so file size is not limited. A malformed or truncated file raises an
    error.
    """
    ship_package(spark)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path.as_py() for batch in batches for path in batch["path"]):
            for record in _iter_file_records(path):
                buffer.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    files_df = spark.read.load(
        literal_path(location),
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    return files_df.select(col("path")).mapInArrow(read_partition, "record BINARY")


def _iter_file_records(path: str) -> Iterator[bytes]:
    with io.BufferedReader(open_file(path)) as file:
        stream = gzip.open(file) if file.peek(2).startswith(_GZIP_MAGIC) else file
        while version_line := stream.readline():
            yield _read_record(stream, version_line, path)


def _read_record(stream: BinaryIO, version_line: bytes, path: str) -> bytes:
    if not version_line.startswith(b"WARC/"):
        raise ValueError(f"{path} has something else where a WARC record should begin")
    lines = [version_line]
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    warc_header = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH.search(warc_header)):
        raise ValueError(f"{path} has a record without a Content-Length")
    content_block = stream.read(int(length_match[1]))
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError(
            f"{path} has a record that does not end where its Content-Length says"
        )
    return warc_header + content_block + RECORD_END
