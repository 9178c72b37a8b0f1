"""Utilities for Python workers: package distribution, Arrow buffers and shared storage I/O."""

import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelftrail.execution import new_temp_path
from shelftrail.functions.columns import as_column
from shelftrail.operators.selection import columns_except
from shelftrail.sources.files import Folder

SOURCES_ARCHIVE = "shelftrail-sources.zip"
SLICE_BYTES = 2 * 2**20


def ship_package(spark: SparkSession) -> None:
    """Make Shelftrail importable on executors, even if it is only installed on the driver."""
    if any(path.endswith(SOURCES_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files("shelftrail"), "shelftrail"):
            archive.writestr(name, source)
    folder = Folder(spark, new_temp_path(spark, "package"))
    folder.create_bytes(SOURCES_ARCHIVE, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder.resolve(SOURCES_ARCHIVE))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], list[pa.Array]],
    result_ddl: str,
) -> DataFrame:
    """Apply `compute` to `input_col` and add the resulting columns, declared in `result_ddl`.

    Unlike a UDF, this yields results in small batches, so they can be much larger than the input.
    """
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    other_cols = columns_except(df, result_schema.names)
    input_df = df.select(
        *[as_column(name).alias(f"_{i}") for i, name in enumerate(other_cols)],
        input_col,
    )
    output_schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
            for start in range(0, len(batch), rows_per_slice):
                *other_arrays, values = batch[start : start + rows_per_slice].columns
                yield pa.record_batch(
                    [*other_arrays, *compute(values)], output_schema.names
                )

    return input_df.mapInArrow(process_partition, output_schema).toDF(
        *other_cols, *result_schema.names
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the element `offsets` into a binary array. Inverse of `flatten_bytes`."""
    offsets_buf = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    data_buf = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buf, data_buf]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def require_empty_folder(spark: SparkSession, location: str) -> Folder:
    """Return the output folder, raising if it is not empty. Existing data is never deleted."""
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"{folder.uri} is not empty")
    return folder


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for reading from a task."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_stream(path, compression=None)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    fs, path = _resolve_filesystem(uri)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
