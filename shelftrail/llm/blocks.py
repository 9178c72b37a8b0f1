"""Find and remove duplicate passages without reshuffling the document text.

Documents are hash-partitioned into *blocks* of a few megabytes, so no source or duplicate cluster
can cause skew. A search makes several passes over the blocks and exchanges only small messages
between them. All passes reuse the same shuffle output and process each block independently, so any
task can be retried.
"""

from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType
from xxhash import xxh3_128_digest

from shelftrail.execution import materialize_as_parquet
from shelftrail.functions.columns import as_column
from shelftrail.llm.workers import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    ship_package,
)
from shelftrail.operators.selection import columns_except
from shelftrail.operators.skew import shuffle_partitions

BLOCK_BYTES = 4 * 2**20

# Per-row overhead added to the text size, so that blocks of empty texts are bounded too.
ROW_BYTES = 64

# Replaces null ids so that they sort last.
MAX_ID = np.iinfo(np.int64).max

REMOVAL_SCHEMA = "n_words LONG, n_removed LONG, removed_spans ARRAY<STRUCT<start: LONG, length: LONG>>"

# Odd multipliers with well-distributed bits, for hash mixing.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)


class TokenizedTexts:
    """A batch of whitespace-tokenized texts, with words indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_offsets = flatten_bytes(texts)
        self._in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        in_word = np.append(self._in_word, False)
        prev_in_word = np.append(False, self._in_word)
        is_boundary = in_word != prev_in_word
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.text_offsets)

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words, assigning one index per distinct word."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        return unflatten_bytes(self.data[self._in_word], offsets).dictionary_encode()

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's 128-bit hash as two arrays of 64-bit halves."""
        encoded = self.encoded()
        digests = b"".join(
            map(xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        halves = np.frombuffer(digests, "<u8")
        indices = encoded.indices.to_numpy()
        return halves[0::2][indices], halves[1::2][indices]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each sliding window within a text."""
        counts = np.maximum(np.diff(self.bounds) - window_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


class Block:
    """The rows of one block, sorted by id and text for a deterministic order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = self.rows["block"][0].as_py()
        self.ids = self.rows["id"].fill_null(MAX_ID).to_numpy()
        self.words = TokenizedTexts(self.rows["text"])


class BlockedCorpus:
    """A corpus hash-partitioned into blocks."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        ship_package(docs.sparkSession)
        self._partitions = shuffle_partitions(docs.sparkSession)
        self._columns = columns_except(docs, StructType.fromDDL(REMOVAL_SCHEMA).names)
        rows = docs.select(
            col("doc_id").cast("long").alias("id"),
            col("text").cast("string").alias("text"),
            *[as_column(name).alias(self._alias(name)) for name in self._others()],
        )
        key = xxhash64("id", "text")
        row_size = zeroifnull(octet_length("text")) + ROW_BYTES
        sizes_df = rows.groupBy(key).agg(
            F.sum(row_size).alias("total"), F.max(row_size).alias("one")
        )
        self._bytes, max_duplicate_bytes = sizes_df.selectExpr(
            "sum(total)", "max(total - one)"
        ).first()
        if max_duplicate_bytes and max_duplicate_bytes > block_bytes:
            # Duplicates hash to the same block, so hash a row id, materialized to keep it stable.
            rows = materialize_as_parquet(
                rows.withColumn("block", monotonically_increasing_id())
            )
            key = xxhash64("block")
        block_id = pmod(key, lit(self.parts_of(block_bytes))).cast("int")
        self._rows = rows.withColumn("block", block_id).repartition(
            self._partitions, "block"
        )

    def parts_of(self, target_bytes: int) -> int:
        """Return the number of buckets of about `target_bytes`, at least one per shuffle partition."""
        return max(self._partitions, (self._bytes or 0) // target_bytes + 1)

    def visit(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block and return the combined results."""
        return self._rows.groupBy("block").applyInArrow(
            lambda rows: func(Block(rows)), schema
        )

    def revisit(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup with `messages_df` on `block` and apply `func` to each block and its messages."""
        cogrouped = self._rows.groupBy("block").cogroup(messages_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, messages: func(Block(rows), messages), schema
        )

    def remove_windows(
        self,
        messages_df: DataFrame,
        find_starts: Callable[[Block, pa.Table], np.ndarray],
        window_size: int,
    ) -> DataFrame:
        """Remove `window_size` words at each of the sorted indices returned by `find_starts`.

        Adds the `REMOVAL_SCHEMA` columns. Spans use zero-based word offsets into the original text.
        """
        other_cols = [self._alias(name) for name in self._others()]
        input_fields = [
            StructField(n, self._rows.schema[n].dataType) for n in [*other_cols, "text"]
        ]
        removal_schema = StructType.fromDDL(REMOVAL_SCHEMA)

        def remove_from_block(block: Block, messages: pa.Table) -> pa.Table:
            result_cols = _remove_windows(
                block, find_starts(block, messages), window_size
            )
            return pa.table(
                {name: block.rows[name] for name in other_cols} | result_cols
            )

        result_df = self.revisit(
            messages_df,
            remove_from_block,
            StructType(input_fields + removal_schema.fields),
        )
        renamed_cols = [col(self._alias(name)).alias(name) for name in self._columns]
        return result_df.select(*renamed_cols, *removal_schema.names)

    def _others(self) -> list[str]:
        return [name for name in self._columns if name.lower() != "text"]

    def _alias(self, name: str) -> str:
        return (
            "text" if name.lower() == "text" else f"column_{self._columns.index(name)}"
        )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + count) into one array."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys, including index 0."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeatedly combining two shorter, possibly overlapping ones."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two 64-bit hashes into one order-sensitive 64-bit hash."""
    mixed = left * _GOLDEN + right
    mixed ^= mixed >> 32
    mixed *= _SCRAMBLE
    return mixed ^ (mixed >> 29)


def pack(routing_keys: dict[str, np.ndarray], **fields: np.ndarray) -> pa.Table:
    """Batch messages into one row per run of equal `routing_keys`, packing each field as binary."""
    starts = run_starts(*routing_keys.values())
    key_cols = {
        name: pa.array(key[starts], pa.int32()) for name, key in routing_keys.items()
    }
    packed_cols = {
        name: unflatten_bytes(values, np.append(starts, len(values))).cast(pa.binary())
        for name, values in fields.items()
    }
    return pa.table(key_cols | packed_cols)


def unpack(messages: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Return all values of a packed field as a flat array."""
    return flatten_bytes(messages[field])[0].view(dtype)


def unpack_address(
    messages: pa.Table, key_col: str, field: str, dtype: type
) -> np.ndarray:
    """Return the routing key for each value of a packed field."""
    counts = np.diff(flatten_bytes(messages[field])[1]) // np.dtype(dtype).itemsize
    return np.repeat(messages[key_col].to_numpy(), counts)


def _remove_windows(
    block: Block, starts: np.ndarray, window_size: int
) -> dict[str, pa.Array]:
    words = block.words
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    first_windows = run_starts(
        rows, np.cumsum(np.diff(starts, prepend=0) > window_size)
    )
    last_windows = np.append(first_windows, len(starts))[1:] - 1
    rows = rows[first_windows]
    span_starts = starts[first_windows]
    span_ends = starts[last_windows] + window_size

    texts = block.rows["text"].cast(pa.binary()).to_pylist()
    for row, spans in groupby(zip(rows, span_starts, span_ends), key=itemgetter(0)):
        segments, start, end = [], *words.text_offsets[row : row + 2]
        for _, first_word, next_word in spans:
            segments.append(words.data[start : words.starts[first_word]].tobytes())
            start = (
                words.starts[next_word] if next_word < words.bounds[row + 1] else end
            )
        text = b"".join([*segments, words.data[start:end].tobytes()])
        texts[row] = text.rstrip() if start == end else text

    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    span_lengths = span_ends - span_starts
    spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[rows], span_lengths], ["start", "length"]
    )
    return {
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": pa.array(np.diff(words.bounds)),
        "n_removed": pa.array(np.diff(lengths_to_offsets(span_lengths)[span_offsets])),
        "removed_spans": pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), spans
        ),
    }
