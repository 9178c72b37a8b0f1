"""Store a tokenized corpus as compressed shards that can be searched without being decoded.

The token ids of all documents form one sequence, split into shards at document boundaries. Each
shard is one file: `MAGIC`, then a checksummed Zstandard frame containing, all little-endian:

- the token, document and bit plane counts (three unsigned 64-bit integers),
- each document's id, null-id flag and token count (`DOCUMENT_DTYPE`),
- the bit planes of a wavelet matrix over the tokens, each padded to whole 64-bit words.

The Parquet table `manifest` lists the shards and their offsets in the sequence. It is written
last, so files from a failed run are never read.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, make_valid_utf8, xxhash64

from shelftrail.execution import materialize
from shelftrail.llm.bpe import get_tokenizer_path
from shelftrail.llm.columns import null_to_empty
from shelftrail.llm.ordering import with_exclusive_prefix_sum
from shelftrail.llm.tokenizing import BatchEncoder, batch_encoder
from shelftrail.llm.wavelet import BitPlane, WaveletMatrix
from shelftrail.llm.workers import (
    unflatten_bytes,
    create_file,
    require_empty_folder,
    flatten_bytes,
    lengths_to_offsets,
    open_file,
    ship_package,
)
from shelftrail.operators.skew import shuffle_partitions
from shelftrail.sources.files import Folder, literal_path

TOKENIZER_FILE = "byte_bpe_50k.json"

MAGIC = b"TOKENWM1"
COUNTS_STRUCT = struct.Struct("<3Q")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<i8")])

# Target amount of text per shard, exceeded only to avoid splitting a document.
SHARD_BYTES = 4 * 2**20

# Positions are binned into pages of this size so they can be matched to shards with an equi-join.
PAGE_TOKENS = 2**20


@dataclass(frozen=True)
class Shard:
    """The document metadata and tokens of one shard file."""

    documents: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize and compress the shard."""
        counts = COUNTS_STRUCT.pack(
            len(self.tokens), len(self.documents), len(self.tokens.planes)
        )
        parts = [
            counts,
            self.documents.tobytes(),
            *(p.words.tobytes() for p in self.tokens.planes),
        ]
        return MAGIC + zstandard.ZstdCompressor(write_checksum=True).compress(
            b"".join(parts)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard, raising an error if the data is corrupt or in another format."""
        if not content.startswith(MAGIC):
            raise ValueError("not a token shard")
        body = zstandard.decompress(content[len(MAGIC) :])
        n_tokens, n_documents, n_planes = COUNTS_STRUCT.unpack_from(body)
        documents = np.frombuffer(body, DOCUMENT_DTYPE, n_documents, COUNTS_STRUCT.size)
        words = np.frombuffer(
            body[COUNTS_STRUCT.size + documents.nbytes :], "<u8"
        ).reshape(n_planes, -1)
        return cls(
            documents, WaveletMatrix([BitPlane(plane, n_tokens) for plane in words])
        )


class TokenShards:
    """Reader for shards written by `write_token_shards`. Positions are zero-based."""

    def __init__(self, spark: SparkSession, location: str):
        ship_package(spark)
        folder = Folder(spark, location)
        self._uri = folder.uri
        self.manifest = spark.read.parquet(literal_path(folder.resolve("manifest")))

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids`.

        `ids` holds little-endian unsigned 32-bit integers and ends with the end-of-document id.
        """

        def decode_documents(shard: Shard, start: int) -> dict:
            metadata = shard.documents
            offsets = lengths_to_offsets(shard.documents["n_tokens"])
            return {
                "doc_id": pa.array(
                    metadata["doc_id"].copy(), mask=metadata["no_id"].copy()
                ),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": unflatten_bytes(
                    shard.tokens.decode().astype("<u4"), offsets
                ).cast(pa.binary()),
            }

        return self._each_shard(
            decode_documents, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token`, using two rank queries per bit plane."""
        token_ids = np.unique(np.array(tokens, np.int64))
        shard_counts = self._each_shard(
            lambda shard, _: {
                "token": token_ids,
                "count": shard.tokens.count(token_ids),
            },
            "token LONG, count LONG",
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def find_occurrences(shard: Shard, start: int) -> dict:
            positions = shard.tokens.occurrences(token)
            offsets = lengths_to_offsets(shard.documents["n_tokens"])
            rows = np.searchsorted(offsets, positions, side="right") - 1
            ids = pa.array(
                shard.documents["doc_id"][rows], mask=shard.documents["no_id"][rows]
            )
            return {
                "position": start + positions,
                "doc_id": ids,
                "offset": positions - offsets[rows],
            }

        return self._each_shard(
            find_occurrences, "position LONG, doc_id LONG, offset LONG"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the `token` at each distinct `position`, skipping out-of-range positions.

        Only shards that contain a requested position are read.
        """
        uri = self._uri

        def look_up_tokens(group: pa.Table) -> pa.Table:
            shard = _read_shard(uri, group["file"][0].as_py())
            offsets = group["position"].to_numpy() - group["start"][0].as_py()
            return pa.table(
                {"position": group["position"], "token": shard.tokens.access(offsets)}
            )

        page_range = f"sequence(start DIV {PAGE_TOKENS}, (start + n_tokens - 1) DIV {PAGE_TOKENS})"
        pages = self.manifest.withColumn("page", explode(expr(page_range)))
        return (
            positions.select(col("position").cast("long"))
            .distinct()
            .withColumn("page", expr(f"position DIV {PAGE_TOKENS}"))
            .join(pages, "page")
            .filter("position >= start AND position < start + n_tokens")
            .select("file", "start", "position")
            .groupBy("file")
            .applyInArrow(look_up_tokens, "position LONG, token LONG")
        )

    def _each_shard(
        self, query_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        uri = self._uri

        def query_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield pa.record_batch(
                        query_fn(_read_shard(uri, entry["file"]), entry["start"])
                    )

        n_partitions = shuffle_partitions(self.manifest.sparkSession)
        return self.manifest.repartition(n_partitions, "file").mapInArrow(
            query_partition, schema
        )


def write_token_shards(
    docs: DataFrame,
    location: str,
    end_id: int,
    tokenizer: str | Path | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> TokenShards:
    """Tokenize each text, append `end_id`, and write the token ids in ascending `doc_id` order.

    `tokenizer` is the path to a `tokenizers` JSON file, which is read on the driver and broadcast.
    `location` must be empty and accessible to all executors. A null or empty text produces only
    `end_id`. Null ids sort last, ties are broken by a hash of the text, and duplicate rows are
    kept. No other columns are stored.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError("an id must be an unsigned 32-bit integer")
    spark = docs.sparkSession
    ship_package(spark)
    uri = require_empty_folder(spark, location).uri
    path = Path(tokenizer or get_tokenizer_path(TOKENIZER_FILE))
    tokenizer_json = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_idx, rows in enumerate(_shard_rows(batches, shard_bytes)):
            shard = _encode_shard(rows, batch_encoder(tokenizer_json.value), end_id)
            filename = f"shard-{partition_id:07}-{shard_idx:07}.tokens"
            with create_file(f"{uri}/{filename}") as file:
                file.write(shard.to_bytes())
            sizes = {"n_documents": [len(rows)], "n_tokens": [len(shard.tokens)]}
            yield pa.record_batch({"file": [filename]} | sizes)

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    files = (
        docs.select(
            col("doc_id").cast("long"),
            make_valid_utf8(null_to_empty("text")).alias("text"),
        )
        .repartitionByRange(shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "file STRING, n_documents LONG, n_tokens LONG")
    )
    manifest = with_exclusive_prefix_sum(
        materialize(files), ["file"], col("n_tokens"), "start"
    )
    manifest.write.parquet(f"{uri}/manifest")
    return TokenShards(spark, location)


def _shard_rows(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about `shard_bytes` each; the last may be smaller."""
    buffered, bytes_read = [], 0
    for batch in batches:
        sizes = np.diff(flatten_bytes(batch["text"])[1]) + DOCUMENT_DTYPE.itemsize
        offsets = bytes_read + lengths_to_offsets(sizes)
        ends = np.flatnonzero(np.diff(offsets // shard_bytes)) + 1
        for start, end in pairwise([0, *ends]):
            yield pa.Table.from_batches([*buffered, batch[start:end]])
            buffered = []
        buffered.append(batch[ends[-1] :] if len(ends) else batch)
        bytes_read = offsets[-1]
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _encode_shard(rows: pa.Table, encoder: BatchEncoder, end_id: int) -> Shard:
    ids, offsets = encoder.encode(rows["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    documents = np.zeros(len(rows), DOCUMENT_DTYPE)
    documents["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
    documents["no_id"] = rows["doc_id"].is_null().to_numpy()
    documents["n_tokens"] = np.diff(offsets) + 1
    return Shard(documents, WaveletMatrix.of(ids.astype(np.min_scalar_type(ids.max()))))


def _read_shard(uri: str, filename: str) -> Shard:
    with open_file(f"{uri}/{filename}") as file:
        return Shard.from_bytes(file.read())
