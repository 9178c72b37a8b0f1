"""Encode texts as byte-level BPE ids with tiktoken, and decode ids back into bytes."""

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from shelftrail.llm.columns import null_to_empty
from shelftrail.llm.workers import unflatten_bytes, with_computed_columns

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex the rank files were trained with. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 100_000

ENCODED_SCHEMA = "token_ids ARRAY<INT>, n_tokens LONG"
DECODED_SCHEMA = "decoded BINARY"

# Match tiktoken's definition of whitespace; Python's also includes four separator control characters.
_SPACE = r"[^\S\x1c-\x1f]"
_SPACES = re.compile(f"{_SPACE}*")
_SPACE_RUN_START = re.compile(f"(?<!{_SPACE}){_SPACE}")


def get_tokenizer_path(name: str) -> Path:
    """Return the path to `name` in the directory set by the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def split_into_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split text into chunks of about `chunk_chars` characters without changing its tokenization.

    No `SPLIT_PATTERN` match continues from non-whitespace into whitespace, so the start of any
    whitespace run is a safe boundary. A long whitespace run is a single match (excluding its last
    character if more text follows) and becomes its own chunk.
    """
    start = 0
    while len(text) - start > chunk_chars:
        end = _SPACES.match(text, start).end()
        if end - start > chunk_chars:
            end -= end < len(text)
        else:
            boundaries = [
                m.start()
                for m in _SPACE_RUN_START.finditer(text, end, start + chunk_chars)
            ]
            next_match = None if boundaries else _SPACE_RUN_START.search(text, end)
            end = (
                next_match.start() if next_match else max(boundaries, default=len(text))
            )
        yield text[start:end]
        start = end
    yield text[start:]


class ByteLevelBpe:
    """Byte-level BPE tokenizer backed by a tiktoken rank file. No method triggers a shuffle.

    The file is read on the driver and broadcast; its size depends only on the vocabulary.
    No special tokens are defined, so special-token strings are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_path: str | Path | None = None,
        chunk_chars: int = CHUNK_CHARS,
    ):
        if chunk_chars < 1:
            raise ValueError("a chunk needs a character")
        content = Path(rank_path or get_tokenizer_path(RANK_FILE)).read_bytes()
        self._ranks = spark.sparkContext.broadcast(content)
        self._chunk_chars = chunk_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `token_ids` and `n_tokens` for each text, untruncated. Null text yields no tokens."""
        return with_computed_columns(docs, _valid_text(), self._encoded, ENCODED_SCHEMA)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `token_ids` into a `decoded` column of raw bytes, which may not be valid UTF-8.

        The result is null if the array is null or contains a null or out-of-vocabulary id.
        """
        return with_computed_columns(
            encoded, col("token_ids"), self._decoded, DECODED_SCHEMA
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run `encode` and `decode` in one pass, and also add `packed_ids`.

        `packed_ids` holds the token ids as little-endian unsigned 32-bit integers.
        """

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids, counts = self._encoded(texts)
            packed = unflatten_bytes(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            )
            return [ids, counts, *self._decoded(ids), packed.cast(pa.binary())]

        schema = f"{ENCODED_SCHEMA}, {DECODED_SCHEMA}, packed_ids BINARY"
        return with_computed_columns(docs, _valid_text(), encode_and_decode, schema)

    def _encoded(self, texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(self._ranks.value)
        encoded = [codec.encode(text.as_py(), self._chunk_chars) for text in texts]
        ids = pa.array(encoded, pa.list_(pa.int32()))
        return [ids, ids.value_lengths().cast(pa.int64())]

    def _decoded(self, id_lists: pa.Array) -> list[pa.Array]:
        codec = _get_codec(self._ranks.value)
        return [pa.array([codec.decode(ids.values) for ids in id_lists], pa.binary())]


class _Codec:
    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, text: str, chunk_chars: int) -> np.ndarray:
        parts = []
        for chunk in split_into_chunks(text, chunk_chars):
            # The split pattern's lookahead overflows tiktoken's stack on long whitespace runs.
            pattern = r"\s+" if chunk and _SPACES.fullmatch(chunk) else SPLIT_PATTERN
            parts.append(
                np.array(self._encoding(pattern).encode_ordinary(chunk), np.int32)
            )
        return np.concatenate(parts)

    def decode(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self._encoding(SPLIT_PATTERN).decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]


def _valid_text() -> Column:
    return make_valid_utf8(null_to_empty("text"))


@lru_cache(maxsize=2)
def _get_codec(rank_file: bytes) -> _Codec:
    return _Codec(rank_file)
