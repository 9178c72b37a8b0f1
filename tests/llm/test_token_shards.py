import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelftrail.llm import queries
from shelftrail.llm.bpe import get_tokenizer_path
from shelftrail.llm.token_shards import TOKENIZER_FILE, Shard, write_token_shards
from shelftrail.llm.tokenizing import BatchEncoder
from shelftrail.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return BatchEncoder(tokenizer.to_str())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**32 - 1), max_size=200))
def test_wavelet_matrix_queries_match_source_sequence(values):
    matrix = WaveletMatrix.of(np.array(values, np.uint32))
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(values))).tolist()
        == values
    )
    for token in {*values[:5], 0, 3, 8, -1, 2**40}:
        positions = [
            position for position, value in enumerate(values) if value == token
        ]
        assert matrix.occurrences(token).tolist() == positions
        assert matrix.count(np.array([token])).tolist() == [len(positions)]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text(" \n\t\x1c\x85\u00a0\u2003ab1'sé!.,à日", max_size=20), max_size=5)
)
def test_batch_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_shards_round_trip_in_order_and_support_lookups(spark, tmp_path, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 40) for n in range(60)),
        generate_text(0, 60_000),
    ]
    rows = [*enumerate(texts, -5), (99, "twice"), (99, "twice"), (None, "no id")]
    docs = with_conflicting_columns(table(spark, SCHEMA, rows[::-1]), "file", "start")
    shards = write_token_shards(
        docs, str(tmp_path / "a b%20[c]"), end_id=2, shard_bytes=700
    )

    sequence, expected, doc_offsets = [], [], []
    for doc_id, text in rows:
        ids = [*encode_token_ids(tokenizer, text), 2]
        expected.append(
            (doc_id, len(sequence), len(ids), np.array(ids, "<u4").tobytes())
        )
        doc_offsets += [(doc_id, offset) for offset in range(len(ids))]
        sequence += ids
    assert shards.manifest.count() > 16
    assert row_multiset(shards.documents()) == row_multiset(expected)

    tokens = [2, sequence[-2], sequence[1_000], 70_000]
    assert row_multiset(shards.counts(tokens)) == row_multiset(
        (token, sequence.count(token)) for token in tokens
    )
    eos_occurrences = [
        (position, *doc_offsets[position])
        for position, token in enumerate(sequence)
        if token == 2
    ]
    assert row_multiset(shards.occurrences(2)) == row_multiset(eos_occurrences)
    positions_df = spark.range(-7, len(sequence) + 7, 7).toDF("position")
    assert row_multiset(shards.tokens_at(positions_df)) == row_multiset(
        list(enumerate(sequence))[::7]
    )


def test_other_tokenizer_type_encodes_full_texts(spark, tmp_path):
    path = get_tokenizer_path("word_bpe_49k.json")
    word_tokenizer = Tokenizer.from_file(str(path))
    shards = write_token_shards(
        documents(spark, EDGE_CASE_TEXTS), str(tmp_path), 2**20, path
    )
    actual = [
        np.frombuffer(row.ids, "<u4")
        for row in shards.documents().sort("start").collect()
    ]
    assert [ids.tolist() for ids in actual] == [
        [*encode_token_ids(word_tokenizer, t), 2**20] for t in EDGE_CASE_TEXTS
    ]


def test_handles_empty_input_and_rejects_existing_output_and_corrupt_shards(
    spark, tmp_path
):
    empty_shards = write_token_shards(documents(spark, []), str(tmp_path / "empty"), 2)
    assert empty_shards.documents().count() == 0
    docs = documents(spark, [generate_text(0, 500)])
    write_token_shards(docs, str(tmp_path / "one"), 2)
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(tmp_path / "one"), 2)
    content = bytearray(next(tmp_path.glob("one/*.tokens")).read_bytes())
    content[-20] ^= 1  # Flip one bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))


def test_query_matches_tokenizer(spark, data_root, tokenizer):
    folder = str(data_root / "sf0.001")
    start = 0
    expected = []
    for row in (
        queries.read_table(spark, folder, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*encode_token_ids(tokenizer, row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert row_multiset(queries.stored_tokens(spark, folder)) == row_multiset(expected)
