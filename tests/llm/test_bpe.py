import base64
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftrail.llm import queries
from shelftrail.llm.bpe import (
    RANK_FILE,
    SPLIT_PATTERN,
    ByteLevelBpe,
    split_into_chunks,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, explain_plan, table


def load(name):
    lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding():
    return load(RANK_FILE)


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.text("  \n\n\t\x1c\x85\u00a0\u2003ab1'sé!", max_size=40), st.integers(1, 12))
def test_chunked_encoding_matches_full_text_encoding(encoding, text, chunk_size):
    chunks = list(split_into_chunks(text, chunk_size))
    assert "".join(chunks) == text
    assert sum(map(encoding.encode_ordinary, chunks), []) == encoding.encode_ordinary(
        text
    )


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        "x" * 5_000,
        "a" + "\n" * 5_001 + "b" + " " * 3_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    docs = with_conflicting_columns(table(spark, SCHEMA, rows), "token_ids", "N_TOKENS")
    tokenizer = ByteLevelBpe(spark, get_tokenizer_path(name), chunk_chars=1_000)
    reference = load(name)
    actual = tokenizer.encode(docs).collect()
    assert [row.token_ids for row in actual] == [
        reference.encode_ordinary(t or "") for _, t in rows
    ]
    assert all(row.n_tokens == len(row.token_ids) for row in actual)
    assert tokenizer.encode(docs.limit(0)).count() == 0


def test_whitespace_run_too_long_for_tiktoken_round_trips(spark):
    text = "a" + "\n" * 1_200_001 + "b"
    row = queries.with_round_trip(documents(spark, [text]), ByteLevelBpe(spark)).first()
    assert (row.n_tokens, row.decoded_sha256) == (
        600_003,
        sha256(text.encode()).hexdigest(),
    )


def test_decode_returns_raw_bytes_or_null(spark, encoding):
    partial_char_ids = encoding.encode_ordinary("😀")[:1]
    token_id_lists = [partial_char_ids, [], None, [None], [-1], [50_256]]
    encoded = table(spark, "token_ids ARRAY<INT>", list(zip(token_id_lists)))
    decoded = [row.decoded for row in ByteLevelBpe(spark).decode(encoded).collect()]
    assert decoded == ["😀".encode()[:3], b"", None, None, None, None]


def test_query_matches_tiktoken_and_encodes_once(spark, data_root, encoding):
    folder, expected = str(data_root / "sf0.001"), []
    for row in queries.read_table(spark, folder, "documents").collect():
        ids = np.array(encoding.encode_ordinary(row.text), "<u4")
        digests = (
            sha256(content).hexdigest()
            for content in (ids.tobytes(), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    result = queries.bpe_round_trip(spark, folder)
    assert explain_plan(result).count("Arrow") == 1 and "Exchange" not in explain_plan(
        result
    )
    assert row_multiset(result) == row_multiset(expected)
