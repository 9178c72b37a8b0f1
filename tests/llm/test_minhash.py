from statistics import fmean

import pytest

from shelftrail.llm.minhash import MinHash, as_hex, with_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import evaluate, explain_plan, table


def jaccard(a, b):
    left, right = (
        set(zip(*(split_words(text)[n:] for n in range(5)))) for text in (a, b)
    )
    return len(left & right) / len(left | right)


def estimate_similarities(spark, scheme, pairs):
    similarity = scheme.similarity(scheme.fingerprint("a"), scheme.fingerprint("b"))
    return evaluate(spark, similarity, "a STRING, b STRING", pairs)


@pytest.mark.parametrize("length", [8, 60, 2_000])
@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(512, 1), MinHash(128, 32)], ids=str
)
def test_estimates_are_unbiased_for_sparse_and_dense_bins(spark, scheme, length):
    base_texts = [generate_text(n, length) for n in range(1, 61)]
    pairs = [
        (text, f"{text} {generate_text(1_000 + n, length)}")
        for n, text in enumerate(base_texts)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, scheme, pairs), pairs)
    ]
    assert abs(fmean(errors)) < 0.02
    assert max(map(abs, errors)) < 0.2


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    estimates = estimate_similarities(
        spark, MinHash(), [(f"a{n}", f"b{n}") for n in range(100)] + [("", "a")]
    )
    assert 0 == min(estimates) and max(estimates) < 0.08


def test_fingerprints_match_only_for_identical_word_sequences(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab c",
        "a bc",
        "c ab",
        long_text,
        f"{long_text[:600_000]} {generate_text(1, 100_000)}",
    ]
    rows = [(None, text) for text in texts] + [
        (1, " ".join(split_words(text))) for text in texts
    ]
    docs = with_conflicting_columns(
        table(spark, SCHEMA, rows), "fingerprint"
    ).repartition(8)
    result = with_fingerprints(docs).select("text", as_hex("fingerprint"))
    actual = {
        (tuple(split_words(text)), fingerprint)
        for text, fingerprint in result.collect()
    }
    assert (
        len(actual)
        == len(dict(actual))
        == len({fingerprint for _, fingerprint in actual})
    )
    assert {len(fingerprint) for _, fingerprint in actual} == {256}
    assert "Python" not in explain_plan(result)
    assert with_fingerprints(docs.limit(0)).count() == 0


def test_similarity_is_null_for_null_fingerprint(spark):
    rows = [(None, [1]), ([1], [1])]
    similarity = MinHash(16, 4).similarity("a", "b")
    assert evaluate(spark, similarity, "a ARRAY<LONG>, b ARRAY<LONG>", rows) == [
        None,
        1,
    ]


@pytest.mark.parametrize(
    "options", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        MinHash(**options)
