import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shelftrail.llm import queries
from shelftrail.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    simhash,
    simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, explain_plan, table


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[n : n + 3] for n in range(max(1, len(words) - 2)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group), len(group))
        for doc_id, group in groups.items()
    ]


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c d", generate_text(0, 70_000)], ids=range(12)
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash((text or "").encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 256), (2, 256), (2, 20), (3, 150)]
)
def test_splitting_oversized_buckets_preserves_near_duplicate_pairs(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = [
        sum(1 << n for n in rng.sample(range(64), rng.randrange(4))) for _ in range(600)
    ]
    values = sorted({(base_fingerprint ^ mask) - 2**63 for mask in flip_masks})
    fingerprints = table(spark, "fingerprint LONG", [(value,) for value in values])
    pairs = combinations(values, 2)
    expected_pairs = {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert (
        set(
            row_multiset(find_near_duplicate_pairs(fingerprints, distance, bucket_size))
        )
        == expected_pairs
    )


def test_groups_near_duplicates_transitively(spark, either_way):
    source_words = generate_text(0, 700).split()
    overlapping_texts = [" ".join(source_words[n : n + 600]) for n in range(100)]
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 30)] * 70,
        *(generate_text(n, 40) for n in range(2, 30)),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    actual = simhash_groups(table(spark, SCHEMA, rows)).collect()
    assert row_multiset(
        (r[0], f"{r[1] % 2**64:016x}", *r[2:]) for r in actual
    ) == row_multiset(reference_groups(rows))


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(n, 60) for n in range(3))
    rows = [
        (None, a),
        (5, a.upper()),
        (7, a),
        (1, b),
        (1, b),
        (None, c),
        (None, c),
        (5, None),
    ]
    docs = with_conflicting_columns(
        table(spark, SCHEMA, [*rows, (6, "")]), "first", "row", "fingerprint"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(
        [rows[1], rows[3], rows[5], rows[7]]
    )
    assert row_multiset(simhash_groups(docs).select("component_id")) == {
        (5,): 5,
        (1,): 2,
        (None,): 2,
    }
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_deduplication_shuffles_text_once(spark, split_hot_keys):
    deduped_df = drop_near_duplicates(table(spark, SCHEMA, [(1, "a"), (2, "a")]))
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", explain_plan(deduped_df, "formatted")
    )
    assert [
        bool(re.search(r"\[first#\d+, row#", columns)) for columns in shuffle_inputs
    ].count(True) == 1
    assert not any("text#" in columns for columns in shuffle_inputs)


def test_query_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert row_multiset(queries.near_duplicate_groups(spark, folder)) == row_multiset(
        reference_groups(rows)
    )
