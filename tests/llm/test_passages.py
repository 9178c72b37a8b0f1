import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from shelftrail.llm import queries
from shelftrail.llm.blocks import BlockedCorpus
from shelftrail.llm.substring_dedup import CountMinSketch, remove_repeated_windows
from shelftrail.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, row_multiset, explain_plan, table

METHODS = {"sketch": remove_repeated_windows, "suffixes": remove_repeated_passages}
VARIANTS = METHODS | {
    "overfull sketch": partial(remove_repeated_windows, counters_per_window=0.01),
    "small parts": partial(remove_repeated_windows, block_bytes=900, shard_bytes=2_000),
    "short heads": partial(remove_repeated_passages, head_words=2, block_bytes=900),
    "some crowded heads": partial(
        remove_repeated_passages, head_words=3, crowded_head=40
    ),
}

parametrize_methods = pytest.mark.parametrize("remove", METHODS.values(), ids=METHODS)


def reference_remove_passages(rows, window_size):
    """Yield the ID, word count, removed positions and remaining words for each row."""
    tokenized = [
        (doc_id, (doc_id is None, doc_id or 0), split_words(text))
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, words in sorted(tokenized, key=lambda row: row[1]):
        for start in range(len(words) - window_size + 1):
            first_seen_rank.setdefault(
                " ".join(words[start : start + window_size]), rank
            )
    for doc_id, rank, words in tokenized:
        starts = range(len(words) - window_size + 1)
        duplicate_starts = [
            s
            for s in starts
            if first_seen_rank[" ".join(words[s : s + window_size])] < rank
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), tuple(sorted(removed_positions)), remaining_words


def outcome(result):
    for row in result.collect():
        positions = [
            span.start + offset
            for span in row.removed_spans
            for offset in range(span.length)
        ]
        assert row.n_removed == len(positions)
        yield row.doc_id, row.n_words, tuple(positions), tuple(split_words(row.text))


@pytest.mark.parametrize("length", [1, 8])
@pytest.mark.parametrize("remove", VARIANTS.values(), ids=VARIANTS)
def test_matches_brute_force_on_repetitive_text(spark, remove, length):
    rng = random.Random(length)
    texts = [
        generate_text(n, rng.randrange(90), vocabulary=3) for n in range(120)
    ] + 2 * EDGE_CASE_TEXTS
    rows = [(rng.choice([None, *range(-30, 60)]), text) for text in texts]
    rows += rows[:10]
    result = remove(table(spark, SCHEMA, rows), length)
    assert row_multiset(outcome(result)) == row_multiset(
        reference_remove_passages(rows, length)
    )


@parametrize_methods
def test_matches_brute_force_across_passage_and_document_lengths(spark, remove):
    source = generate_text(0, 150_000).split()
    passages = [" ".join(source[1_000 * n : 1_000 * n + n]) for n in range(45, 110)]
    texts = [
        f"{generate_text(n, n)}\n{passage}\t{generate_text(-n, 70)}"
        for n, passage in enumerate(passages, 1)
    ]
    boilerplate_texts = [
        f"{generate_text(1_000 + n, 20)} {generate_text(999, 55)} {generate_text(2_000 + n, 20)}"
        for n in range(99)
    ]
    rows = list(
        enumerate(
            [" ".join(source), *texts, *boilerplate_texts, "  ".join(source[70_000:])]
        )
    )
    assert row_multiset(outcome(remove(table(spark, SCHEMA, rows)))) == row_multiset(
        reference_remove_passages(rows, 50)
    )


@parametrize_methods
def test_preserves_whitespace_in_remaining_text(spark, remove):
    texts = ["a b c", " x\n\na  b c\ty\n", "z \n a b c ", "a b c", "a b", " p\n", None]
    deduped_df = remove(documents(spark, texts), 3).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == [
        "a b c",
        " x\n\ny\n",
        "z",
        "",
        *texts[4:],
    ]


@parametrize_methods
def test_handles_conflicting_columns_and_empty_input(spark, remove):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "a b"]), "block", "id", "N_WORDS", "column_0"
    )
    deduped_df = remove(docs, 2)
    assert deduped_df.columns[:-3] == [
        name for name in docs.columns if name != "N_WORDS"
    ]
    assert row_multiset(
        deduped_df.select("doc_id", "text", "block", "id", "column_0", "n_words")
    ) == row_multiset(
        [
            (0, "a b", "extra", "extra", "extra", 2),
            (1, "", "extra", "extra", "extra", 2),
        ]
    )
    assert remove(docs.limit(0)).count() == 0


@pytest.mark.parametrize("doc_id", ["id", "if(id % 3 = 0, NULL, id)"])
def test_duplicate_texts_and_rows_do_not_skew_blocks(spark, doc_id):
    docs = spark.range(9_000).selectExpr(
        f"{doc_id} AS doc_id", "md5(string(if(id % 3 = 0, 0, id))) AS text"
    )
    sizes = BlockedCorpus(docs, 30_000).visit(
        lambda block: pa.table({"n": [len(block.ids)]}), "n LONG"
    )
    counts = [row.n for row in sizes.collect()]
    assert sum(counts) == 9_000 and max(counts) < 400


def test_sketch_never_underestimates_and_has_few_false_positives():
    hashes = (
        np.random.default_rng(0).choice(2**32, 100_000, replace=False).astype(np.uint32)
    )
    sketch = CountMinSketch(4 * len(hashes))
    for batch in (hashes, hashes[:1_000], np.repeat(hashes[:1], 254)):
        sketch.merge(batch)
    estimates = sketch.estimate(hashes)
    assert (estimates[:1_000] == 2).all() and estimates.min() == 1
    assert (estimates[1_000:] == 2).mean() < 0.015


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.repeated_windows])
def test_query_matches_sql_and_scans_input_once(spark, data_root, query):
    folder = data_root / "sf0.001"
    result = query(spark, str(folder))
    assert_matches_sql(result, queries.REMOVED_WORDS_SQL, folder)
    assert explain_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
