from hashlib import sha256

import corpus_pipeline
from shelftrail.execution import materialize_as_parquet
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import row_multiset, table

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(0, 60)
    unique_text = generate_text(1, 200)
    long_text = generate_text(2, 50_000)
    texts = {
        1: passage
        + " ###"
        * 40,  # Synthetic low-quality text; must not count as the first occurrence.
        2: f"{generate_text(3, 200)}\n{passage}",
        3: f"{unique_text}\n{passage}",
        4: long_text,
        5: long_text.upper() + " more",
        6: None,
        7: "",
        None: generate_text(4, 100),
    }
    rows = [
        (doc_id, text, None, "web" if doc_id == 4 else None, -1)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        table(spark, SCHEMA, rows + rows[:3]), "n_words", "row", "size", "kept"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_as_parquet(stage(spark, results[-1] if results else docs, ""))
        )
    filtered_df, doc_deduped_df, passage_deduped_df, mixed_df, encoded_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert row_multiset(filtered_df.select("doc_id")) == row_multiset(
        [(2,), (2,), (3,), (3,), (4,), (5,), (None,)]
    )
    assert row_multiset(doc_deduped_df.select("doc_id")) == row_multiset(
        [(2,), (3,), (4,), (None,)]
    )
    assert row_multiset(
        passage_deduped_df.select("doc_id", "text", "n_chars")
    ) == row_multiset(
        [
            (2, texts[2], -1),
            (3, unique_text, len(unique_text)),
            (4, long_text, -1),
            (None, texts[None], -1),
        ]
    )
    assert row_multiset(mixed_df.filter("source IS NULL").select("doc_id")) == {
        (2,): 2,
        (3,): 2,
        (None,): 2,
    }
    assert row_multiset(encoded_df.select("doc_id", "decoded_sha256")) == row_multiset(
        (row.doc_id, sha256(row.text.encode()).hexdigest())
        for row in mixed_df.collect()
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
