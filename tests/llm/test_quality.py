from collections import Counter

import pytest
from pyspark.sql.functions import bit_length, col, length, raise_error, when

from shelftrail.llm import queries
from shelftrail.llm.quality import (
    RULES,
    QualityRule,
    profile_rules,
    filter_quality,
    first_failed_rule,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, row_multiset, explain_plan, table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic low-quality texts. Each fails only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 30)] * 2),
    "many_symbols": generate_text(3, 100).replace(" ", "### "),
    "repeated_lines": generate_text(4, 200) + "\nmenu" * 20,
    "mostly_capitals": generate_text(5, 100).replace("w", "LOUDLY"),
    "odd_word_length": generate_text(6, 100).replace("w", "w" * 30),
}


def reference_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    repetitive_texts = [generate_text(n, 5 * n, vocabulary=4) for n in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *repetitive_texts,
        generate_text(0, 200_000, vocabulary=60),
    ]
    evaluated_df = evaluate_quality(documents(spark, texts), report=MEASURES)
    expected = [(n, *reference_measures(text)) for n, text in enumerate(texts)]
    assert row_multiset(evaluated_df.select("doc_id", *MEASURES)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_only_its_target_text(spark, rule):
    filtered_df = filter_quality(documents(spark, LOW_QUALITY_TEXTS.values()), [rule])
    assert {row.text for row in filtered_df.collect()} == set(
        LOW_QUALITY_TEXTS.values()
    ) - {LOW_QUALITY_TEXTS[rule.name]}


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = [
        QualityRule("never", lambda metrics: length("text") < 0),
        QualityRule("dear", lambda metrics: metrics["n_repeat_words"] >= 0),
        QualityRule("cheap", lambda metrics: col("text").startswith("w")),
    ]
    estimates = profile_rules(
        documents(spark, [generate_text(n, 2_000) for n in range(60)]), rules
    )
    assert [(e.rule.name, e.selectivity) for e in estimates] == [
        ("cheap", 1),
        ("dear", 1),
        ("never", 0),
    ]


def test_rules_short_circuit_after_first_failure(spark):
    raising_rule = QualityRule(
        "trap",
        lambda metrics: when(
            metrics["n_words"] < 50, raise_error("reached")
        ).isNotNull(),
    )
    docs = documents(spark, ["short", generate_text(1, 50)])
    assert [
        row.doc_id
        for row in filter_quality(docs, [RULES[0], raising_rule], 0).collect()
    ] == [1]


def test_metrics_are_computed_lazily_and_only_once(spark):
    docs = documents(spark, ["short", generate_text(1, 50)]).repartition(2)
    raising_expr = when(col("text") == "short", raise_error("reached")).otherwise(0)
    metrics = {"n_words": bit_length("text"), "n_symbols": raising_expr}
    verdicts = docs.select(
        first_failed_rule([RULES[0], RULES[2]], metrics).alias("verdict")
    )
    assert explain_plan(verdicts).count("bit_length") == 1
    assert row_multiset(verdicts) == {("too_few_words",): 1, (None,): 1}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_text = generate_text(1, 80)
    rows = [(None, valid_text), (1, valid_text), (1, valid_text), (2, None), (3, "")]
    docs = with_conflicting_columns(
        table(spark, SCHEMA, rows), "KEPT", "n_words", "rule"
    )
    evaluated_df = evaluate_quality(docs, report=["n_words"])
    assert row_multiset(
        evaluated_df.select("doc_id", "n_words", "kept")
    ) == row_multiset(
        [(None, 80, True), (1, 80, True), (1, 80, True), (2, 0, False), (3, 0, False)]
    )
    assert row_multiset(filter_quality(docs).select("KEPT", "n_words")) == row_multiset(
        [("extra", "extra")] * 3
    )
    assert evaluate_quality(docs.limit(0)).count() == 0


def test_query_matches_sql(spark, data_root):
    folder = data_root / "sf0.001"
    verdicts = queries.quality_verdicts(spark, str(folder))
    assert_matches_sql(verdicts, queries.QUALITY_VERDICTS_SQL, folder)


def test_query_agrees_with_quality_labels_without_python_udfs_or_shuffle(
    spark, data_root
):
    folder = str(data_root / "sf0.1")
    verdicts = queries.quality_verdicts(spark, folder)
    assert not any(
        node in explain_plan(verdicts) for node in ("Python", "Arrow", "Exchange")
    )
    labelled_df = verdicts.join(queries.read_table(spark, folder, "labels"), "doc_id")
    counts = row_multiset(labelled_df.select("quality", "base_failed", "kept"))
    assert counts[0, True, True] == counts[1, True, True] == 0
    assert counts[1, False, False] < 0.002 * counts[1, False, True]
    assert counts[0, False, True] < 0.1 * counts[0, False, False]
