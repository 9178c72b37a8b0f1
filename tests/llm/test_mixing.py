import pytest
from pyspark.sql.functions import col, expr

from shelftrail.llm import mixing, queries
from shelftrail.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import row_multiset, explain_plan, table

SCHEMA = "doc_id LONG, text STRING, source STRING"


def reference_targets(sizes, config):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: config.weights[n % len(config.weights)]
        for n, source in enumerate(sources)
    }
    capped, budget = {}, config.budget * sum(sizes.values())
    while True:
        uncapped = [source for source in sources if source not in capped]
        share = (budget - sum(capped.values())) / max(
            1, sum(weights[source] for source in uncapped)
        )
        over_cap = [
            s for s in uncapped if share * weights[s] > config.max_epochs * sizes[s]
        ]
        if not over_cap:
            return capped | {source: share * weights[source] for source in uncapped}
        capped |= {source: config.max_epochs * sizes[source] for source in over_cap}


def make_large_corpus(spark):
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7)) AS text",
        "if(id % 3 = 0, 'large', nullif(string(id % 5), '4')) AS source",
    )


@pytest.mark.parametrize("budget", [0, 0.4, 1.5, 1.99, 3])
def test_redistributes_excess_budget_until_no_source_exceeds_epoch_cap(spark, budget):
    sizes = {
        "b": 1,
        "B": 40,
        "": 7,
        None: 300,
        "\uffff": 0,
        "😀": 90,
        "a": 100_000,
        "é": 20_000,
    }
    docs = table(
        spark, SCHEMA, [(0, "x " * n or None, source) for source, n in sizes.items()]
    )
    config = MixConfig((3, 1, 2), budget, max_epochs=2)
    targets = {
        row.source: row.target for row in compute_source_targets(docs, config).collect()
    }
    assert targets == pytest.approx(reference_targets(sizes, config))


def test_copy_counts_round_sampling_rate_and_approximate_target(spark):
    planned = plan_mix(make_large_corpus(spark), queries.TRAINING_MIX)
    assert planned.filter(
        "abs(copies - target / source_size) >= 1 OR copies > 2"
    ).isEmpty()
    for row in (
        planned.groupBy("source", "target").agg(expr("sum(size * copies)")).collect()
    ):
        assert row[2] == pytest.approx(row.target, rel=0.04)


def test_mix_is_independent_of_partitioning_and_join_strategy(
    spark, split_hot_keys, monkeypatch
):
    docs = make_large_corpus(spark)
    config = queries.TRAINING_MIX
    expected = {
        (row.doc_id,): row.copies
        for row in plan_mix(docs, config).collect()
        if row.copies
    }
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert (
        row_multiset(mix_sources(docs.repartition(5), config).select("doc_id"))
        == expected
    )


def test_supports_named_weights_and_custom_size_column(spark):
    docs = table(spark, SCHEMA, [(10, "", "a"), (10, "", None), (20, "", "unnamed")])
    mixed = mix_sources(docs, MixConfig({"a": 3, None: 1}), size=col("doc_id"))
    assert row_multiset(mixed.select("source")) == {("a",): 3, (None,): 1}
    with pytest.raises(ValueError):
        MixConfig({"a": -1})


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, generate_text(0, 100_000), None),
        (1, None, "a"),
        (2, "x", "a"),
        (2, "x", "a"),
    ]
    docs = with_conflicting_columns(
        table(spark, SCHEMA, rows), "size", "copies", "rate", "_source", "row"
    )
    config = MixConfig((1,), budget=2, max_epochs=2)
    mixed = mix_sources(docs, config)
    assert mixed.dtypes == docs.dtypes
    assert row_multiset(
        mixed.select("doc_id", "text", "source", "size")
    ) == row_multiset([(*row, "extra") for row in 2 * rows])
    assert row_multiset(plan_mix(docs, config).select("copies", "_source")) == {
        (2, "extra"): 4
    }
    assert mix_sources(docs.limit(0), config).count() == 0


def test_query_returns_one_row_per_document_without_python_udfs(spark, data_root):
    result = queries.source_mix(spark, str(data_root / "sf0.01"))
    assert not any(
        node in explain_plan(result) for node in ("Python", "Arrow", "hashpartitioning")
    )
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == list(range(1_000))
    assert {row.taken / row.size for row in rows} == {0, 1, 2}
    assert sum(r.taken for r in rows) == pytest.approx(
        1.5 * sum(r.size for r in rows), rel=0.05
    )
