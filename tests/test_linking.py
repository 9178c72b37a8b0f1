"""Test key clustering against a reference implementation that merges sets row by row."""

import random
import re

import pytest

from shelftrail.operators.linking import connected_components, link_keys
from tests.support import row_multiset, explain_plan, table

ROW_SCHEMA = "k STRING, sku STRING, page STRING"


def reference_clusters(rows):
    clusters = []
    for row in rows:
        if row[0] is not None:
            nodes = {
                (column, value) for column, value in enumerate(row) if value is not None
            }
            connected = [cluster for cluster in clusters if cluster & nodes]
            clusters = [c for c in clusters if not c & nodes] + [
                nodes.union(*connected)
            ]
    cluster_keys = [
        sorted(value for column, value in cluster if column == 0)
        for cluster in clusters
    ]
    return [
        (key, members[0], len(members)) for members in cluster_keys for key in members
    ]


def assert_clusters_match_reference(spark, rows):
    result_df = link_keys(table(spark, ROW_SCHEMA, rows), "k", ["sku", "page"])
    assert row_multiset(result_df) == row_multiset(reference_clusters(rows))


def test_links_keys_only_on_matching_values_in_same_column(spark):
    rows = [("a", "x", None), ("b", None, "x"), (None, "x", "x"), ("d", "X", None)]
    assert_clusters_match_reference(spark, [*rows, ("c", None, None)])


def test_long_shuffled_chain_forms_single_cluster(spark):
    keys = [f"k{i}" for i in range(300)]
    random.Random(1).shuffle(keys)
    chain = [(key, str(n // 2), str((n + 1) // 2)) for n, key in enumerate(keys)]
    assert_clusters_match_reference(spark, chain)


def test_plan_size_estimates_do_not_grow_across_iterations(spark):
    edges_df = spark.range(200).selectExpr(
        "md5(string(id)) AS a", "md5(string(id + 1)) AS b"
    )
    assert re.search(
        r"sizeInBytes=[\d.]+ KiB", explain_plan(connected_components(edges_df), "cost")
    )


@pytest.mark.usefixtures("either_way")
def test_random_links_with_shared_placeholder_match_reference(spark):
    rng = random.Random(2)

    def random_nullable_id():
        return rng.choice([None, str(rng.randint(0, 700))])

    rows = [
        (f"k{rng.randint(0, 500)}", random_nullable_id(), random_nullable_id())
        for _ in range(500)
    ]
    assert_clusters_match_reference(
        spark, rows + [(f"k{n}", "unknown", None) for n in range(400, 600)]
    )
