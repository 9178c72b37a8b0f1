"""Entity resolution: cluster keys whose rows share identifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    xxhash64,
)

from shelftrail.execution import materialize, materialize_as_parquet
from shelftrail.operators.selection import filter_not_null
from shelftrail.operators.skew import find_hot_keys, is_small, lookup_join


def link_keys(df: DataFrame, key: str, identifiers: Sequence[str]) -> DataFrame:
    """Return each distinct `key` with its cluster's minimum key (`cluster_key`) and size.

    Two keys are linked if their rows share a value in the same `identifiers` column. A cluster is
    a connected component of these links. Each key is linked only to the minimum key for a value,
    so a placeholder shared by n keys produces n edges rather than n squared.
    """
    keys_df = filter_not_null(df, key).select(key).distinct()
    return keys_df.join(_linked_keys(df, key, identifiers), key, "left").select(
        key,
        coalesce("cluster_key", key).alias("cluster_key"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def with_cluster_keys(df: DataFrame, key: str, identifiers: Sequence[str]) -> DataFrame:
    """Add the `cluster_key` from `link_keys` to each row. It is null where the key is null."""
    remapped_keys = _linked_keys(df, key, identifiers).filter(
        col("cluster_key") != col(key)
    )
    joined_df = lookup_join(df, materialize(remapped_keys.drop("cluster_size")), [key])
    return joined_df.select(
        *df.columns, coalesce("cluster_key", key).alias("cluster_key")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a representative node of its `component`.

    Nodes that are not connected to another node are omitted.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node merges into the minimum of itself and its neighbours, under a new
    random ordering in each iteration. The graph shrinks by a constant factor per iteration, so even
    a long chain converges in O(log n) iterations. Every iteration is materialized in the shared
    folder. Once the graph is small, iterations need no shuffle.
    """
    iterations: list[tuple[DataFrame, bool]] = []
    remaining_edges = _normalize_edges(edges)
    while edge_count := remaining_edges.count():
        is_large = not is_small(edges.sparkSession, edge_count)
        remaining_edges = remaining_edges if is_large else remaining_edges.coalesce(1)
        symmetric_edges = remaining_edges.selectExpr(
            "stack(2, a, b, b, a) AS (node, neighbor)"
        )
        node_mapping = materialize(
            _label_by_min_neighbor(symmetric_edges, seed=len(iterations))
        )
        iterations.append((node_mapping, is_large))
        hot_keys = find_hot_keys(symmetric_edges, ["node"]) if is_large else None
        for endpoint in ("a", "b"):
            remaining_edges = _relabel_nodes(
                remaining_edges, endpoint, node_mapping, hot_keys
            )
        remaining_edges = _normalize_edges(remaining_edges)
    if not iterations:
        return remaining_edges.toDF("node", "component")

    labels, _ = iterations.pop()
    for node_mapping, is_large in reversed(iterations):
        hot_keys = find_hot_keys(node_mapping, ["component"]) if is_large else None
        labels = materialize_as_parquet(
            _relabel_nodes(node_mapping, "component", labels, hot_keys)
        )
    return labels


def _linked_keys(df: DataFrame, key: str, identifiers: Sequence[str]) -> DataFrame:
    """Return the `link_keys` result for only the keys that are linked to another key."""
    key_identifiers = materialize(
        df.select(
            col(key).alias("a"), *[col(name).cast("string") for name in identifiers]
        )
        .unpivot("a", list(identifiers), "identifier", "value")
        .filter("a IS NOT NULL AND value IS NOT NULL")
        .distinct()
    )
    shared_identifiers = (
        key_identifiers.groupBy("identifier", "value")
        .agg(F.min("a").alias("b"), count("*").alias("keys"))
        .filter("keys > 1")
    )
    edges = lookup_join(
        key_identifiers, shared_identifiers, ["identifier", "value"], "inner"
    ).select("a", "b")

    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_key"), count("*").alias("cluster_size")
    )
    linked_df = lookup_join(components, clusters, ["component"], "inner")
    return linked_df.select(col("node").alias(key), "cluster_key", "cluster_size")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_as_parquet(undirected_edges.distinct())


def _label_by_min_neighbor(neighbors: DataFrame, seed: int) -> DataFrame:
    """Label each `node` with the lowest-ranked of itself and its neighbours, as `component`."""

    def build_sort_key(column: str) -> Column:
        # The first iteration uses natural order, which collapses a star centred on its minimum node.
        rank = xxhash64(lit(str(seed)), column) if seed else lit(0)
        return struct(rank.alias("rank"), col(column).alias("name"))

    min_node = F.min(least(build_sort_key("node"), build_sort_key("neighbor")))
    return neighbors.groupBy("node").agg(min_node["name"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: Sequence[int] | None
) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged.

    `hot_keys` identifies the skewed nodes, or is None if the graph is known to be small enough for
    a broadcast join.
    """
    lookup_df = labels.selectExpr(f"node AS {column}", "component AS _label")
    if hot_keys is None:
        labelled_df = df.join(broadcast(lookup_df), column, "left")
    else:
        labelled_df = lookup_join(df, lookup_df, [column], hot=hot_keys)
    return labelled_df.withColumn(column, coalesce("_label", column)).select(
        *df.columns
    )
