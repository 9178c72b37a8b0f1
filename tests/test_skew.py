"""Tests that splitting hot keys reduces skew and gives the same results as a single sort."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from shelftrail.operators import sequences, skew
from shelftrail.operators.slicing import IS_OWN_COL, SLICE_COL, HotKeySlices
from tests.support import row_multiset, explain_plan, table


def nulls_last(values):
    return [(value is None, value) for value in values]


def group_by_key(rows):
    ordered = sorted(rows, key=nulls_last)
    return [list(group) for _, group in groupby(ordered, key=lambda row: row[0])]


def generate_skewed_rows(seed, make_position):
    """Generate (key, position, value) rows with two hot keys, null positions and a hot position."""
    rng = random.Random(seed)
    keys = ["hot", "hot", None, None, "a", "b"]
    positions = [None, *map(make_position, range(400))]
    rows = [
        (rng.choice(keys), rng.choice(positions), rng.choice([None, 1, 2, 3]))
        for _ in range(900)
    ]
    return rows + [("hot", make_position(7), rng.randint(0, 9)) for _ in range(400)]


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize(
    ("kind", "position"),
    [
        ("BIGINT", lambda n: 2**62 + n),
        (
            "TIMESTAMP_NTZ",
            lambda n: datetime(2024, 3, 10, 2) + timedelta(microseconds=n),
        ),
        ("STRING", lambda n: f' "\\{n}é'),
    ],
)
def test_neighbors_match_reference_implementation(spark, kind, position):
    rows = generate_skewed_rows(1, position)
    df = table(spark, f"k STRING, at {kind}, v INT", rows)
    following = {"at_after": "at", "v_after": "v"}
    actual = sequences.with_neighbors(
        df,
        ["k"],
        ["at"],
        previous={"v_before": "v"},
        following=following,
        tiebreak=["v"],
    )

    expected = []
    for key_rows in group_by_key(rows):
        deduplicated = [
            next(tied_rows)
            for _, tied_rows in groupby(key_rows, key=lambda row: row[1])
        ]
        padded = [(None,) * 3, *deduplicated, (None,) * 3]
        expected += [
            (*b, a[2], *c[1:]) for a, b, c in zip(padded, padded[1:], padded[2:])
        ]
    assert row_multiset(actual) == row_multiset(expected)


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("size", [900, 1300], ids=["spread", "crowded"])
def test_count_with_neighbors_matches_reference_implementation(spark, size):
    rows = generate_skewed_rows(4, int)[:size]
    df = table(spark, "k STRING, at INT, v INT", rows)
    actual = sequences.count_with_neighbors(
        df,
        ["k"],
        ["at"],
        previous={"before": "at"},
        following={"next_copies": sequences.COPY_COUNT_COL},
    )

    expected = []
    for key_rows in group_by_key(rows):
        counts = [
            (*group_key, len(list(group)))
            for group_key, group in groupby(key_rows, lambda r: r[:2])
        ]
        padded = [(None,) * 3, *counts, (None,) * 3]
        expected += [
            (*b, a[1], c[2]) for a, b, c in zip(padded, padded[1:], padded[2:])
        ]
    assert row_multiset(actual) == row_multiset(expected)


@pytest.mark.usefixtures("either_way")
def test_running_totals_match_reference_implementation(spark):
    rows = list({row[:2]: row for row in generate_skewed_rows(2, int)}.values())
    df = table(spark, "k STRING, at INT, v INT", rows)
    totals = {"total": (F.sum, zeroifnull("v")), "top": (F.max, col("v") * col("at"))}
    actual = sequences.with_running_totals(df, ["k"], ["at"], totals)

    expected = []
    for key_rows in group_by_key(rows):
        for n, row in enumerate(key_rows):
            total = sum(v or 0 for _, _, v in key_rows[:n]) if n else None
            products = [at * v for _, at, v in key_rows[:n] if None not in (at, v)]
            expected.append((*row, 1, total, max(products, default=None)))
    assert row_multiset(actual) == row_multiset(expected)


@pytest.mark.usefixtures("split_hot_keys")
def test_running_totals_aggregate_duplicates_into_one_row(spark):
    df = spark.range(9000).selectExpr("'hot' AS k", "if(id % 3 = 0, 0, id) AS at")
    totals = {"before": (F.sum, col(sequences.COPY_COUNT_COL))}
    actual = sequences.with_running_totals(df, ["k"], ["at"], totals).filter(
        "at IN (0, 8999)"
    )
    assert row_multiset(actual) == row_multiset(
        [("hot", 0, 3000, None), ("hot", 8999, 1, 8999)]
    )


@pytest.mark.usefixtures("either_way")
def test_runs_are_merged_across_any_number_of_slices(spark):
    lengths = [1, 1, 700, 2, 40, 1, 33, 5, 90, *[1, 2, 3] * 60]
    values = [
        [None, 1][run % 2] for run, length in enumerate(lengths) for _ in range(length)
    ]
    df = table(
        spark,
        "k STRING, at INT, v INT",
        [("hot", at, v) for at, v in enumerate(values)],
    )

    starts = [sum(lengths[:run]) for run in range(len(lengths))]
    runs = zip(starts, [*starts[1:], None], lengths)
    expected = [
        ("hot", values[start], start, end, length) for start, end, length in runs
    ]
    assert row_multiset(
        sequences.merge_runs(df, "k", "at", ["v"], tiebreak=["v"])
    ) == row_multiset(expected)


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize(
    "position",
    [
        "timestamp_micros(1730610000000000 + 3000007 * id)",
        "id / 7e0 - 200",
        "unhex(concat('ff', lpad(hex(id), 4, '0')))",
        "CAST(id / 1000 AS DECIMAL(38,30))",
    ],
    ids=[
        "hours that a clock change repeats",
        "doubles",
        "bytes that are no text",
        "decimals",
    ],
)
def test_slice_boundaries_are_exact_for_any_sort_key_type(spark, position):
    df = spark.range(3000).selectExpr("id", f"{position} AS at")
    actual = sequences.with_neighbors(
        df, [], ["at"], previous={"a": "id"}, following={"z": "id"}
    )
    assert actual.filter("a = id - 1 AND z = id + 1").count() == 2998
    assigned = HotKeySlices(df, [], ["at"]).assign(df)
    slice_ids = sorted(
        row[0] for row in assigned.select(SLICE_COL).distinct().collect()
    )
    assert slice_ids == list(range(len(slice_ids))) and len(slice_ids) > 16


def test_invalid_utf8_is_not_used_as_slice_boundary(spark):
    text_expr = "concat(lpad(id, 4, '0'), if(id % 2 = 0, string(x'ff'), ''))"
    df = spark.range(3000).selectExpr("id", f"{text_expr} AS at")
    actual = sequences.with_neighbors(df, [], ["at"], previous={"before": "id"})
    assert actual.filter("before = id - 1").count() == 2999


@pytest.mark.usefixtures("split_hot_keys")
def test_hot_key_slices_are_smaller_than_twice_the_target_size(spark):
    row_count = 96_000
    skewed_position_expr = "if(id % 2 = 0, id, id * id) AS at"
    df = spark.range(row_count).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", skewed_position_expr
    )
    assigned = HotKeySlices(df, ["k"], ["at"]).assign(df, margins=True)
    max_slice_size = (
        assigned.groupBy("k", SLICE_COL).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 2 * row_count / skew.MIN_SPLITS
    assert assigned.filter(IS_OWN_COL).count() == row_count > 0.97 * assigned.count()


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, how):
    df = table(
        spark,
        "k STRING, at INT, v INT",
        generate_skewed_rows(3, int) + [("c", 0, 0), ("d", 0, 0)],
    )
    lookup = table(
        spark, "k STRING, label STRING", [("hot", "x"), ("c", "y"), (None, "z")]
    )
    joined = skew.lookup_join(df, lookup, ["k"], how)
    assert "BroadcastHashJoin" in explain_plan(joined)
    assert row_multiset(joined) == row_multiset(df.join(lookup, "k", how))


@pytest.mark.usefixtures("split_hot_keys")
def test_uniformly_distributed_keys_are_not_hot(spark):
    assert skew.find_hot_keys(spark.range(10_000), ["id"]) == []


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    df = table(
        spark, "k STRING, n BIGINT", [("many", 400_001), ("once", 1), ("never", 0)]
    )
    repeated = skew.repeat_rows(df, "n")
    assert row_multiset(repeated.groupBy("k").count()) == row_multiset(
        [("many", 400_001), ("once", 1)]
    )
    assert repeated.select(spark_partition_id()).distinct().count() > 4
