"""Test interval operators against brute-force reference implementations."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from shelftrail.functions.calendar import END_OF_TIME
from shelftrail.operators import overlaps, series
from shelftrail.operators.point_in_time import point_in_time_lookup
from shelftrail.operators.sequences import with_running_totals
from tests.support import row_multiset, table

HISTORY_SCHEMA = "k STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, price INT"
KEYS = ["hot"] * 10 + [None, *"abcdefgh"]


def hour(number):
    return datetime(2024, 1, 1) + timedelta(hours=number)


def generate_invalid_history(seed):
    """Generate open, nested, adjacent, empty, reversed, duplicate and null-start versions."""
    rng = random.Random(seed)
    rows = []
    for _ in range(250):
        start = 4 * rng.randint(0, 150)
        end = hour(start + 4 * rng.choice([-9, -1, 0, 1, 1, 1, 2, 2, 3, 20]))
        end = rng.choices([end, None, END_OF_TIME], weights=[40, 1, 1])[0]
        rows.append((rng.choice(KEYS), hour(start), end, rng.choice([None, 1, 2])))
    edge_cases = [
        ("a", hour(590), None, 1),
        ("a", hour(590), END_OF_TIME, 1),
        ("a", None, hour(9), 1),
    ]
    return rows + rng.choices(rows, k=30) + edge_cases


def covers(version, timestamp):
    _, start, end, _ = version
    return None not in (start, timestamp) and start <= timestamp < (end or END_OF_TIME)


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("seed", [1, 2])
def test_overlap_pairs_and_counts_match_reference(spark, seed):
    rows = generate_invalid_history(seed)
    intervals = [
        (k, start, end, end or END_OF_TIME) for k, start, end, _ in rows if k and start
    ]
    expected = [
        (k, start, end, other_start, other_end)
        for k, start, end, effective_end in intervals
        for other_k, other_start, other_end, other_effective_end in intervals
        if k == other_k and start < other_effective_end and other_start < effective_end
        if (start, effective_end) != (other_start, other_effective_end)
    ]
    history_df = table(spark, HISTORY_SCHEMA, rows)
    assert row_multiset(overlaps.overlapping_pairs(history_df, "k")) == row_multiset(
        expected
    )
    assert overlaps.count_overlaps(history_df, "k").first().pairs == len(expected)

    interval_counts = row_multiset(
        (k, start, effective_end) for k, start, _, effective_end in intervals
    )
    pair_counts = row_multiset(
        (k, start, end or END_OF_TIME) for k, start, end, *_ in expected
    )
    assert row_multiset(
        overlaps.overlapping_intervals(history_df, "k")
    ) == row_multiset(
        (
            k,
            start,
            None if effective_end == END_OF_TIME else effective_end,
            n,
            pair_counts[k, start, effective_end] // n,
        )
        for (k, start, effective_end), n in interval_counts.items()
        if pair_counts[k, start, effective_end]
    )


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("seed", [3, 4])
def test_lookup_finds_latest_covering_version(spark, seed):
    rows = generate_invalid_history(seed)
    facts = [
        (k, ts)
        for k in {*KEYS, "unknown"}
        for ts in [None, *map(hour, range(-2, 640, 2))]
    ]

    expected = []
    for key, ts in facts:
        candidates = [row for row in rows if key and row[0] == key and covers(row, ts)]
        latest = min(
            candidates,
            key=lambda v: (ts - v[1], v[3] is None, v[3]),
            default=(None,) * 4,
        )
        expected.append((key, ts, latest[1], latest[3]))

    duplicated_facts_df = table(spark, "k STRING, at TIMESTAMP_NTZ", facts + facts[:50])
    history_df = table(spark, HISTORY_SCHEMA, rows)
    result_df = point_in_time_lookup(
        duplicated_facts_df, history_df, "k", "at", ["price"]
    )
    assert row_multiset(result_df) == row_multiset(expected)


@pytest.mark.usefixtures("split_hot_keys")
def test_fully_overlapping_hot_key_avoids_quadratic_join(spark):
    """Materializing all 1.6 billion overlapping pairs would take too long for a test run."""
    size = 40_000
    midpoint = "TIMESTAMP_NTZ '2024-01-01'"
    nested_df = spark.range(1, size + 1).selectExpr(
        "'hot' AS k",
        f"timestampadd(SECOND, -id, {midpoint}) AS valid_from",
        f"timestampadd(SECOND, id, {midpoint}) AS valid_to",
        "id AS price",
    )
    assert overlaps.count_overlaps(nested_df, "k").first().pairs == size * (size - 1)

    facts_df = spark.range(size).selectExpr(
        "id", "'hot' AS k", f"timestampadd(SECOND, id, {midpoint}) AS at"
    )
    result_df = point_in_time_lookup(facts_df, nested_df, "k", "at", ["price"])
    assert result_df.filter("price = id + 1").count() == size


def test_reversed_intervals_are_counted_without_materializing_pairs(spark):
    """Each of the 3,000 reversed intervals and its duplicate lies inside every longer version."""
    size = 3000
    midpoint = "TIMESTAMP_NTZ '2024-01-01'"
    before = f"timestampadd(SECOND, -id, {midpoint})"
    after = f"timestampadd(SECOND, id, {midpoint})"
    nested_df = spark.range(1, size + 1).selectExpr("'hot'", before, after)
    reversed_df = spark.range(1, size + 1).selectExpr("'hot'", after, before)
    history_df = (
        nested_df.union(reversed_df)
        .union(reversed_df)
        .toDF("k", "valid_from", "valid_to")
    )
    assert overlaps.count_overlaps(history_df, "k").first().pairs == 3 * size * (
        size - 1
    )


def test_open_version_covers_max_timestamp(spark):
    versions = [("a", datetime(1900, 1, 1), None, 1), ("a", hour(0), hour(1), 2)]
    history_df = table(spark, HISTORY_SCHEMA, versions)
    facts_df = table(spark, "k STRING, at TIMESTAMP_NTZ", [("a", END_OF_TIME)])
    assert (
        point_in_time_lookup(facts_df, history_df, "k", "at", ["price"]).first().price
        == 1
    )


def test_fallback_to_older_version_skips_empty_levels(spark, monkeypatch):
    sorted_row_counts = []

    def running_totals_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return with_running_totals(df, *args, **kwargs)

    monkeypatch.setattr(
        "shelftrail.operators.point_in_time.with_running_totals", running_totals_spy
    )
    history_df = table(
        spark, HISTORY_SCHEMA, [("a", hour(0), None, 1), ("a", hour(1), hour(2), 2)]
    )
    facts_df = spark.range(5_000).selectExpr(
        "id", "'a' AS k", f"TIMESTAMP_NTZ '{hour(3)}' AS at"
    )
    result_df = point_in_time_lookup(facts_df, history_df, "k", "at", ["price"])
    assert row_multiset(result_df.select("price")) == {(1,): 5_000}
    assert sorted_row_counts == [5_002, 5_002]


def test_daily_key_counts_deduplicates_keys(spark):
    rows = generate_invalid_history(5)
    expected = []
    for day in range(2, 20):
        active_rows = [row for row in rows if row[0] and covers(row, hour(24 * day))]
        cheap_rows = [row for row in active_rows if row[3] == 1]
        expected.append(
            (
                hour(24 * day).date(),
                *[len({r[0] for r in v}) for v in (active_rows, cheap_rows)],
            )
        )

    measures = {"listed": lit(True), "cheap": col("price") == 1}
    history_df = table(spark, HISTORY_SCHEMA, rows)
    result_df = series.daily_key_counts(
        history_df, "k", date(2024, 1, 3), date(2024, 1, 21), measures
    )
    assert row_multiset(result_df) == row_multiset(expected)
