"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import datetime

import pytest

from shelftrail.model import PRODUCT
from shelftrail.operators import dimensions, history, sequences
from shelftrail.quality.groups import check_at_least_one
from shelftrail.queries import analysis, checks, shaping
from shelftrail.queries.common import RUN_TIME, read_staged_products
from shelftrail.sources.declared import read_source
from tests.support import explain_plan


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", explain_plan(df)))


def test_cleaning_uses_single_codegen_stage(spark, folder):
    assert set(
        re.findall(r"\*\((\d+)\)", explain_plan(read_staged_products(spark, folder)))
    ) == {"1"}


@pytest.mark.parametrize(
    "build",
    [
        lambda scrapes: dimensions.scd2_window(scrapes, PRODUCT, RUN_TIME),
        lambda scrapes: dimensions.scd2_contiguous(scrapes, PRODUCT, RUN_TIME),
        lambda scrapes: dimensions.collapse_unchanged_versions(scrapes, PRODUCT),
        lambda scrapes: history.snapshot_init(scrapes, PRODUCT),
    ],
)
def test_building_versions_uses_single_shuffle(spark, folder, build):
    assert count_shuffles(build(read_staged_products(spark, folder))) == 1


@pytest.mark.parametrize(
    "query",
    [
        checks.check_equality,
        checks.check_equal_rowcount,
        checks.check_cardinality_equality,
        checks.check_not_constant,
        analysis.year_over_year_prices,
    ],
)
def test_comparisons_use_single_shuffle_and_no_join(spark, folder, query):
    df = query(spark, folder)
    assert count_shuffles(df) == 1 and "Join" not in explain_plan(df)


@pytest.mark.usefixtures("split_hot_keys")
def test_slicing_a_hot_key_adds_no_scan_and_no_shuffle(spark):
    events = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS k", "id AS at")
    sliced = sequences.neighbor_times(events, "k", "at")
    assert "_slice" in explain_plan(sliced)
    assert (count_shuffles(sliced), explain_plan(sliced).count("Range (")) == (1, 1)


def test_days_are_aggregated_before_the_shuffle(spark, folder):
    first_stage = explain_plan(checks.check_sequential_days(spark, folder)).split(
        "Exchange "
    )[-1]
    assert "HashAggregate" in first_stage


def test_ungrouped_at_least_one_short_circuits_on_non_null_value(spark, folder):
    violations = check_at_least_one(read_staged_products(spark, folder), "gtin13")
    assert violations.columns == ["row_count"] and violations.isEmpty()
    assert "FileScan" not in explain_plan(violations)


def test_duplicates_are_dropped_before_the_shuffle(spark, folder):
    before_shuffle = explain_plan(shaping.deduplicate(spark, folder)).split(
        "Exchange "
    )[1]
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_as_of_filter_is_pushed_down_to_scan(spark, folder):
    versions = read_source(spark, folder, "product_snapshot")
    as_of_df = history.state_as_of(versions, datetime(2023, 12, 31))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(valid_from", explain_plan(as_of_df)
    )


@pytest.mark.parametrize(
    "query",
    [analysis.neighbor_times, checks.check_at_least_one, shaping.pivot_availability],
)
def test_unused_description_column_is_pruned(spark, folder, query):
    assert "description" not in explain_plan(query(spark, folder))


@pytest.mark.parametrize(
    "query", [checks.check_sequential_values, checks.check_exclusive_ranges]
)
def test_global_ordering_checks_avoid_single_partition_sort(spark, folder, query):
    plan = explain_plan(query(spark, folder))
    assert "SinglePartition" not in plan
    assert "from_json" not in plan


@pytest.mark.usefixtures("split_hot_keys")
def test_hot_paths_use_no_python_udfs_and_only_equi_joins(spark, folder):
    scrapes = read_staged_products(spark, folder)
    snapshot = read_source(spark, folder, "product_snapshot")
    for df in (
        dimensions.collapse_unchanged_versions(scrapes, PRODUCT),
        history.snapshot_merge(snapshot, scrapes, PRODUCT),
        analysis.point_in_time_lookup(spark, folder),
        checks.check_no_overlaps(spark, folder),
        shaping.with_single_value(spark, folder),
    ):
        assert not re.search("Python|CartesianProduct|NestedLoop", explain_plan(df))
