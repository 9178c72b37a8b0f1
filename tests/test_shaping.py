"""Tests for the options and edge cases of schema-agnostic operators."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelftrail.operators import reshape, selection, series
from shelftrail.operators.cleaning import blank_to_null
from tests.support import row_multiset, explain_plan, settings, table


@pytest.fixture
def shirts(spark):
    rows = [
        ("S", "red", 1),
        ("S", "blue's", 2),
        ("S", "red", 1),
        ("M", "red", 4),
        ("L", None, 8),
    ]
    return table(spark, "size STRING, color STRING, n INT", rows)


def test_star_selects_and_renames_one_side_of_a_join(spark, shirts):
    sizes = table(spark, "size STRING, `width.cm` INT, note STRING", [("M", 50, "")])
    joined = shirts.alias("a").join(sizes.alias("b"), expr("a.size = b.size"))
    selected = joined.select(
        *selection.star(sizes, ["NOTE", "absent"], "b_", "_x", alias="b")
    )
    assert selected.first().asDict() == {"b_size_x": "M", "b_width.cm_x": 50}


def test_blank_to_null_preserves_spaces_and_other_columns(spark):
    df = table(spark, "`a.b` STRING, c STRING, d STRING, n INT", [("", "", " ", 0)])
    assert row_multiset(blank_to_null(df)) == row_multiset([(None, None, " ", 0)])
    assert row_multiset(blank_to_null(df, ["c"])) == row_multiset([("", None, " ", 0)])


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize(("most", "is_broadcast"), [(2, True), (1, False)])
def test_distinct_rows_broadcasts_duplicate_fingerprints_only_within_limit(
    spark, monkeypatch, most, is_broadcast
):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, None),
        (None, None),
        (None, ""),
        (2, "a"),
    ]
    monkeypatch.setattr(selection, "MAX_BROADCAST_FINGERPRINTS", most)
    distinct = selection.distinct_rows(
        table(spark, "id INT, text STRING", rows), ["id"]
    )
    assert ("Broadcast" in explain_plan(distinct)) == is_broadcast
    assert row_multiset(distinct) == row_multiset(set(rows))


@pytest.mark.parametrize("rows", [0, 2, 4, 5, 9])
def test_preview_breaks_ties_and_sorts_nulls_last(shirts, rows):
    preview_df = selection.preview(shirts, rows, order_by=["color"])
    assert row_multiset(preview_df.select("n", "total_rows")) == row_multiset(
        (n, 5) for n in [2, 4, 1, 1, 8][:rows]
    )


def test_single_value_uses_default_only_for_empty_input(spark, shirts):
    def collect_values(rows):
        result = selection.with_single_value(
            shirts, table(spark, "v INT", rows), "v", default=-1
        )
        return {row.v for row in result.collect()}

    assert [collect_values([(7,)]), collect_values([(None,)]), collect_values([])] == [
        {7},
        {None},
        {-1},
    ]


def test_column_values_can_be_ranked_filtered_and_limited(shirts):
    def collect_values(**options):
        return [
            row.value
            for row in selection.column_values(shirts, "color", **options).collect()
        ]

    assert collect_values() == ["red", "blue's", None]
    assert collect_values(rank_by=F.sum("n"), max_records=2) == [None, "red"]
    assert collect_values(where="size = 'S'", descending=False) == ["blue's", "red"]


def test_pivot_counts_with_zero_for_empty_cells(shirts):
    pivoted = reshape.pivot(
        shirts, ["size"], "color", ["red", "blue's"], suffix=" n", slug=True
    )
    assert pivoted.columns == ["size", "red_n", "blues_n"]
    assert row_multiset(pivoted) == row_multiset(
        [("S", 2, 1), ("M", 1, 0), ("L", 0, 0)]
    )


def test_pivot_with_custom_comparison_and_distinct_sums(shirts):
    pivoted = reshape.pivot(
        shirts, [], "n", [2, 8], cmp="<", then_value=col("n"), distinct=True
    )
    assert pivoted.first().asDict() == {"2": 1, "8": 7}


def test_dynamic_pivot_avoids_column_name_collisions(spark):
    values = ["a b"] * 3 + ["A-B"] * 2 + ["g", "?", None]
    df = table(spark, "g INT, v STRING", [(0, value) for value in values])
    pivoted = reshape.pivot_dynamic(df, ["g"], "v")
    assert pivoted.first().asDict() == {"g": 0, "a_b": 3, "a_b_2": 2, "_": 1, "g_2": 1}
    with settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(ValueError):
        reshape.pivot_dynamic(df, ["g"], "v")


def test_unpivot_keeps_nulls_and_casts(shirts):
    unpivoted = reshape.unpivot(
        shirts.filter("size = 'L'"), ["size"], field_name="f", value_name="v"
    )
    assert unpivoted.columns == ["size", "f", "v"]
    assert row_multiset(unpivoted) == row_multiset(
        [("L", "color", None), ("L", "n", "8")]
    )


def test_union_matches_columns_case_insensitively_and_keeps_first_type(spark):
    tables = {
        "old": table(spark, "id INT, code STRING", [(1, "pi"), (9, "e")]),
        "new": table(spark, "CODE INT, ID INT, color STRING", [(7, 2, "red")]),
    }
    unioned = reshape.union_relations(tables, where="id < 9")
    assert unioned.columns == ["source_relation", "id", "code", "color"]
    assert row_multiset(unioned) == row_multiset(
        [("old", 1, "pi", None), ("new", 2, "7", "red")]
    )

    projected = reshape.union_relations(
        tables,
        exclude=["Code", "color"],
        column_override={"Id": "double"},
        source_column=None,
    )
    assert projected.dtypes == [("id", "double")]
    for options in ({"include": ["id"], "exclude": ["code"]}, {"include": ["absent"]}):
        with pytest.raises(ValueError):
            reshape.union_relations(tables, **options)


def test_series_includes_end_and_date_spine_excludes_end(spark):
    assert row_multiset(series.generate_series(spark, 3)) == row_multiset(
        [(1,), (2,), (3,)]
    )
    months = series.date_spine(spark, "month", date(2024, 1, 31), date(2024, 4, 1))
    assert months.dtypes == [("date_month", "date")]
    assert row_multiset(months) == row_multiset(
        [(date(2024, 1, 31),), (date(2024, 2, 29),), (date(2024, 3, 31),)]
    )
    hours = series.date_spine(
        spark, "hour", date(2024, 3, 10), datetime(2024, 3, 10, 4)
    )
    assert row_multiset(hours) == row_multiset(
        (datetime(2024, 3, 10, hour),) for hour in range(4)
    )
    with pytest.raises(ValueError):
        series.date_spine(spark, "day", date(2024, 1, 1), date(2024, 1, 1))
