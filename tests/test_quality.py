"""Tests for data quality check options on passing and failing rows, and for check suites."""

import operator
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from shelftrail.quality import groups, ordering, rows, tables
from shelftrail.quality.suite import RULES, Check, load_checks, run_checks
from shelftrail.queries.checks import check_misread_prices
from shelftrail.sources.declared import source_path
from tests.feeds import make_raw_row, make_raw_df
from tests.support import row_multiset, table


def make_values_df(spark, *values, kind="INT"):
    return table(spark, f"v {kind}", [(value,) for value in values])


def collect_first_column(df):
    return sorted(row[0] for row in df.collect())


def test_accepted_range(spark):
    df = make_values_df(spark, None, -1, 0, 5, 6)
    assert collect_first_column(rows.check_accepted_range(df, "v", 0, 5)) == [-1, 6]
    assert collect_first_column(
        rows.check_accepted_range(df, "v", 0, 5, inclusive=False)
    ) == [-1, 0, 5, 6]
    assert collect_first_column(
        rows.check_accepted_range(df, "v", max_value="2 + 3")
    ) == [6]
    assert rows.check_accepted_range(df, "v").isEmpty()


def test_only_spaces_are_trimmed(spark):
    df = make_values_df(spark, None, "", "  ", "\t", " ", "a", kind="STRING")
    assert collect_first_column(rows.check_not_empty_string(df, "v")) == ["", "  "]
    assert collect_first_column(
        rows.check_not_empty_string(df, "v", trim_whitespace=False)
    ) == [""]


def test_nulls_count_as_duplicates_only_in_unique_combination(spark):
    df = make_values_df(spark, None, None, 1, 1, 2)
    assert row_multiset(groups.check_unique(df, "v")) == row_multiset([(1, 2)])
    assert row_multiset(groups.check_unique_combination(df, ["v"])) == row_multiset(
        [(1, 2), (None, 2)]
    )


@pytest.mark.parametrize(
    ("values", "lacks_a_value", "is_constant", "is_half_filled"),
    [
        ((), True, False, True),
        ((None,), True, False, False),
        ((None, 1), False, True, True),
        ((1, 2), False, False, False),
    ],
)
def test_ungrouped_aggregate_checks(
    spark, values, lacks_a_value, is_constant, is_half_filled
):
    df = make_values_df(spark, *values)
    assert groups.check_at_least_one(df, "v").count() == lacks_a_value
    assert groups.check_not_constant(df, "v").count() == is_constant
    assert (
        groups.check_not_null_proportion(df, "v", 0.5, 0.5).isEmpty() == is_half_filled
    )


def test_recency_by_time_or_by_date(spark):
    df = make_values_df(spark, datetime(2024, 1, 1, 9), None, kind="TIMESTAMP_NTZ")
    run_time = datetime(2024, 1, 2, 12)
    stale = groups.check_recency(df, "v", "day", 1, run_time)
    assert row_multiset(stale) == row_multiset(
        [(datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 12))]
    )
    assert groups.check_recency(
        df, "v", "day", 1, run_time, ignore_time_component=True
    ).isEmpty()
    assert groups.check_recency(df, "v", "hour", 27, run_time).isEmpty()


def test_strict_row_counts_match_null_keys_and_count_missing_groups_as_zero(spark):
    a = make_values_df(spark, None, None, 1, 2)
    b = make_values_df(spark, None, 1, 1, 1)
    assert row_multiset(tables.check_equal_rowcount(a, b, ["v"])) == row_multiset(
        [
            (None, None, 2, None, None),
            (None, None, None, 1, None),
            (1, 1, 1, 3, 2),
            (2, None, 1, None, None),
        ]
    )
    assert row_multiset(
        tables.check_fewer_rows_than(a, b, ["v"], strict=True)
    ) == row_multiset([(None, None, 2, 1, 1), (1, 1, 1, 3, 0), (2, None, 1, 0, 1)])
    assert row_multiset(tables.check_fewer_rows_than(a, b)) == row_multiset([(4, 4, 1)])
    assert row_multiset(
        tables.check_equal_rowcount(a, make_values_df(spark))
    ) == row_multiset([(4, None, None)])
    assert row_multiset(
        tables.check_equal_rowcount(a, make_values_df(spark), strict=True)
    ) == row_multiset([(4, 0, 4)])


def test_equality_with_precision_and_column_selection(spark):
    schema = "x DOUBLE, d DECIMAL(9,7), note STRING"
    a = table(spark, schema, [(1.0000001, Decimal("2.0000001"), "a")] * 2)
    b = table(spark, schema, [(1.0, Decimal(2), "b")]).select("note", "d", "x")
    assert tables.check_equality(a, b, exclude_columns=["NOTE"], precision=4).isEmpty()
    assert tables.check_equality(a, b, precision=4).count() == 2
    for column in ("x", "d"):
        differences = tables.check_equality(a, b, [column], precision=8)
        assert collect_first_column(differences) == ["a_minus_b", "b_minus_a"]
    with pytest.raises(ValueError, match="note"):
        tables.check_equality(a, b.drop("note"))
    with pytest.raises(ValueError, match="not both"):
        tables.check_equality(a, b, ["x"], ["d"])


def test_large_floats_differ_unless_whole_digits_are_limited(spark):
    a = make_values_df(spark, 1e21, float("inf"), kind="DOUBLE")
    b = make_values_df(spark, 5e21, kind="DOUBLE")
    assert row_multiset(tables.check_equality(a, b, precision=4)) == row_multiset(
        [("a_minus_b", 1e21), ("a_minus_b", float("inf")), ("b_minus_a", 5e21)]
    )
    assert tables.check_equality(a, b, precision=4, whole_digits=20).isEmpty()


def test_sequential_values_with_custom_intervals(spark):
    numeric_violations = ordering.check_sequential_values(
        make_values_df(spark, 2, 4, 4, 4, 7, 9, None), "v", 2
    )
    assert row_multiset(numeric_violations) == row_multiset([(4, 4), (4, 4), (7, 4)])
    hours = make_values_df(
        spark, *[datetime(2024, 3, 10, h) for h in (1, 2, 3, 5)], kind="TIMESTAMP_NTZ"
    )
    hourly_violations = ordering.check_sequential_values(hours, "v", datepart="hour")
    assert collect_first_column(hourly_violations) == [datetime(2024, 3, 10, 5)]


@pytest.mark.parametrize("zero_length", [False, True])
@pytest.mark.parametrize(
    ("gaps", "meets"),
    [("allowed", operator.le), ("not_allowed", operator.eq), ("required", operator.lt)],
)
def test_exclusive_ranges_match_reference_implementation(
    spark, gaps, meets, zero_length
):
    rng = random.Random(1)
    ranges = [(low, low + rng.randint(-1, 3)) for low in rng.choices(range(400), k=200)]
    ranges += [(9, 9)] * 80 + [(None, 1), (None, None), (5, None), (999, 1000)]
    ranges.sort(key=lambda bounds: [(bound is None, bound) for bound in bounds])

    expected = []
    for next_index, (low, high) in enumerate(ranges, start=1):
        next_low = ranges[next_index][0] if next_index < len(ranges) else None
        is_valid = None not in (low, high) and (
            low < high or (zero_length and low == high)
        )
        if not (is_valid and next_low is not None and meets(high, next_low)):
            expected.append((low, high, next_low))

    df = table(spark, "low INT, high INT", ranges)
    actual = ordering.check_exclusive_ranges(df, "low", "high", (), gaps, zero_length)
    assert row_multiset(actual) == row_multiset(expected)


def test_misread_prices_flags_parse_errors_but_not_harmless_formatting(spark, tmp_path):
    misread = {
        **dict.fromkeys(
            ["-$5", "- 5.00", "\N{MINUS SIGN}5.00", "5.00-", "-US$5"], "minus_sign"
        ),
        "($5.00)": "minus_sign",
        "Rs. 499": "other_amount",
        "5k": "not_an_amount",
        "50¢": "not_an_amount",
        "€2.449,90": "decimal_comma",
        "15 - 40": "several_numbers",
        "1e3": "several_numbers",
        "１２.50": "foreign_digits",
    }
    passing_prices = [
        "$1,299.00",
        " 9.99 each",
        "Sale - $5",
        ".5",
        "1.2.3",
        "N/A",
        None,
    ]
    passing_prices += ["1 299.00", "US$5", "12.50 EUR", "1,00,000"]
    raw = make_raw_df(
        spark, [make_raw_row(price=text) for text in (*misread, *passing_prices)]
    )
    raw.write.parquet(source_path(tmp_path, "raw_products"))
    actual = check_misread_prices(spark, str(tmp_path))
    assert row_multiset(actual.select("price_text", "reason")) == row_multiset(
        misread.items()
    )


SINGLE_TABLE_RULE_CASES = {
    "not_null": ({"column": "v"}, 1),
    "accepted_range": ({"column": "v", "max_value": 2}, 1),
    "expression": ({"expression": "> 1", "column": "v"}, 2),
    "not_empty_string": ({"column": "k"}, 1),
    "columns_equal": ({"actual": "valid_from", "expected": "valid_to"}, 3),
    "misread_prices": ({"column": "k"}, 0),
    "accepted_values": ({"column": "v", "values": [5]}, 1),
    "not_accepted_values": ({"column": "v", "values": [1, 5, 7]}, 2),
    "unique": ({"column": "v"}, 1),
    "unique_combination": ({"columns": ["k", "valid_from"]}, 0),
    "single_current": ({"key": "k"}, 1),
    "at_least_one": ({"column": "v", "group_by": ["k"]}, 1),
    "not_constant": ({"column": "k", "group_by": ["k"]}, 2),
    "not_null_proportion": ({"column": "v", "at_least": 0.8}, 1),
    "recency": ({"field": "valid_from", "datepart": "week", "interval": 1}, 1),
    "no_overlaps": ({"key": "k"}, 2),
    "sequential_values": ({"column": "v"}, 2),
    "exclusive_ranges": (
        {"lower": "valid_from", "upper": "valid_to", "partition_by": ["k"]},
        2,
    ),
}
TWO_TABLE_RULE_CASES = {
    "relationships": ({"column": "v", "field": "v"}, 1),
    "cardinality_equality": ({"column": "v", "field": "v"}, 4),
    "equal_rowcount": ({}, 3),
    "fewer_rows_than": ({"group_by": ["v"]}, 1),
    "equality": ({"compare_columns": ["v"]}, 4),
}


@pytest.fixture
def models(spark):
    days = [date(2024, 1, day) for day in range(1, 6)]
    schema = "k STRING, v INT, valid_from DATE, valid_to DATE, is_current BOOLEAN"
    versions = [
        ("a", 1, days[0], days[2], False),
        ("a", 1, days[1], days[3], False),
        ("a", 5, days[3], None, True),
        ("", None, days[0], days[4], False),
    ]
    return {"t": table(spark, schema, versions), "other": make_values_df(spark, 1)}


@pytest.mark.parametrize("storing", [False, True])
def test_suite_counts_failures_for_every_rule(spark, models, database, storing):
    rules = SINGLE_TABLE_RULE_CASES | TWO_TABLE_RULE_CASES
    assert set(rules) == set(RULES)
    checks = [
        Check(
            rule,
            "t",
            rule,
            options,
            compare_to=None if rule in SINGLE_TABLE_RULE_CASES else "other",
        )
        for rule, (options, _) in rules.items()
    ]
    report = run_checks(
        spark, models, checks, datetime(2024, 2, 1), database if storing else None
    )
    assert row_multiset(report) == row_multiset(
        (rule, n, n > 0, n > 0) for rule, (_, n) in rules.items()
    )
    assert set(database.tables()) == {f"violations.{rule}" for rule in rules if storing}
    if storing:
        assert database.read("violations.accepted_range").first().v == 5


def test_overlap_violations_are_stored_per_version_not_per_pair(spark, database):
    nested_ranges = spark.range(1, 3_001).selectExpr(
        "'hot' AS k",
        "DATE '2024-01-01' - int(id) AS valid_from",
        "DATE '2024-01-01' + int(id) AS valid_to",
    )
    check = Check("apart", "t", "no_overlaps", {"key": "k"})
    assert (
        run_checks(spark, {"t": nested_ranges}, [check], store=database)
        .first()
        .failures
        == 8_997_000
    )
    assert row_multiset(database.read("violations.apart").select("partners")) == {
        (2_999,): 3_000
    }


def test_filters_and_thresholds_are_loaded_from_config(spark, models):
    checks = load_checks("""
        [defaults]
        table = "t"
        rule = "expression"
        options = { expression = "v > 9" }
        error_if = "> 2"

        [checks.all_rows]

        [checks.current_rows]
        where = "is_current"

        [checks.must_find_three]
        warn_if = "!= 3"
        error_if = "< 1"
        """)
    assert row_multiset(run_checks(spark, models, checks)) == row_multiset(
        [
            ("all_rows", 3, True, True),
            ("current_rows", 1, True, False),
            ("must_find_three", 3, False, False),
        ]
    )


def test_rules_can_check_derived_columns(spark, models):
    bounds = {"lower": "valid_from", "upper": "until"}
    derived_columns = {"until": "coalesce(valid_to, DATE '9999-12-31')"}
    checks = [
        Check(
            "has_length",
            "t",
            "exclusive_ranges",
            bounds,
            derived_columns,
            where="is_current",
        ),
        Check(
            "is_named", "t", "not_null", {"column": "name"}, {"name": "nullif(k, '')"}
        ),
    ]
    failures = run_checks(spark, models, checks).select("check_name", "failures")
    assert row_multiset(failures) == row_multiset([("has_length", 0), ("is_named", 1)])


def test_check_exception_is_reported_as_error_without_stopping_suite(spark, models):
    checks = [
        Check("misspelt", "t", "not_null", {"column": "absent"}),
        Check("divides_by_zero", "t", "expression", {"expression": "1 / (v - 1) > 0"}),
        Check("sound", "t", "not_null", {"column": "k"}),
    ]
    assert row_multiset(
        run_checks(spark, models, checks).drop("should_warn")
    ) == row_multiset(
        [("misspelt", None, True), ("divides_by_zero", None, True), ("sound", 0, False)]
    )


def test_unknown_rules_and_duplicate_names_are_rejected(spark, models):
    with pytest.raises(ValueError, match="is none of"):
        Check("typo", "t", "not_nul")
    with pytest.raises(ValueError, match="several checks"):
        run_checks(
            spark, models, [Check("twice", "t", "not_null", {"column": "k"})] * 2
        )


def test_an_unreadable_table_fails_only_its_own_checks(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "part.parquet").write_text("not a Parquet file")
    corrupt_df = spark.read.schema("id INT").parquet(str(tmp_path))
    models = {"sound": spark.range(3), "damaged": corrupt_df}
    checks = [
        Check(f"{name}_{rule}", name, rule, {"column": "id"})
        for name in models
        for rule in ("not_null", "unique")
    ]
    assert row_multiset(
        run_checks(spark, models, checks).drop("should_warn")
    ) == row_multiset(
        [
            ("sound_not_null", 0, False),
            ("sound_unique", 0, False),
            ("damaged_not_null", None, True),
            ("damaged_unique", None, True),
        ]
    )


@pytest.mark.parametrize(
    ("rule", "settings", "complaint"),
    [
        ("not_null", {}, "column"),
        ("accepted_range", {"options": {"column": "n", "minimum": 0}}, "minimum"),
        ("equal_rowcount", {}, "compare_to"),
        ("unique", {"options": {"column": "n"}, "compare_to": "other"}, "compare_to"),
    ],
)
def test_misconfigured_check_is_rejected_on_construction(rule, settings, complaint):
    with pytest.raises(ValueError, match=f"mistaken: .*{complaint}"):
        Check("mistaken", "t", rule, **settings)
