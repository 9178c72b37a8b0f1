"""Column functions on hand-picked values. Malformed texts are made up for the tests."""

import hashlib
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from shelftrail import functions
from shelftrail.functions.columns import create_literal_df, timestamp_sql
from shelftrail.functions.keys import NULL_PLACEHOLDER
from tests.support import row_multiset, evaluate


def assert_maps(spark, expression, expected, schema="v STRING"):
    assert (
        dict(zip(expected, evaluate(spark, expression, schema, expected))) == expected
    )


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_parse_price(spark):
    valid_cases = {
        "$1,299.005": "1299.01",
        "-5.00": "5",
        ".5": "0.5",
        "7.": "7",
        "1.299,50": "1.30",
        "10 - 20": "1020",
        "１２.50": "0.5",
        "0" * 60 + "1.004" + "9" * 60: "1",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid_inputs = [None, "", ".", "1.2.3", "N/A", "9" * 17, "9999999999999999.995"]
    expected = {text: Decimal(price) for text, price in valid_cases.items()}
    assert_maps(
        spark, functions.parse_price("v"), expected | dict.fromkeys(invalid_inputs)
    )


def test_parse_number(spark):
    valid_cases = {
        " 12 ": 12,
        "2.5": 3,
        "-2.5": -3,
        "+.5": 1,
        "0.49999999999999999999": 0,
        "7.": 7,
        "1.5E3": 1500,
        "0e99": 0,
        "1e-999999999": 0,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid_inputs = [
        None,
        "",
        "\t1",
        "1\n",
        "1d",
        "NaN",
        "１",
        "1e999999999",
        str(2**63),
        "SKU-1",
    ]
    assert_maps(
        spark, functions.parse_number("v"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_timestamp_accepts_only_complete_iso_formats(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-02T03:04:05.9999999Z": datetime(2024, 1, 2, 3, 4, 5, 999999),
        "2024-01-02T03:04:05.5-05:00": datetime(2024, 1, 2, 3, 4, 5, 500000),
    }
    invalid_inputs = [
        None,
        "2024",
        "2024-1-2",
        "2023-02-29",
        "0000-01-01",
        "2024-01-02\n",
        "2024-01-02Z",
        "2024-01-02 03:04",
        "2024-01-02 24:00:00",
        "2024-01-02 23:59:60",
        "2024-01-02 03:04:05.",
        "01/02/2024",
        "1700000000",
    ]
    assert_maps(
        spark,
        functions.parse_timestamp("v"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_timestamp_with_additional_formats(spark):
    parsed = functions.parse_timestamp("v", ["MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy"], True)
    valid_cases = {
        "03/10/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        "12/14/2021": datetime(2021, 12, 14),
        "9999999999": datetime(2286, 11, 20, 17, 46, 39),
    }
    invalid_inputs = [
        "02/30/2024",
        "1/2/2024",
        "01/02/2024 24:00:00",
        "01/02/2024 ",
        "170000000",
    ]
    assert_maps(spark, parsed, valid_cases | dict.fromkeys(invalid_inputs))


def test_natural_key_uses_first_non_empty_identifier(spark):
    rows = [("p", "s"), ("", "s"), (None, "s"), (" ", "s"), ("", None)]
    keys = evaluate(spark, functions.natural_key("a", "b"), "a STRING, b STRING", rows)
    assert keys == ["p", "s", "s", " ", None]


@pytest.mark.parametrize(
    ("key", "options", "hashed"),
    [
        (functions.concat_key, {}, ["é1", "1", "1"]),
        (functions.surrogate_key, {}, ["é-1", "-1", f"{NULL_PLACEHOLDER}-1"]),
        (functions.surrogate_key, {"nulls_as_empty": True}, ["é-1", "-1", "-1"]),
    ],
)
def test_hashed_keys(spark, key, options, hashed):
    rows = [("é", 1), ("", 1), (None, 1)]
    keys = evaluate(spark, key(["a", "b"], **options), "a STRING, b INT", rows)
    assert keys == [md5(text) for text in hashed]


def test_content_digest_is_deterministic_and_unique_per_distinct_row(spark):
    values = [None, "", ":", "a", "a:", ":a", "-1", "1:a", "0:"]
    rows = [(first, second) for first in values for second in values]
    digests = evaluate(
        spark, functions.content_digest(["a", "b"]), "a STRING, b STRING", rows * 2
    )
    assert len(set(digests)) == len(rows)


def test_timestamp_text_is_fixed_width_and_ignores_dst(spark):
    expected = {
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000000",
        datetime(2024, 1, 2, 3, 4, 5, 600): "2024-01-02 03:04:05.000600",
        datetime(999, 1, 2): "0999-01-02 00:00:00.000000",
    }
    assert_maps(spark, functions.timestamp_text("v"), expected, "v TIMESTAMP_NTZ")


def test_create_literal_df_preserves_values_and_types(spark):
    schema = "text STRING, n BIGINT, at TIMESTAMP_NTZ"
    rows = [
        ("it's \\n\n", 2**62, datetime(2024, 3, 10, 2, 30, 0, 1)),
        (None, None, None),
    ]
    assert row_multiset(create_literal_df(spark, schema, rows)) == row_multiset(rows)
    assert create_literal_df(spark, schema).isEmpty()
    assert (
        create_literal_df(spark, schema).dtypes
        == create_literal_df(spark, schema, rows).dtypes
    )


def test_safe_arithmetic(spark):
    schema = "a INT, b INT"
    rows = [(6, 4), (None, 2), (6, 0), (None, None)]
    assert evaluate(spark, functions.safe_add(["a", "b"]), schema, rows) == [
        10,
        2,
        6,
        0,
    ]
    assert evaluate(spark, functions.safe_subtract(["a", "b"]), schema, rows) == [
        2,
        -2,
        6,
        0,
    ]
    assert evaluate(spark, functions.safe_divide("a", "b"), schema, rows) == [
        1.5,
        None,
        None,
        None,
    ]


def test_width_bucket_lower_bounds_are_inclusive(spark):
    edges = {Decimal(10 + 25 * n): n + 1 for n in range(21)}
    below_edges = {edge - Decimal("0.01"): bucket - 1 for edge, bucket in edges.items()}
    bucket = functions.width_bucket("v", 10, 510, 20)
    assert_maps(spark, bucket, edges | below_edges | {None: None}, "v DECIMAL(18,2)")


def test_haversine(spark):
    half_circumference = math.pi * 3961
    expected_miles = {
        (0.0, 0.0, 90.0, 0.0): half_circumference / 2,
        (12.3, 45.6, 12.3, 45.6): 0,
        (8.0, 0.0, -8.0, 180.0): half_circumference,
        (100.0, 0.0, 80.0, 180.0): 0,
        (None, 0.0, 0.0, 0.0): None,
        (0.0, math.nan, 0.0, 0.0): None,
        (0.0, 0.0, math.inf, -math.inf): None,
    }
    schema = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    miles = evaluate(spark, functions.haversine(*"abcd"), schema, expected_miles)
    assert miles == pytest.approx(list(expected_miles.values()), abs=1e-3)
    kilometres = evaluate(
        spark, functions.haversine(*"cdab", unit="km"), schema, expected_miles
    )
    assert kilometres[0] == pytest.approx(miles[0] * 1.60934)


@pytest.mark.parametrize(
    ("url", "host", "path", "parameter"),
    [
        ("https://shop.example:81/a/b/?id=1&id=2", "shop.example:81", "a/b/", "1"),
        ("shop.example/a#top", "shop.example", "a#top", None),
        ("shop.example?uid=41#top", "shop.example", "", "41#top"),
        ("http://shop.example", "shop.example", "shop.example", None),
        ("android-app://m.example/?id=&x=1", "m.example", "/m.example/", None),
        ("", "", "", None),
        (None, None, None, None),
    ],
)
def test_url_parts(spark, url, host, path, parameter):
    assert_maps(spark, functions.url_host("v"), {url: host})
    assert_maps(spark, functions.url_path("v"), {url: path})
    assert_maps(spark, functions.url_parameter("v", "id"), {url: parameter})


def test_slugify(spark):
    expected = {
        "A - B": "a_b",
        "3M!": "_3m",
        "!3": "_3",
        "É": "",
        "É": "e",
        " a": "_a",
        None: "",
    }
    assert_maps(spark, functions.slugify("v"), expected)


def test_normalize_case_uses_unicode_case_mapping(spark):
    assert_maps(spark, functions.normalize_case("v", "upper"), {"ßi": "SSI", "": None})
    assert_maps(spark, functions.normalize_case("v", "lower"), {"ÉI": "éi", None: None})


@pytest.mark.parametrize(
    ("unit", "boundaries"),
    [
        ("year", 1),
        ("quarter", 1),
        ("month", 1),
        ("week", 1),
        ("day", 1),
        ("hour", 2),
        ("minute", 61),
        ("second", 3601),
        ("microsecond", 3_600_000_001),
    ],
)
@pytest.mark.parametrize("year_ending_on_sunday", [1967, 2023])
def test_intervals_between_counts_boundaries(
    spark, unit, boundaries, year_ending_on_sunday
):
    start = datetime(year_ending_on_sunday, 12, 31, 23, 59, 59, 999999)
    end = datetime(year_ending_on_sunday + 1, 1, 1, 1)
    rows = [(start, end), (end, start), (end, end), (None, end)]
    expression = functions.intervals_between("a", "b", unit)
    counts = evaluate(spark, expression, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", rows)
    assert counts == [boundaries, -boundaries, 0, None]


def test_shift_time_preserves_type_and_clamps_to_month_end(spark):
    month_later = functions.shift_time("v", "month", 1)
    assert_maps(spark, month_later, {date(2024, 1, 31): date(2024, 2, 29)}, "v DATE")
    timestamp = datetime(2024, 3, 10, 1, 30)
    for unit, offset, expected in [
        ("hour", 1, datetime(2024, 3, 10, 2, 30)),
        ("week", -1, datetime(2024, 3, 3, 1, 30)),
        ("quarter", 1, datetime(2024, 6, 10, 1, 30)),
    ]:
        expression = functions.shift_time("v", unit, offset)
        assert_maps(spark, expression, {timestamp: expected}, "v TIMESTAMP_NTZ")


@pytest.mark.parametrize(
    "misuse",
    [
        lambda: functions.haversine(*"abcd", unit="furlong"),
        lambda: functions.shift_time("v", "fortnight", 1),
        lambda: functions.normalize_case("v", "title"),
        lambda: functions.safe_add("ab"),
        lambda: functions.surrogate_key([]),
        lambda: timestamp_sql(datetime(2024, 1, 1, tzinfo=UTC)),
    ],
)
def test_invalid_arguments_raise_value_error(spark, misuse):
    with pytest.raises(ValueError):
        misuse()
