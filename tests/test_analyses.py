"""Test the analysis queries on small synthetic inputs against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from shelftrail.model import FEED_TEXT_COLUMNS
from shelftrail.queries import analysis, history, shaping, values
from shelftrail.sources.declared import SCHEMAS, source_path
from tests.feeds import make_raw_row, make_raw_df
from tests.support import row_multiset, table

DAY = {n: date(2024, 1, n) for n in range(1, 10)}
TIMESTAMP = {n: datetime(2024, 1, n) for n in range(1, 10)}


def make_scrape_row(key, scrape_day, delivery_day=9, index=0, **fields):
    scraped_at = str(DAY.get(scrape_day, scrape_day))
    return make_raw_row(
        index, DAY[delivery_day], product_id=key, scraped_at=scraped_at, **fields
    )


def make_version_row(key, valid_from, valid_to=None, price=None, currency="USD"):
    fields = {
        "product_nk": key,
        "valid_from": valid_from,
        "valid_to": valid_to,
        "currency": currency,
    }
    fields["price"] = None if price is None else Decimal(price)
    return tuple(map(fields.get, StructType.fromDDL(SCHEMAS["product_snapshot"]).names))


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, raw=(), versions=()):
        folder = str(tmp_path)
        make_raw_df(spark, raw).write.parquet(source_path(folder, "raw_products"))
        snapshot_df = table(spark, SCHEMAS["product_snapshot"], versions)
        snapshot_df.write.parquet(source_path(folder, "product_snapshot"))
        return row_multiset(query(spark, folder))

    return run_query


def test_attribute_changes_distinguish_null_from_empty_and_break_ties(result):
    raw = [
        make_scrape_row("a", 1, price=".5"),
        make_scrape_row("a", 2, price="1,200", title=""),
        make_scrape_row("a", 2, index=1, price="7", title="a rival"),
        *[make_scrape_row("a", 3, price="$1200.00", title="")] * 2,
        make_scrape_row("a", 4, title=""),
        make_scrape_row("b", 1, price="1"),
        make_scrape_row(None, 1, price="1"),
        make_scrape_row(None, 2, price="2"),
    ]
    assert result(analysis.attribute_changes, raw) == row_multiset(
        [
            ("a", TIMESTAMP[2], "title", None, ""),
            ("a", TIMESTAMP[2], "price", "0.50", "1200.00"),
            ("a", TIMESTAMP[4], "price", "1200.00", None),
        ]
    )


def test_delivery_changes_compare_with_previous_delivery(result):
    raw = [
        *[make_scrape_row(key, 1, 1) for key in "aabc"],
        make_scrape_row("a", 2, 3, price="9"),
        make_scrape_row("a", 3, 3, brand="not compared"),
        make_scrape_row("b", 3, 3, price="2"),
        make_scrape_row("b", 3, 3, index=1),
        make_scrape_row("d", 3, 3),
        make_scrape_row(None, 4, 4),
        make_scrape_row("a", 5, 5),
    ]
    assert result(analysis.delivery_changes, raw) == row_multiset(
        [
            (DAY[1], 3, 0, 0, 0),
            (DAY[3], 1, 1, 1, 1),
            (DAY[4], 0, 3, 0, 0),
            (DAY[5], 1, 0, 0, 0),
        ]
    )


def test_year_over_year_prices_use_one_version_per_point_in_time(spark, result):
    start_of_2022 = datetime(2022, 1, 1)
    end_of_2022 = datetime(2022, 12, 31, 23, 59, 59)
    mid_2023 = datetime(2023, 6, 1)
    versions = [
        make_version_row("up", start_of_2022, None, 2),
        *[make_version_row("up", mid_2023, None, price) for price in (None, 5, 3, 3)],
        make_version_row("free", start_of_2022, mid_2023, 0),
        make_version_row("free", mid_2023, None, 1),
        make_version_row("moved", start_of_2022, mid_2023, 1),
        make_version_row("moved", mid_2023, None, 1, "EUR"),
        make_version_row("gone", end_of_2022, mid_2023, 4),
        make_version_row("new", mid_2023),
        make_version_row("just ended", start_of_2022, end_of_2022, 1),
        make_version_row(None, start_of_2022, None, 1),
    ]
    assert result(analysis.year_over_year_prices, versions=versions) == row_multiset(
        [
            ("up", "kept", 2, "USD", 3, "USD", 1.5),
            ("free", "kept", 0, "USD", 1, "USD", None),
            ("moved", "kept", 1, "USD", 1, "EUR", None),
            ("gone", "dropped", 4, "USD", None, None, None),
            ("new", "added", None, None, None, "USD", None),
        ]
    )


def test_merges_skip_late_scrapes_and_keep_one_per_key_per_delivery(result):
    raw = [
        *[make_scrape_row("steady", day, day) for day in (1, 2, 2)],
        *[make_scrape_row("batched", day, 3) for day in (1, 2, 3)],
        *[
            make_scrape_row("late", scrape_day, delivery_day)
            for scrape_day, delivery_day in [(1, 1), (3, 3), (2, 4)]
        ],
        *[make_scrape_row("undated", "junk", day) for day in (1, 2)],
        make_scrape_row(None, 1, 1),
    ]
    assert result(history.compare_dimensions, raw) == row_multiset(
        [
            ("steady", 2, 2, 2),
            ("batched", 3, 1, 1),
            ("late", 3, 2, 1),
            ("undated", 2, 2, 2),
        ]
    )


def test_merge_outcomes_count_keys_and_open_versions(spark, result):
    versions = [
        make_version_row(key, TIMESTAMP[2])
        for key in ("newer", "newer", "tied", "older", "absent", None)
    ]
    versions += [
        make_version_row("closed", TIMESTAMP[1], TIMESTAMP[2]),
        make_version_row("long gone", TIMESTAMP[1], TIMESTAMP[2]),
    ]
    scrape_days = {"newer": 3, "tied": 2, "older": 1, "closed": 1, "new": 1, None: 3}
    raw = [
        make_scrape_row("newer", 1),
        *[make_scrape_row(key, day) for key, day in scrape_days.items()],
    ]
    assert result(history.merge_outcomes, raw, versions) == row_multiset(
        [("replaced", 1, 2), ("ignored", 2, 2), ("opened", 2, 0), ("absent", 1, 1)]
    )


def test_scrape_with_invalid_timestamp_links_keys_without_recording_key_change(result):
    raw = [
        make_scrape_row("old", 1, sku="s"),
        make_scrape_row("new", 2, sku="s"),
        make_scrape_row("old", 2, sku="s"),
        make_scrape_row("third", "not a time", sku="s"),
        make_scrape_row("third", 3),
        make_scrape_row("new", 4),
        make_scrape_row("unrelated", 1),
        make_scrape_row(None, 5),
    ]
    assert result(analysis.key_handovers, raw) == row_multiset(
        [
            ("new", TIMESTAMP[2], "old", "new"),
            ("new", TIMESTAMP[3], "new", "third"),
            ("new", TIMESTAMP[4], "third", "new"),
        ]
    )


def test_key_sources_report_first_non_empty_identifier(result):
    raw = [
        *[make_scrape_row(key, 1, 1, sku="s") for key in ("a", "a", "b", "", None)],
        make_scrape_row(None, 1, 2, sku="", uniq_id="u"),
        make_scrape_row("", 1, 2),
    ]
    assert result(analysis.key_sources, raw) == row_multiset(
        [
            (DAY[1], "product_id", 3, 2),
            (DAY[1], "sku", 2, 1),
            (DAY[2], "uniq_id", 1, 1),
            (DAY[2], None, 1, 0),
        ]
    )


def test_column_profile_counts_raw_values(result):
    titles = [None, "", "", " ", "a", "A", "😀😀😀"]
    raw = [make_raw_row(0, DAY[1], title=title) for title in titles] + [
        make_raw_row(0, DAY[2])
    ]
    expected = {
        (day, name): (row_count, row_count, 0, 0, None)
        for day, row_count in [(DAY[1], 7), (DAY[2], 1)]
        for name in FEED_TEXT_COLUMNS
    }
    expected[DAY[1], "title"] = (7, 1, 2, 5, 3)
    assert result(analysis.column_profile, raw) == row_multiset(
        k + v for k, v in expected.items()
    )


def test_group_by_counts_duplicates_and_ignores_null_prices(result):
    raw = [
        *[
            make_scrape_row(key, 1, brand="X", price=p)
            for key, p in [("a", "1"), ("a", "1"), (None, "4")]
        ],
        make_scrape_row("b", 1, brand="X", currency="usd"),
        make_scrape_row("a", 1, brand="x", price="3"),
        make_scrape_row(None, 1, brand=""),
        make_scrape_row(None, 1),
    ]
    assert result(shaping.group_by_first, raw) == row_multiset(
        [
            (DAY[9], "X", "USD", 4, 2, 1, 4, 2.0),
            (DAY[9], "x", "USD", 1, 1, 3, 3, 3.0),
            (DAY[9], None, "USD", 2, 0, None, None, None),
        ]
    )


def test_brand_slugs_count_distinct_brands_per_slug(result):
    brands = ["A b", "A b", "a - B", "3M", None, "", "é"]
    assert result(
        values.brand_slugs, [make_scrape_row("a", 1, brand=brand) for brand in brands]
    ) == row_multiset(
        [
            ("A b", "a_b", 2),
            ("a - B", "a_b", 2),
            ("3M", "_3m", 1),
            *[(brand, "", 3) for brand in (None, "", "é")],
        ]
    )
