"""Test queries that have no reference SQL against exact results computed in Python."""

import bisect
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from shelftrail.operators import profiling
from shelftrail.queries import analysis, shaping
from shelftrail.queries.common import STAGED_SQL
from tests.odd_tables import write_edge_case_tables
from tests.support import row_multiset, connect_duckdb, table


@pytest.fixture(params=["sf0.1", "odd rows", "no rows"])
def folder(request, spark, data_root, tmp_path):
    if request.param == "sf0.1":
        return data_root / "sf0.1"
    return write_edge_case_tables(
        tmp_path, seed=2, rows=300 if request.param == "odd rows" else 0
    )


def query_staged_rows(folder, columns):
    connection = connect_duckdb(folder)
    return connection.sql(f"SELECT {columns} FROM ({STAGED_SQL})").fetchall()


def test_key_counts_are_within_five_percent(spark, folder):
    rows = query_staged_rows(folder, "delivered_on, product_nk, url")
    estimates = analysis.approx_key_counts(spark, str(folder)).collect()
    assert {e.delivered_on: e.row_count for e in estimates} == Counter(
        day for day, _, _ in rows
    )
    for delivered_on, _, *estimated_counts in estimates:
        distinct_sets = [
            {key for day, key, _ in rows if day == delivered_on and key},
            {url for day, _, url in rows if day == delivered_on and url},
            {key for day, key, _ in rows if day <= delivered_on and key},
        ]
        assert estimated_counts == pytest.approx(
            [len(values) for values in distinct_sets], rel=0.05, abs=2
        )


def test_distinct_count_is_zero_for_null_or_empty_values(spark):
    days = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3)]
    df = table(spark, "day DATE, v STRING", zip(days, [None, "a", ""]))
    counts = profiling.approx_distinct_counts(df, "day", {"values": col("v")})
    assert row_multiset(counts) == row_multiset(
        [(days[0], 1, 0, 0), (days[1], 1, 1, 1), (days[2], 1, 0, 1)]
    )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    rows = [
        row
        for row in query_staged_rows(folder, "currency, price")
        if row[1] is not None
    ]
    estimates = analysis.approx_price_quantiles(spark, str(folder)).collect()
    assert {e.currency: e.priced_rows for e in estimates} == Counter(c for c, _ in rows)
    for currency, row_count, *estimated_prices in estimates:
        prices = sorted(price for c, price in rows if c == currency)
        assert estimated_prices == sorted(estimated_prices)
        for quantile, price in zip((0.01, 0.5, 0.99), estimated_prices, strict=True):
            ranks = range(
                bisect.bisect_left(prices, price) + 1, bisect.bisect(prices, price) + 1
            )
            assert any(
                abs(rank - quantile * row_count) <= 0.001 * row_count + 1
                for rank in ranks
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    rows = [
        (None, Decimal("9999999999999999.99")),
        ("a", Decimal("-1234567890123456.78")),
    ]
    df = table(spark, "g STRING, amount DECIMAL(18,2)", rows)
    medians = profiling.approx_quantiles(df, "amount", "g", {"median": 0.5})
    assert row_multiset(medians.drop("row_count")) == row_multiset(rows)


def test_dynamic_pivot_counts_all_values_in_descending_frequency_order(spark, folder):
    cell_counts = Counter(query_staged_rows(folder, "brand, availability"))
    totals = Counter(value for _, value in cell_counts.elements() if value is not None)
    values = sorted(totals, key=lambda value: (-totals[value], value))

    pivoted_df = shaping.pivot_discovered_values(spark, str(folder))
    brands = {brand for brand, _ in cell_counts}
    assert row_multiset(pivoted_df) == row_multiset(
        (brand, *[cell_counts[brand, v] for v in values]) for brand in brands
    )
    assert len(set(pivoted_df.columns)) == len(values) + 1
    for name, value in zip(pivoted_df.columns[1:], values):
        assert re.fullmatch(
            re.sub(r"\W", "", re.sub("[ -]+", "_", value)) + r"(_\d+)?", name
        )
