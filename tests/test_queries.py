"""Tests that each predefined query returns the same result as its reference SQL."""

import pytest

from shelftrail.queries import (
    analysis,
    checks,
    history,
    reports,
    shaping,
    storage,
    values,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, vars(module)[f"{name.upper()}_SQL"], id=name)
    for module in (history, analysis, checks, reports, shaping, storage, values)
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and f"{name.upper()}_SQL" in vars(module)
]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), seed=1, rows=0)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    folder = data_root / "sf0.01"
    assert_matches_sql(query(spark, str(folder)), sql, folder)


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases_with_hot_keys_split(
    spark, odd_tables, query, sql
):
    assert_matches_sql(query(spark, str(odd_tables)), sql, odd_tables)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_tables, query, sql):
    if query is shaping.generate_series:
        with pytest.raises(ValueError, match="at least 1"):
            query(spark, str(empty_tables))
    else:
        assert_matches_sql(query(spark, str(empty_tables)), sql, empty_tables)
