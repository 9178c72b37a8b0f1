"""Helpers for building small test tables and comparing results regardless of row order."""

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def arrow_table(schema, rows):
    """Create an Arrow table from tuples and a Spark DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(spark, schema, rows):
    """Create a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def evaluate(spark, expression, schema, rows):
    """Evaluate the expression for each row, in order. Single-column rows may be scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in table(spark, schema, rows).select(expression).collect()]


def explain_plan(df, mode="simple"):
    """Return the output of `df.explain` (the physical plan by default)."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def row_multiset(rows):
    """Count occurrences of each row in a DataFrame or iterable, ignoring order."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each Parquet file in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(df, sql, folder):
    """Assert that the DataFrame's columns, types and rows match the result of `sql` in DuckDB."""
    connection = connect_duckdb(folder)
    relation = connection.sql(sql)
    types = [str(dtype).lower() for dtype in relation.types]
    assert df.dtypes == list(
        zip(relation.columns, [SPARK_TYPE_NAMES.get(t, t) for t in types])
    )

    actual = row_multiset(df)
    expected = row_multiset(relation.fetchall())
    unexpected, missing = (
        sorted(rows.elements(), key=_row_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"


def _row_sort_key(row):
    exact_values = ["" if _is_finite_float(value) else repr(value) for value in row]
    return exact_values, [value for value in row if _is_finite_float(value)]


def _is_finite_float(value):
    return isinstance(value, float) and math.isfinite(value)


def _values_equal(a, b):
    if _is_finite_float(a) and _is_finite_float(b):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return repr(a) == repr(b)
