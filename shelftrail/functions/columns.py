"""Convert names and Python values to columns, SQL fragments and small DataFrames."""

import re
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column. Columns are returned unchanged."""
    return expr(quoted(value)) if isinstance(value, str) else value


def text_sql(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def timestamp_sql(timestamp: datetime) -> str:
    """Format a naive datetime as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"times are kept without a zone, but {timestamp} has one")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def as_literal(value: Any) -> Column:
    """Create a literal column, using TIMESTAMP_NTZ for a `datetime`. Columns pass through."""
    return expr(timestamp_sql(value)) if isinstance(value, datetime) else lit(value)


def sort_order(columns: Iterable[ColumnOrName]) -> list[Column]:
    """Build sort expressions. Names sort ascending with nulls last; Columns keep their ordering."""
    return [as_column(c).asc_nulls_last() if isinstance(c, str) else c for c in columns]


def nulls_last_fields(names: Iterable[str]) -> list[Column]:
    """Build struct fields that sort like `sort_order`, with a null flag before each column."""
    fields = []
    for name in names:
        fields += [
            expr(f"{quoted(name)} IS NULL AS {quoted('_no_' + name)}"),
            as_column(name),
        ]
    return fields


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence[Any]] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from a DDL schema and literal rows.

    Unlike `createDataFrame`, this inlines the rows in the query plan, so the optimizer knows the
    row count and reading them needs neither a Spark job nor a Python worker.
    """

    def to_struct_sql(row: Sequence[Any]) -> str:
        return f"struct({', '.join('NULL' if v is None else text_sql(str(v)) for v in row)})"

    structs = [to_struct_sql(row) for row in rows] or ["NULL"]
    values = ", ".join(f"(0, CAST({struct} AS STRUCT<{schema}>))" for struct in structs)
    return spark.sql(f"SELECT col2.* FROM VALUES {values} WHERE {bool(rows)}")
