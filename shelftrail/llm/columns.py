"""Shared column expressions for the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    transform,
)

from shelftrail.functions.columns import ColumnOrName, as_column

# In Java regexes, whitespace is the space plus the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into an ordered array of words."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text."""
    return size(words(text)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression inside a higher-order function for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
