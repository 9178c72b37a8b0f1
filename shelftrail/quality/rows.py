"""Row-level data quality checks.

Each rule is a predicate that is true for failing rows, so a suite can count failures for all of a
table's rules in one scan. The corresponding `check_*` function returns the failing rows.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, trim, when

from shelftrail.functions.columns import ColumnOrName, as_column, as_literal, quoted


def is_missing(column: ColumnOrName) -> Column:
    """Return whether the column is null."""
    return as_column(column).isNull()


def check_not_null(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return rows where the column is null."""
    return df.filter(is_missing(column))


def is_out_of_range(
    column: ColumnOrName,
    min_value: Any = None,
    max_value: Any = None,
    inclusive: bool = True,
) -> Column:
    """Return whether the column is out of range. Bounds are literals, columns or SQL strings."""

    def to_bound_expr(bound: Any) -> Column:
        return expr(bound) if isinstance(bound, str) else as_literal(bound)

    value = as_column(column)
    out_of_range = lit(False)
    if min_value is not None:
        out_of_range |= (
            value < to_bound_expr(min_value)
            if inclusive
            else value <= to_bound_expr(min_value)
        )
    if max_value is not None:
        out_of_range |= (
            value > to_bound_expr(max_value)
            if inclusive
            else value >= to_bound_expr(max_value)
        )
    return out_of_range


def check_accepted_range(
    df: DataFrame,
    column: ColumnOrName,
    min_value: Any = None,
    max_value: Any = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows where the column is out of range. Both bounds are optional."""
    return df.filter(is_out_of_range(column, min_value, max_value, inclusive))


def is_false(expression: str, column: str | None = None) -> Column:
    """Return whether a SQL condition is false. With `column`, pass only the suffix, e.g. '> 0'."""
    return ~expr(f"{quoted(column)} {expression}" if column else expression)


def check_expression(
    df: DataFrame, expression: str, column: str | None = None
) -> DataFrame:
    """Return rows where the SQL condition is false."""
    return df.filter(is_false(expression, column))


def is_empty(column: ColumnOrName, trim_whitespace: bool = True) -> Column:
    """Return whether the column is an empty string, ignoring spaces if `trim_whitespace` is set."""
    return (trim(as_column(column)) if trim_whitespace else as_column(column)) == ""


def check_not_empty_string(
    df: DataFrame, column: ColumnOrName, trim_whitespace: bool = True
) -> DataFrame:
    """Return rows where the column is an empty string. Nulls pass."""
    return df.filter(is_empty(column, trim_whitespace))


def is_different(actual: ColumnOrName, expected: ColumnOrName) -> Column:
    """Return a predicate that is true when both columns are non-null and unequal."""
    return as_column(actual) != as_column(expected)


def check_columns_equal(
    df: DataFrame, actual: ColumnOrName, expected: ColumnOrName
) -> DataFrame:
    """Return rows where `actual` differs from `expected`."""
    return df.filter(is_different(actual, expected))


def find_rule_violations(
    df: DataFrame, rules: dict[str, Column], rule_col: str = "rule_name"
) -> DataFrame:
    """Return one row per input row and failed rule in a single scan, with `rule_col` prepended."""
    failed_rules = array(
        *[when(predicate, rule_name) for rule_name, predicate in rules.items()]
    )
    has_violation = lit(False)
    for predicate in rules.values():
        has_violation |= predicate
    exploded_df = df.filter(has_violation).select(
        explode(failed_rules).alias(rule_col), "*"
    )
    return exploded_df.filter(col(rule_col).isNotNull())
