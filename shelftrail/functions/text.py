"""Normalize free text for comparison and for use in identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, regexp_replace, upper

from shelftrail.functions.columns import ColumnOrName, as_column

CASES = {"lower": lower, "upper": upper}


def normalize_case(text: ColumnOrName, case: str) -> Column:
    """Convert text to 'lower' or 'upper' case, mapping empty strings to null."""
    if case not in CASES:
        raise ValueError(f"case must be 'lower' or 'upper', not {case!r}")
    return CASES[case](nullif(as_column(text), lit("")))


def slugify(text: ColumnOrName) -> Column:
    """Convert text to an identifier of a-z, 0-9 and '_' with no leading digit; null becomes ''."""
    underscored = regexp_replace(lower(as_column(text)), "[ -]+", "_")
    sanitized = regexp_replace(underscored, "[^a-z0-9_]+", "")
    return coalesce(regexp_replace(sanitized, "^(?=[0-9])", "_"), lit(""))
