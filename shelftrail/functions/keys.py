"""Natural keys and deterministic hash keys.

Values are cast to string before hashing; use `timestamp_text` to give timestamps a fixed format.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    md5,
    nvl,
    octet_length,
    sha2,
)

from shelftrail.functions.columns import ColumnOrName, as_column, quoted

# Sentinel hashed in place of a null. Keys already stored downstream depend on this exact value.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def natural_key_sql(*names: str) -> str:
    """Return the SQL expression for `natural_key`."""
    return (
        "coalesce(" + ", ".join(f"nullif({quoted(name)}, '')" for name in names) + ")"
    )


def natural_key(*names: str) -> Column:
    """Return the first non-null, non-empty value among the given identifier columns."""
    return expr(natural_key_sql(*names))


def concat_key(columns: Sequence[ColumnOrName]) -> Column:
    """Return the MD5 of the values concatenated without a separator, treating nulls as empty.

    ('ab', 'c') and ('a', 'bc') collide, so all columns but one should have a fixed width.
    """
    return _hash_columns(columns, separator="", null_as="")


def surrogate_key(
    columns: Sequence[ColumnOrName], nulls_as_empty: bool = False
) -> Column:
    """Return the MD5 of the values joined by '-'. Null and '' differ unless `nulls_as_empty`."""
    return _hash_columns(
        columns, separator="-", null_as="" if nulls_as_empty else NULL_PLACEHOLDER
    )


def content_digest(columns: Sequence[ColumnOrName]) -> Column:
    """Return the SHA-256 of the values, as a compact fingerprint for comparing wide rows.

    Each value is length-prefixed, so unlike the keys above, distinct rows never share a hash input.
    """
    string_cols = [as_column(c).cast("string") for c in columns]
    parts = [
        part for col in string_cols for part in (nvl(octet_length(col), lit(-1)), col)
    ]
    return sha2(concat_ws(":", *parts), 256)


def _hash_columns(
    columns: Sequence[ColumnOrName], separator: str, null_as: str
) -> Column:
    if isinstance(columns, str) or not columns:
        raise ValueError("a key needs a list of one or more columns")
    string_cols = [coalesce(as_column(c).cast("string"), lit(null_as)) for c in columns]
    return md5(concat_ws(separator, *string_cols))
