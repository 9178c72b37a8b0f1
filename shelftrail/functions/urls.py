"""Extract components from scraped URLs.

Scraped URLs often lack a scheme or contain characters that `parse_url` rejects, so these
functions use plain string splitting. Matching is case-sensitive and nothing is percent-decoded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    nullif,
    replace,
    substr,
    substring_index,
    when,
)

from shelftrail.functions.columns import ColumnOrName, as_column

# Scheme prefixes to strip, in this order, before splitting a URL.
APP_SCHEME = "android-app://"
WEB_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host and port: the text after the scheme, up to the first '/' or '?'."""
    return _substring_before(
        _substring_before(_strip_schemes(url, APP_SCHEME, *WEB_SCHEMES), "/"), "?"
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path: the text between the first '/' and the next '?', ignoring web schemes.

    A URL without '/' has an empty path if it has a query string, and is otherwise a bare path.
    """
    stripped_url = _strip_schemes(url, *WEB_SCHEMES)
    slash_pos = instr(stripped_url, "/")
    path = _substring_before(substr(stripped_url, slash_pos + 1), "?")
    return when((slash_pos == 0) & stripped_url.contains("?"), "").otherwise(path)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the value between the first `name=` and the next '&'; null if missing or empty.

    The name is matched as a substring anywhere in the URL, so 'id' also matches 'uid=41'.
    """
    url_col, prefix = as_column(url), f"{name}="
    after_prefix = substring_index(substring_index(url_col, prefix, 2), prefix, -1)
    return when(
        url_col.contains(prefix), nullif(_substring_before(after_prefix, "&"), lit(""))
    )


def _substring_before(text: Column, delimiter: str) -> Column:
    return substring_index(text, delimiter, 1)


def _strip_schemes(url: ColumnOrName, *schemes: str) -> Column:
    url_col = as_column(url)
    for scheme in schemes:
        url_col = replace(url_col, lit(scheme))
    return url_col
