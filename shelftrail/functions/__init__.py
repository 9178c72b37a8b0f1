"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

from shelftrail.functions.calendar import intervals_between, shift_time, timestamp_text
from shelftrail.functions.keys import (
    concat_key,
    content_digest,
    natural_key,
    surrogate_key,
)
from shelftrail.functions.numeric import (
    haversine,
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from shelftrail.functions.parsing import parse_number, parse_price, parse_timestamp
from shelftrail.functions.text import normalize_case, slugify
from shelftrail.functions.urls import url_host, url_parameter, url_path

__all__ = [
    "concat_key",
    "content_digest",
    "haversine",
    "intervals_between",
    "natural_key",
    "normalize_case",
    "parse_number",
    "parse_price",
    "parse_timestamp",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "shift_time",
    "slugify",
    "surrogate_key",
    "timestamp_text",
    "url_host",
    "url_parameter",
    "url_path",
    "width_bucket",
]
