"""Parse prices, numbers and timestamps from scraped text. Unparseable values become null.

Each parser takes the name of a string column. Those used for cleaning also have a SQL expression
variant, because a catalog view can only be defined in SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from shelftrail.functions.calendar import EPOCH
from shelftrail.functions.columns import as_column, quoted, text_sql, timestamp_sql

# A date, or a timestamp with optional fractional seconds and UTC offset. Group 1 omits the offset.
ISO_TIMESTAMP = r"^((?!0000)\d{4}-\d{2}-\d{2}(?:\z|[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?))(?:Z|[+-]\d{2}:\d{2})?\z"
DECIMAL_NUMBER = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

# Special format name that parses ten digits as Unix epoch seconds.
EPOCH_FORMAT = "epoch"
EPOCH_SECONDS = r"^\d{10}\z"


def price_sql(col_name: str) -> str:
    """Return the SQL expression for `parse_price`."""
    return f"try_cast(nullif(regexp_replace({quoted(col_name)}, '[^0-9.]', ''), '') AS DECIMAL(18,2))"


def parse_timestamp_sql(col_name: str, formats: Sequence[str] = ()) -> str:
    """Return the SQL expression for `parse_timestamp`."""
    text = quoted(col_name)
    epoch = timestamp_sql(EPOCH)

    def build_parse_sql(pattern: str) -> str:
        if pattern == EPOCH_FORMAT:
            seconds = (
                f"if({text} RLIKE r'{EPOCH_SECONDS}', try_cast({text} AS BIGINT), NULL)"
            )
            return f"timestampadd(SECOND, {seconds}, {epoch})"
        # Parse as UTC so that DST transitions in the session time zone cannot shift the value.
        instant = f"try_to_timestamp(concat({text}, ' Z'), {text_sql(f'{pattern} X')})"
        return f"timestampadd(MICROSECOND, unix_micros({instant}), {epoch})"

    iso_sql = f"try_cast(nullif(regexp_extract({text}, r'{ISO_TIMESTAMP}', 1), '') AS TIMESTAMP_NTZ)"
    return f"coalesce({', '.join([iso_sql, *map(build_parse_sql, formats)])})"


def parse_price(col_name: str) -> Column:
    """Strip everything but digits and dots and parse as a decimal, rounded half up to cents.

    This removes currency symbols and thousands commas, but also signs and decimal commas, so '-5'
    parses as 5.00.
    """
    return expr(price_sql(col_name))


def parse_number(col_name: str) -> Column:
    """Parse a number in decimal or scientific notation, rounded to the nearest BIGINT."""
    text = as_column(col_name)
    # Exact decimal arithmetic on an exponent like 1e-999999999 would stall the task.
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(~text.rlike(DECIMAL_NUMBER), None)
        .when(magnitude < 0.1, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(38,0)").try_cast("bigint"))
    )


def parse_timestamp(
    col_name: str, formats: Sequence[str] = (), epoch_seconds: bool = False
) -> Column:
    """Parse a TIMESTAMP_NTZ using the first format that matches the whole string.

    ISO 8601 is tried first, with any UTC offset dropped rather than applied. Then each of `formats`
    is tried: either a Spark datetime pattern without a time zone, or `EPOCH_FORMAT`. Setting
    `epoch_seconds` adds `EPOCH_FORMAT` as the final fallback.
    """
    return expr(
        parse_timestamp_sql(col_name, [*formats, *[EPOCH_FORMAT] * epoch_seconds])
    )
