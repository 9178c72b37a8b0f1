"""Detect price strings that cleaning converts to a plausible but incorrect amount.

Cleaning keeps only digits and dots, so checks on its output cannot detect a dropped sign: '-5'
becomes 5.00. This module re-parses the raw string with a strict grammar and compares the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_extract, regexp_replace, when

from shelftrail.functions.columns import as_column
from shelftrail.functions.parsing import parse_price

_OPTIONAL_SPACE = r"[\s\p{Zs}]*"
# A currency symbol (except the cent sign), a three-letter code, or a common abbreviation.
_CURRENCY = r"(?:[A-Z]{0,3} ?[^\P{Sc}¢]|[A-Z]{3}|(?i:usd|eur|gbp|rs|kr|fr)\.?)"
_INTEGER_PART = (
    r"[0-9]+|[1-9][0-9]{0,2}(?:[,'\p{Zs}][0-9]{3})+|[1-9][0-9]?(?:,[0-9]{2})+,[0-9]{3}"
)
_NUMBER = rf"(?:{_INTEGER_PART})(?:\.[0-9]*)?|\.[0-9]+"
_LABEL = r"(?:[A-Z]?[a-z]{3,}(?::| -) )"

# Matches a single non-negative amount, e.g. 'Sale: $1,299.00 each'. Group 1 captures the number.
AMOUNT_PATTERN = rf"\A{_OPTIONAL_SPACE}{_LABEL}?\+?{_CURRENCY}?{_OPTIONAL_SPACE}({_NUMBER}){_OPTIONAL_SPACE}{_CURRENCY}?(?: each)?{_OPTIONAL_SPACE}\z"

# Common invalid formats, used only to label the error. The first match takes precedence.
REASON_PATTERNS = {
    "foreign_digits": r"[^\P{Nd}0-9]",
    "minus_sign": r"\A[^0-9]*[\p{Pd}\x{2212}]|[\p{Pd}\x{2212}][^0-9]*\z|\A\s*\(.*\)\s*\z",
    "decimal_comma": r"[0-9],[0-9]{1,2}([^0-9]|\z)",
    "several_numbers": r"[0-9][.,]*[^0-9.,][^0-9]*[0-9]",
}


def price_parse_error(column: str) -> Column:
    """Return an error code if the `parse_price` result is unreliable, otherwise null.

    The code is 'other_amount', a key of `REASON_PATTERNS`, or 'not_an_amount'. Strings that parse
    to null pass.
    """
    raw_price = as_column(column)
    lenient_price = parse_price(column)
    strict_number = regexp_replace(
        regexp_extract(raw_price, AMOUNT_PATTERN, 1), "[^0-9.]", ""
    )
    is_mismatch = ~strict_number.try_cast("decimal(18,2)").eqNullSafe(lenient_price)
    reasons = [
        when(raw_price.rlike(pattern), reason)
        for reason, pattern in REASON_PATTERNS.items()
    ]
    return (
        when(lenient_price.isNull(), None)
        .when(raw_price.rlike(AMOUNT_PATTERN), when(is_mismatch, "other_amount"))
        .otherwise(coalesce(*reasons, lit("not_an_amount")))
    )


def is_misread(column: str) -> Column:
    """Return whether `price_parse_error` reports an error for the price string."""
    return price_parse_error(column).isNotNull()


def check_misread_prices(df: DataFrame, column: str) -> DataFrame:
    """Return rows with a price parse error, adding the `reason` and parsed amount (`read_as`)."""
    diagnostic_cols = {
        "reason": price_parse_error(column),
        "read_as": parse_price(column),
    }
    return df.filter(is_misread(column)).withColumns(diagnostic_cols)
