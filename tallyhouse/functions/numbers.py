"""Parse amounts and counts from string columns.

Spark's casts accept input that is invalid in an export (non-ASCII digits, control characters), and
each failed cast incurs the cost of an exception, so strings are validated before casting. The
expression builders are cached because each expression node requires a JVM call.
"""

from functools import cache
from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from tallyhouse.functions.expressions import ParsedColumn
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.functions.text import is_null_or_empty, is_full_match

# Formatting characters allowed in an amount: the currency symbol and both thousands separators.
AMOUNT_FORMATTING_CHARS = ("$", ",", " ")

_INTEGER_PATTERN = r"\s*[+-]?\d++\s*"
_NUMBER_PATTERN = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*"
# Numbers that round to zero but break the cast: it rejects 0e99 and takes minutes on 1e-99999999.
_ZERO_OR_UNDERFLOW_PATTERN = r"(?s)^(?:[^1-9eE]*[eE]|[^eE]*[eE]-0*[1-9]\d{5}).*"


@cache
def read_integer(column: str) -> ParsedColumn:
    """Parse a signed 32-bit integer, ignoring surrounding whitespace. Other non-empty strings are malformed."""
    text = col(column)
    return ParsedColumn(
        column,
        when(is_full_match(text, _INTEGER_PATTERN), text.try_cast("int")),
        text != "",
    )


@cache
def read_amount(column: str, any_whitespace: bool = False) -> ParsedColumn:
    """Parse an amount such as `$1,234.50`, rounded half away from zero to four decimal places.

    Dollar signs, commas and spaces are stripped first; `any_whitespace` also strips tabs and line
    breaks. A comma is always a thousands separator, so `12,50` is 1250; see `decimal_comma_to_point`.
    """
    cleaned = regexp_replace(column, r"\s", "") if any_whitespace else col(column)
    for char in AMOUNT_FORMATTING_CHARS:
        cleaned = replace(cleaned, lit(char))
    # Fast path: nearly all amounts are plain numbers that start with a digit and can skip the regex.
    castable = (
        when(is_null_or_empty(cleaned), None)
        .when(_is_plain_number(col(column)) & (cleaned >= "0"), cleaned)
        .when(
            is_full_match(cleaned, _NUMBER_PATTERN),
            regexp_replace(cleaned, _ZERO_OR_UNDERFLOW_PATTERN, "0"),
        )
    )
    return ParsedColumn(column, castable.try_cast(AMOUNT_TYPE), cleaned != "")


def decimal_comma_to_point(text: Column) -> Column:
    """Convert a decimal comma to a point (`12,50` to `12.50`) if the only comma precedes the last two digits."""
    normalized = regexp_replace(
        regexp_replace(text, "[$ ]", ""), r"^([+-]?\d+),(\d\d)\z", "$1.$2"
    )
    return when(text.contains(","), normalized).otherwise(text)


def _is_plain_number(text: Column) -> Column:
    """Check whether the string is ASCII, has no exponent and ends in a digit."""
    is_ascii = length(text) == octet_length(text)
    return (
        is_ascii
        & ~text.contains("e")
        & ~text.contains("E")
        & text.substr(-1, 1).isin(*digits)
    )
