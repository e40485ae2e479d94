"""Column expressions for labels, IDs and boolean flags."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    lit,
    lower,
    size,
    when,
)

MISSING_LABEL = "N/A"

# Accepted boolean flag values, in lowercase.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def is_null_or_empty(text: Column) -> Column:
    """Check whether the string is null or empty. Whitespace does not count as empty."""
    return text.isNull() | (text == "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string, including any trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")


@cache
def read_label(column: str, fill: str = MISSING_LABEL) -> Column:
    """Return the label unchanged, or `fill` if it is null or empty."""
    return when(col(column) != "", col(column)).otherwise(fill)


@cache
def read_flag(column: str) -> Column:
    """Parse a boolean flag, ignoring case. Unrecognised values, including whitespace-padded ones, become null."""
    lowered = lower(column)
    return when(lowered.isin(*TRUE_VALUES), True).when(
        lowered.isin(*FALSE_VALUES), False
    )


def is_placeholder_id(identifier: Column) -> Column:
    """Check whether an ID contains only zeros and spaces, the placeholder entered for an unknown ID."""
    return btrim(identifier, lit("0 ")) == ""


def join_names(names: Column) -> Column:
    """Join an array of names into a comma-separated string, or return null if the array is empty."""
    return when(size(names) > 0, array_join(names, ", "))


def join_names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or an empty string if none is."""
    return concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )
