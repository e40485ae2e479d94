"""Clean and cast the string columns of a raw table. None of these operators shuffles."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim, upper

from tallyhouse.functions.expressions import OnError
from tallyhouse.functions.numbers import read_amount, read_integer
from tallyhouse.functions.text import MISSING_LABEL, read_flag, read_label


def require_text_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Return `df` if all `cols` exist as string columns; raise `ValueError` otherwise."""
    dtypes = dict(df.dtypes)
    errors = [
        f"{name} is {dtypes.get(name, 'missing')}"
        for name in cols
        if dtypes.get(name) != "string"
    ]
    if errors:
        raise ValueError(f"Expected text columns, but {', '.join(errors)}")
    return df


def conform_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns in the order given by `mapping`."""
    return df.select(*[col(f"`{old}`").alias(new) for old, new in mapping.items()])


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or empty. The key is not trimmed."""
    return df.filter(col(key) != "")


def fill_blank_text(
    df: DataFrame, cols: Iterable[str], fill: str = MISSING_LABEL
) -> DataFrame:
    """Replace null and empty labels with `fill`. Labels are not trimmed."""
    return df.withColumns({name: read_label(name, fill) for name in cols})


def uppercase_labels(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Convert labels to uppercase using the full Unicode case mapping."""
    return df.withColumns({name: upper(name) for name in cols})


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces, preserving tabs and line breaks."""
    return df.withColumns({name: trim(name) for name in cols})


def clean_integers(
    df: DataFrame, cols: Iterable[str], on_error: OnError = "raise"
) -> DataFrame:
    """Parse strings as integers; empty strings become null."""
    return df.withColumns({name: read_integer(name).typed(on_error) for name in cols})


def clean_money(
    df: DataFrame,
    cols: Iterable[str],
    on_error: OnError = "raise",
    any_whitespace: bool = False,
) -> DataFrame:
    """Parse amounts with dollar signs and thousands separators as exact decimals; see `read_amount`."""
    return df.withColumns(
        {name: read_amount(name, any_whitespace).typed(on_error) for name in cols}
    )


def clean_flags(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse yes/no strings as booleans; unrecognized values become null."""
    return df.withColumns({name: read_flag(name) for name in cols})
