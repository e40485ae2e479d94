"""Staging: parse the raw export's 21 string columns into typed columns, row by row and without a shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, find_in_set, inline, lit, trim, when

from tallyhouse.functions.dates import read_timestamp
from tallyhouse.functions.expressions import ParsedColumn, build_struct
from tallyhouse.functions.month_names import RUSSIAN
from tallyhouse.functions.numbers import (
    decimal_comma_to_point,
    read_amount,
    read_integer,
)
from tallyhouse.functions.text import join_names_where
from tallyhouse.operators import cleaning, temporal
from tallyhouse.operators.reuse import filter_without_pushdown
from tallyhouse.schema import (
    COUNT_COLUMNS,
    CSV_HEADERS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    LOCAL_TIME_ZONE,
    KEY,
    LABEL_COLUMNS,
    MONEY_COLUMNS,
    ORDER_DATE,
    RAW_COLUMNS,
    START_DATE,
)


def parse_raw_rows(
    raw: DataFrame, strict: bool = False, as_meant: bool = False
) -> DataFrame:
    """Parse the 21 raw columns of every row, with or without an id. Other columns pass through.

    Blank labels become `N/A` and `source` is uppercased; ids and labels are never trimmed. A
    malformed number or date becomes null, or fails the job if `strict` is set.

    Three legacy parsing rules are preserved so that published figures do not change: a trailing `Z` is
    treated as Kyiv time, month names are parsed only in the order date, and a comma is a thousands
    separator. `as_meant` instead treats `Z` as UTC, parses month names in every date column and
    recognizes decimal commas.
    """
    on_error = "raise" if strict else "null"
    df = cleaning.require_text_columns(raw, RAW_COLUMNS)
    df = df.select(
        *[name for name in raw.columns if name not in RAW_COLUMNS], *RAW_COLUMNS
    )
    if as_meant:
        df = df.withColumns(
            {name: decimal_comma_to_point(col(name)) for name in MONEY_COLUMNS}
        )
    df = cleaning.fill_blank_text(df, LABEL_COLUMNS)
    df = cleaning.uppercase_labels(df, ["source"])
    df = cleaning.clean_flags(df, FLAG_COLUMNS)
    df = cleaning.clean_integers(df, COUNT_COLUMNS, on_error)
    df = cleaning.clean_money(df, MONEY_COLUMNS, on_error)
    month_name_cols = DATE_COLUMNS if as_meant else [ORDER_DATE]
    df = temporal.normalize_timestamps(
        df,
        DATE_COLUMNS,
        LOCAL_TIME_ZONE,
        on_error,
        month_name_cols,
        zulu_is_utc=as_meant,
    )
    return df.withColumnsRenamed(DATE_COLUMNS)


def stage_sales(
    raw: DataFrame, strict: bool = False, as_meant: bool = False
) -> DataFrame:
    """Drop rows without an id and parse the rest with `parse_raw_rows`. Duplicate rows and ids are kept."""
    cleaning.require_text_columns(raw, RAW_COLUMNS)
    return parse_raw_rows(cleaning.drop_blank_keys(raw, KEY), strict, as_meant)


def parse_rows_for_sale_time(raw: DataFrame) -> DataFrame:
    """Parse like `parse_raw_rows`, for reports that use the subscription start only as a fallback sale timestamp.

    The subscription start is left null on rows that have an order time. This skips parsing most start
    dates without changing the sale timestamp of any row or sale.
    """
    parsed = parse_raw_rows(raw.withColumn("_start_text", col(START_DATE)))
    with_fallback = parsed.withColumn(
        START_DATE, when(col(DATE_COLUMNS[ORDER_DATE]).isNull(), col("_start_text"))
    )
    return with_fallback.withColumn(
        DATE_COLUMNS[START_DATE], staged_date(START_DATE).value
    ).drop(START_DATE, "_start_text")


def stage_for_dating(raw: DataFrame) -> DataFrame:
    """Drop rows without an id and parse the rest with `parse_rows_for_sale_time`."""
    return parse_rows_for_sale_time(cleaning.drop_blank_keys(raw, KEY))


def may_parse_differently(column: str) -> Column:
    """Return a cheap prefilter, with no false negatives, for raw values that `as_meant` parses differently."""
    text = col(column)
    if column == ORDER_DATE:
        return text.contains("Z")
    if column in DATE_COLUMNS:
        return text.contains("Z") | RUSSIAN.may_start(trim(text))
    return text.contains(",") if column in MONEY_COLUMNS else lit(False)


def staged_date(column: str) -> ParsedColumn:
    """Parse a raw date column using the default staging rules."""
    return read_timestamp(
        column, LOCAL_TIME_ZONE, RUSSIAN if column == ORDER_DATE else None, False
    )


@cache
def malformed_columns() -> Column:
    """Return the comma-separated names of a raw row's malformed number and date columns, or an empty string."""
    parsed_columns = [
        *map(read_integer, COUNT_COLUMNS),
        *map(read_amount, MONEY_COLUMNS),
        *map(staged_date, DATE_COLUMNS),
    ]
    return join_names_where(
        {parsed.column: parsed.malformed for parsed in parsed_columns}
    )


def split_malformed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows with an id into malformed rows, which would fail strict staging, and valid rows.

    The first DataFrame keeps the raw text and lists the malformed columns in `bad_columns`. The second
    is staged.
    """
    validated = cleaning.drop_blank_keys(raw, KEY).withColumn(
        "bad_columns", malformed_columns()
    )
    is_valid = col("bad_columns") == ""
    return filter_without_pushdown(validated, ~is_valid), filter_without_pushdown(
        parse_raw_rows(validated), is_valid
    ).drop("bad_columns")


def explode_malformed_cells(validated: DataFrame) -> DataFrame:
    """Return one row per cell listed in `bad_columns`, with the sale id, CSV header and raw text."""
    cells = [
        build_struct(name=lit(name), header=lit(header), text=col(name))
        for header, name in CSV_HEADERS.items()
    ]
    malformed_cells = F.filter(
        array(*cells), lambda cell: find_in_set(cell["name"], col("bad_columns")) > 0
    )
    return validated.select(KEY, inline(malformed_cells)).drop("name")
