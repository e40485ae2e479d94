"""Cell-level diagnostics showing how staging parses raw text. Rows without an id are included."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, least, lit, struct, trim, when

from tallyhouse.functions.dates import date_shape, read_timestamp
from tallyhouse.functions.month_names import RUSSIAN
from tallyhouse.functions.numbers import read_amount, read_integer
from tallyhouse.operators import cleaning, temporal
from tallyhouse.plans.mart.staging import staged_date
from tallyhouse.schema import (
    COUNT_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    LOCAL_TIME_ZONE,
    KEY,
    LABEL_COLUMNS,
    MONEY_COLUMNS,
    ORDER_DATE,
)


def explode_cells(columns: Iterable[str]) -> Column:
    """Return a generator expression that emits one (`column_name`, `raw_text`) row per string column.

    `unpivot` produces the same rows, but Spark fails to compile the parsing expressions that follow it.
    """
    cells = [
        struct(lit(name).alias("column_name"), col(name).alias("raw_text"))
        for name in columns
    ]
    return inline(array(*cells))


def unpivot_non_null_cells(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Unpivot `columns` into one (`reference_id`, `column_name`, `raw_text`) row per non-null cell."""
    return raw.select(KEY, explode_cells(columns)).filter(col("raw_text").isNotNull())


def parse_date_cells(raw: DataFrame) -> DataFrame:
    """Parse each non-null date cell, adding its format (`shape`), Kyiv timestamp and `malformed` flag."""
    cells = unpivot_non_null_cells(raw, DATE_COLUMNS).withColumns(
        {
            "shape": date_shape("raw_text"),
            "ts_kyiv": read_timestamp("raw_text", LOCAL_TIME_ZONE).value,
        }
    )
    return cells.withColumn(
        "malformed", col("ts_kyiv").isNull() & ~col("shape").isin("blank", "unknown")
    )


def parse_month_name_cells(raw: DataFrame) -> DataFrame:
    """Translate and parse the order dates that start with a Russian month name."""
    cells = raw.filter(RUSSIAN.starts(trim(ORDER_DATE))).select(
        KEY,
        col(ORDER_DATE).alias("raw_text"),
        col(ORDER_DATE).alias("translated"),
        staged_date(ORDER_DATE).value.alias("order_ts_kyiv"),
    )
    cells = temporal.translate_month_names(
        cleaning.trim_columns(cells, ["translated"]), ["translated"]
    )
    return cells.withColumn("malformed", col("order_ts_kyiv").isNull())


def parse_money_cells(raw: DataFrame) -> DataFrame:
    """Parse each non-null amount cell as staging does, and also ignoring embedded tabs and line breaks."""
    parsed = read_amount("raw_text")
    cells = unpivot_non_null_cells(raw, MONEY_COLUMNS).withColumn(
        "amount", parsed.value
    )
    cells = cells.withColumn("malformed", col("amount").isNull() & parsed.expected)
    # Only malformed cells can parse differently, so skip the retry for the rest.
    retried = cells.withColumn("retried", when(col("malformed"), col("raw_text")))
    retried = cleaning.clean_money(retried, ["retried"], "null", any_whitespace=True)
    return retried.withColumn("amount_any_space", least("amount", "retried")).drop(
        "retried"
    )


def parse_counts_and_flags(raw: DataFrame) -> DataFrame:
    """Parse the count and flag columns, marking a row `malformed` if either count fails to parse."""
    duration, rebills = map(read_integer, COUNT_COLUMNS)
    rows = raw.select(
        KEY,
        *COUNT_COLUMNS,
        *FLAG_COLUMNS,
        (duration.malformed | rebills.malformed).alias("malformed")
    )
    return cleaning.clean_flags(
        cleaning.clean_integers(rows, COUNT_COLUMNS, "null"), FLAG_COLUMNS
    )


def normalize_label_columns(raw: DataFrame) -> DataFrame:
    """Return the id and label columns, with blank labels filled and `source` uppercased."""
    filled = cleaning.fill_blank_text(raw.select(KEY, *LABEL_COLUMNS), LABEL_COLUMNS)
    return cleaning.uppercase_labels(filled, ["source"])


def parse_iso_timestamps(raw: DataFrame) -> DataFrame:
    """Parse the date columns as plain ISO timestamps; values in any other format become null."""
    return temporal.cast_timestamps(
        raw.select(KEY, *DATE_COLUMNS), DATE_COLUMNS, "null"
    )
