"""Exact profiles of the raw columns, including rows without an id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    regexp_replace,
    trim,
    when,
)

from tallyhouse.functions.dates import date_shape, read_timestamp
from tallyhouse.functions.expressions import weighted_mode
from tallyhouse.functions.money import sum_where
from tallyhouse.functions.month_names import RUSSIAN
from tallyhouse.operators.reuse import filter_without_pushdown
from tallyhouse.plans.mart.cells import explode_cells
from tallyhouse.schema import DATE_COLUMNS, LOCAL_TIME_ZONE, ORDER_DATE, RAW_COLUMNS


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return one row per raw column with null, empty, padded and distinct counts, maximum length and mode."""
    text, frequency = col("text"), col("count")
    value_counts = (
        raw.unpivot([], RAW_COLUMNS, "column_name", "text")
        .groupBy("column_name", text)
        .count()
    )
    # Zero-count rows ensure that every column appears in the output even if the input is empty.
    zero_counts = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(RAW_COLUMNS))).alias("column_name"),
        lit(None).alias("text"),
        lit(0).alias("count"),
    )
    is_non_empty = text != ""
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("total_rows"),
            sum_where(text.isNull(), frequency).alias("null_cells"),
            sum_where(text == "", frequency).alias("empty_cells"),
            sum_where(text.startswith(" ") | text.endswith(" "), frequency).alias(
                "padded_cells"
            ),
            count_if(is_non_empty).alias("distinct_values"),
            F.max(when(is_non_empty, length(text))).alias("max_length"),
            weighted_mode(when(is_non_empty, text), frequency).alias("top_value"),
            F.max(when(is_non_empty, frequency)).alias("top_count"),
        )
    )


def date_format_census(raw: DataFrame) -> DataFrame:
    """Return total and parsed value counts and the staged timestamp range per date column and format."""
    date_values = _unpivot_date_columns(raw).withColumn(
        "shape", date_shape("text", RUSSIAN)
    )
    return date_values.groupBy("column_name", "shape").agg(
        count("*").alias("cells"),
        count("time").alias("parsed_cells"),
        F.min("time").alias("earliest_ts"),
        F.max("time").alias("latest_ts"),
    )


def unparsed_date_patterns(raw: DataFrame) -> DataFrame:
    """Group the dates that staging cannot parse by pattern, using `9` for a digit and `a` for a word."""
    text = trim("text")
    pattern = regexp_replace(regexp_replace(text, "[0-9]", "9"), r"\p{L}+", "a")
    unparsed = filter_without_pushdown(
        _unpivot_date_columns(raw).filter(text != ""), col("time").isNull()
    )
    return unparsed.groupBy("column_name", pattern.alias("pattern")).agg(
        count("*").alias("cells"), F.min(text).alias("example")
    )


def _unpivot_date_columns(raw: DataFrame) -> DataFrame:
    """Unpivot the date columns into `column_name`, raw `text` and `time`, parsed with the staging rules."""
    date_values = raw.select(explode_cells(DATE_COLUMNS).alias("column_name", "text"))
    has_unsupported_month_name = (col("column_name") != ORDER_DATE) & RUSSIAN.may_start(
        trim("text")
    )
    cleaned = date_values.withColumn(
        "readable", when(~has_unsupported_month_name, col("text"))
    )
    return cleaned.withColumn(
        "time", read_timestamp("readable", LOCAL_TIME_ZONE, RUSSIAN).value
    ).drop("readable")
