"""Data quality checks for the mart, and queries that return the failing rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from tallyhouse.functions.money import NET_AMOUNT_TYPE
from tallyhouse.functions.text import is_null_or_empty, join_names_where
from tallyhouse.operators.cleaning import drop_blank_keys
from tallyhouse.operators.quality import Between, NotNull, Unique
from tallyhouse.schema import AGENT, KEY, ORDER_DATE, RAW_COLUMNS, SALE_LABELS

# Required columns and lower bounds for the fact table.
REQUIRED_COLUMNS = (KEY, "country", "product_name", "source")
RANGE_CHECKS = (
    Between("number_of_rebills", lo=0),
    Between("revenue_total", lo=-9999999999),
)
FACT_CHECKS = (*map(NotNull, REQUIRED_COLUMNS), Unique(KEY), *RANGE_CHECKS)


def find_unaccepted_labels(fact: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return fact labels that are not accepted values for their column, with the sale count as `failures`.

    A label column is checked only if `accepted` has entries for it.
    """
    grouped_labels = fact.unpivot([], SALE_LABELS, "column_name", "label").groupBy(
        "column_name", "label"
    )
    accepted_labels = accepted.select(
        "column_name", col("accepted_label").alias("label")
    )
    return (
        grouped_labels.agg(count("*").alias("failures"))
        .join(
            accepted_labels.select("column_name").distinct(), "column_name", "left_semi"
        )
        .join(accepted_labels, ["column_name", "label"], "left_anti")
    )


def find_rows_missing_required(raw: DataFrame) -> DataFrame:
    """Return raw rows with null or empty required columns, listing those columns in `missing_columns`."""
    missing = join_names_where(
        {name: is_null_or_empty(col(name)) for name in REQUIRED_COLUMNS}
    )
    rows = raw.select(
        *REQUIRED_COLUMNS,
        AGENT,
        ORDER_DATE,
        "total_amount",
        missing.alias("missing_columns")
    )
    return rows.filter(col("missing_columns") != "")


def find_duplicate_references(raw: DataFrame) -> DataFrame:
    """Return ids that appear on multiple raw rows, with counts of `distinct_rows` and `exact_repeats`.

    Rows are compared by SHA-256 digest, which shuffles far less data than the full rows.
    """
    digest = unhex(sha2(to_json(array(*RAW_COLUMNS)), 256))
    digest_counts = (
        drop_blank_keys(raw, KEY).groupBy(KEY, digest).agg(count("*").alias("copies"))
    )
    return (
        digest_counts.groupBy(KEY)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
        .withColumn("exact_repeats", col("row_count") - col("distinct_rows"))
    )


def find_range_violations(fact: DataFrame) -> DataFrame:
    """Return one row per sale and failed range check, with the actual value and the lower bound."""
    check_results = [
        struct(
            lit(check.column).alias("column_name"),
            col(check.column).cast(NET_AMOUNT_TYPE).alias("found_value"),
            lit(check.lo).cast(NET_AMOUNT_TYPE).alias("min_value"),
            check.broken().alias("broken"),
        )
        for check in RANGE_CHECKS
    ]
    return (
        fact.select(KEY, inline(array(*check_results))).filter("broken").drop("broken")
    )
