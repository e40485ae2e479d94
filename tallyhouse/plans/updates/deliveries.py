"""Data quality checks for deliveries: completeness, timeliness and distribution drift from the export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
)

from tallyhouse.functions.calendar import month_start, to_local_time
from tallyhouse.functions.expressions import build_struct
from tallyhouse.functions.money import or_zero
from tallyhouse.functions.text import is_null_or_empty
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.mart.staging import parse_raw_rows
from tallyhouse.schema import LOCAL_TIME_ZONE, KEY, LINE_KEY

DRIFT_COLUMNS = ("country", "product_code", "source", "campaign_name")


def split_into_batches(updates: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the updates into at most `max_batches` contiguous `LINE_KEY` ranges that cover every row."""
    bound_aggs = [
        or_zero(agg_fn(name)) for name in LINE_KEY for agg_fn in (F.min, F.max)
    ]
    min_delivery_id, max_delivery_id, min_line_no, max_line_no = updates.select(
        *bound_aggs
    ).first()
    lines_per_delivery = max_line_no - min_line_no + 1
    key_space_size = (max_delivery_id - min_delivery_id + 1) * lines_per_delivery
    boundaries = sorted(
        {key_space_size * index // max_batches for index in range(max_batches + 1)}
    )

    def get_line_key(offset: int) -> Column:
        return build_struct(
            delivery_id=lit(min_delivery_id + offset // lines_per_delivery),
            line_no=lit(min_line_no + offset % lines_per_delivery),
        )

    def filter_key_range(first_key: Column, last_key: Column) -> DataFrame:
        # Only the `delivery_id` predicate can be pushed down to Parquet for data skipping.
        in_delivery_range = col("delivery_id").between(
            first_key["delivery_id"], last_key["delivery_id"]
        )
        return updates.filter(
            in_delivery_range & struct(*LINE_KEY).between(first_key, last_key)
        )

    return [
        filter_key_range(get_line_key(start), get_line_key(end - 1))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def find_incomplete_deliveries(updates: DataFrame) -> DataFrame:
    """Return the `delivery_id` of each delivery with a gap in its line numbers."""
    missing_counts = (
        updates.select(*LINE_KEY)
        .distinct()
        .groupBy("delivery_id")
        .agg(_count_missing_lines())
    )
    return missing_counts.filter(col("missing_lines") > 0).select("delivery_id")


def _count_missing_lines() -> Column:
    return (greatest(F.max("line_no"), lit(0)) - count_if(col("line_no") >= 1)).alias(
        "missing_lines"
    )


def audit_deliveries(updates: DataFrame) -> DataFrame:
    """Summarize each delivery's duplicate and missing lines, missing sale IDs and orders from earlier months."""
    is_missing_id = is_null_or_empty(col(KEY))
    is_late = ~is_missing_id & (
        month_start(col("order_ts_kyiv"))
        < month_start(to_local_time(col("sent_at"), LOCAL_TIME_ZONE))
    )
    line_counts = (
        parse_raw_rows(updates)
        .groupBy(
            *LINE_KEY,
            "sent_at",
            is_missing_id.alias("no_id"),
            is_late.alias("old_order"),
        )
        .count()
    )
    return line_counts.groupBy("delivery_id").agg(
        F.min("sent_at").alias("first_sent_at"),
        F.sum("count").alias("received_rows"),
        count("*").alias("distinct_lines"),
        _count_missing_lines(),
        count_if("no_id").alias("no_id_lines"),
        count_if("old_order").alias("old_order_lines"),
    )


def label_drift(staged_export: DataFrame, staged_updates: DataFrame) -> DataFrame:
    """Compare each label's share of the export with its share of the deduplicated update lines.

    `column_distance` is the total variation distance between the column's two distributions: 0 if
    they are identical and 1 if they have no label in common.
    """
    deduplicated_updates = staged_updates.select(*LINE_KEY, *DRIFT_COLUMNS).distinct()
    combined = staged_export.select(
        *DRIFT_COLUMNS, lit(True).alias("exported")
    ).unionByName(
        deduplicated_updates.select(*DRIFT_COLUMNS, lit(False).alias("exported"))
    )
    label_counts = materialize(
        combined.unpivot("exported", DRIFT_COLUMNS, "column_name", "label")
        .groupBy("column_name", "label")
        .agg(
            count_if("exported").alias("export_rows"),
            count_if(~col("exported")).alias("update_rows"),
        )
    )
    first_column_counts = label_counts.filter(col("column_name") == DRIFT_COLUMNS[0])
    shares = label_counts.withColumns(
        {
            f"{dataset}_share": try_divide(
                f"{dataset}_rows",
                first_column_counts.select(F.sum(f"{dataset}_rows")).scalar(),
            )
            for dataset in ("export", "update")
        }
    )
    distance = F.sum(F.abs(col("export_share") - col("update_share"))) / 2
    return shares.join(
        broadcast(shares.groupBy("column_name").agg(distance.alias("column_distance"))),
        "column_name",
    )
