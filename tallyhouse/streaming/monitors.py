"""Monitor the update stream for data quality issues, new refunds and refunds soon after a sale."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    try_divide,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.expressions import build_struct
from tallyhouse.functions.text import is_null_or_empty, is_placeholder_id
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.mart.fact import AGENT_LIST
from tallyhouse.plans.mart.staging import malformed_columns, stage_sales, staged_date
from tallyhouse.schema import KEY, ORDER_DATE
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.streaming.runner import BatchLog, start_query

QUALITY_WINDOWS = "quality_windows"
QUICK_REFUNDS = "quick_refunds"
QUICK_REFUND_LIMIT = timedelta(hours=336)
_TIME_BUCKET_SIZE = timedelta(hours=3)
# Maps each alert type to the flag column that triggers it.
ALERT_FLAGS = {"refund": "has_refund", "chargeback": "has_chargeback"}


def quality_window_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of `start_quality_windows`."""
    return KeyedTable(spark, f"{out_dir}/{QUALITY_WINDOWS}", ["window_start"])


def start_quality_windows(
    updates: DataFrame,
    out_dir: str,
    every: str | None = None,
    duration: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Count missing ids, parsed order dates and malformed rows in sliding windows over `sent_at`.

    Rows are counted as received, including duplicates. There is no watermark, so late rows still update
    their windows. The state is one row per window, and a micro-batch upserts only the windows it changes.
    """
    has_key = col("keyed")
    window_metrics = (
        updates.select(
            "sent_at",
            (~is_null_or_empty(col(KEY))).alias("keyed"),
            staged_date(ORDER_DATE).value.isNotNull().alias("parsed"),
            (malformed_columns() != "").alias("malformed"),
        )
        .groupBy(window("sent_at", duration, slide))
        .agg(
            count("*").alias("received_rows"),
            count_if(~has_key).alias("no_id_rows"),
            count_if(has_key).alias("staged_rows"),
            count_if(has_key & col("parsed")).alias("parsed_order_rows"),
            count_if(has_key & col("malformed")).alias("malformed_rows"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
        .withColumn("parse_rate", try_divide("parsed_order_rows", "staged_rows"))
    )
    table = quality_window_table(updates.sparkSession, out_dir)

    def upsert_batch(changed_windows: DataFrame, _batch_id: int) -> None:
        table.upsert(materialize(changed_windows))

    return start_query(
        window_metrics, upsert_batch, out_dir, QUALITY_WINDOWS, every, "update"
    )


class AlertStore:
    """Stores one alert per exported sale and flag that is set in an update but not in the export.

    A late-arriving update with an earlier `sent_at` moves `first_sent_at` back without raising a new alert.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.watched = KeyedTable(spark, f"{out_dir}/watched_sales", [KEY])
        self.table = KeyedTable(spark, f"{out_dir}/refund_alerts", [KEY, "alert_type"])

    def seed(self, fact: DataFrame) -> None:
        """Initialize the table of monitored sales, unless an earlier run already did."""
        if self.watched.version is None:
            existing_flags = _active_alert_types().alias("flagged")
            self.watched.replace(
                fact.select(
                    KEY, existing_flags, AGENT_LIST, "product_name", "revenue_total"
                )
            )

    def merge(self, staged_updates: DataFrame) -> None:
        """Upsert a micro-batch's alerts, aggregating to one row per sale and flag before the join."""
        flag_events = staged_updates.select(
            KEY, explode(_active_alert_types()).alias("alert_type"), "sent_at"
        )
        alerts = (
            flag_events.groupBy(KEY, "alert_type")
            .agg(F.min("sent_at").alias("first_sent_at"))
            .join(self.watched.lookup(flag_events), KEY)
            .filter(~array_contains("flagged", col("alert_type")))
            .drop("flagged")
        )

        def keep_earliest_alert(old: Column, new: Column) -> Column:
            return when(new["first_sent_at"] < old["first_sent_at"], new).otherwise(old)

        self.table.upsert(alerts, keep_earliest_alert, keys=flag_events)

    def read(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self.table.read()


def _active_alert_types() -> Column:
    return array_compact(
        array(
            *[when(col(flag), alert_type) for alert_type, flag in ALERT_FLAGS.items()]
        )
    )


def quick_refund_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of `start_quick_refunds`."""
    return KeyedTable(spark, f"{out_dir}/{QUICK_REFUNDS}", [KEY])


def start_quick_refunds(
    updates: DataFrame,
    out_dir: str,
    every: str | None = None,
    limit: timedelta = QUICK_REFUND_LIMIT,
) -> StreamingQuery:
    """Maintain a table of sales reported as refunded within `limit` of being reported as not refunded.

    Reports can arrive out of order, so all of them are logged. Each micro-batch recomputes the matches
    for its sales from the logged reports sent within `limit` of its time range; Parquet predicate
    pushdown skips the rest. A new report can add a match or replace it, but never remove one.
    """
    report_log = BatchLog(updates.sparkSession, f"{out_dir}/refund_reports")
    table = quick_refund_table(updates.sparkSession, out_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid_sales = stage_sales(batch).filter(~is_placeholder_id(col(KEY)))
        reports = report_log.append(
            valid_sales.select(KEY, "sent_at", "has_refund").dropna().distinct(),
            batch_id,
        )
        bound_exprs = (F.min("sent_at") - limit).alias("start"), (
            F.max("sent_at") + limit
        ).alias("end")
        (bounds,) = reports.agg(*bound_exprs).toArrow().to_pylist()
        in_range = report_log.read().filter(
            col("sent_at").between(lit(bounds["start"]), lit(bounds["end"]))
        )
        candidates = salted_join(
            in_range, reports.select(KEY).distinct(), [KEY], ["sent_at"], "left_semi"
        )
        table.upsert(
            first_quick_refunds(candidates, limit), keep_earliest_refund, keys=reports
        )

    def keep_earliest_refund(old: Column, new: Column) -> Column:
        return when(new["refund_sent_at"] <= old["refund_sent_at"], new).otherwise(old)

    return start_query(updates, process_batch, out_dir, QUICK_REFUNDS, every)


def first_quick_refunds(
    reports: DataFrame, limit: timedelta = QUICK_REFUND_LIMIT
) -> DataFrame:
    """Return each sale's earliest refund within `limit` after a clean (non-refund) report, with both timestamps.

    Avoids a self-join, and buckets reports by time so that sorting a hot key is spread across many tasks.
    Only a bucket's first refund can be the earliest match for a clean report in an earlier bucket,
    so the per-sale window needs just one row per bucket.
    """
    sent_at = col("sent_at")
    has_refund = col("has_refund")
    limit_us, bucket_us = (
        delta // timedelta(microseconds=1)
        for delta in (limit, min(limit, _TIME_BUCKET_SIZE))
    )
    # Sort refunds first on ties so that a clean report with the same timestamp does not match.
    bucket_window = Window.partitionBy(KEY, "period").orderBy(
        sent_at, desc("has_refund")
    )
    match = build_struct(refund_sent_at=sent_at, clean_sent_at=col("clean_before"))
    buckets = (
        reports.withColumn(
            "period", unix_micros(sent_at) - pmod(unix_micros(sent_at), lit(bucket_us))
        )
        .withColumn(
            "clean_before", F.max(when(~has_refund, sent_at)).over(bucket_window)
        )
        .groupBy(KEY, "period")
        .agg(
            F.min(when(has_refund, sent_at)).alias("first_refund"),
            F.max(when(~has_refund, sent_at)).alias("last_clean"),
            F.min(when(has_refund & col("clean_before").isNotNull(), match)).alias(
                "within"
            ),
        )
    )
    first_refund = col("first_refund")
    in_bucket_match = col("within")
    preceding_window = (
        Window.partitionBy(KEY)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_clean = F.max("last_clean").over(preceding_window)
    is_within_limit = unix_micros(first_refund) - unix_micros(prev_clean) <= limit_us
    first_match = (
        when(in_bucket_match["refund_sent_at"] == first_refund, in_bucket_match)
        .when(
            is_within_limit,
            build_struct(refund_sent_at=first_refund, clean_sent_at=prev_clean),
        )
        .otherwise(in_bucket_match)
    )
    matches = (
        buckets.select(KEY, first_match.alias("match"))
        .groupBy(KEY)
        .agg(F.min("match").alias("match"))
    )
    return matches.filter(col("match").isNotNull()).select(
        KEY, "match.clean_sent_at", "match.refund_sent_at"
    )
