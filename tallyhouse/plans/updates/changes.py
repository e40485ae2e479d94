"""Change tracking for updates: a change feed, sale version history and as-reported monthly revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    explode,
    floor,
    lag,
    lead,
    row_number,
    struct,
    unix_seconds,
    when,
)

from tallyhouse.functions.calendar import month_start, to_local_time
from tallyhouse.functions.expressions import isolate_codegen
from tallyhouse.functions.money import NET_AMOUNT_TYPE, or_zero, total
from tallyhouse.functions.text import join_names_where
from tallyhouse.operators.aggregates import aggregate_by_key
from tallyhouse.operators.reuse import filter_without_pushdown, bloom_semi_join
from tallyhouse.plans.mart.fact import (
    FACT_COLUMNS,
    FACT_STATE_COLUMNS,
    REVENUE_COMPONENTS,
    SALE_TIME_COLUMNS,
    add_revenue,
    aggregate_by_sale,
    filter_dated_sales,
    build_fact_from_state,
    build_fact_with_agents,
)
from tallyhouse.plans.mart.staging import stage_sales
from tallyhouse.plans.revenue.growth import sales_and_revenue_aggs
from tallyhouse.plans.updates.stores import merge_sales
from tallyhouse.schema import KEY

TRACKED_COLUMNS = (
    "revenue_total",
    "has_refund",
    "has_chargeback",
    "subscription_end_ts_kyiv",
)
_TRACKED_STATE_COLUMNS = (*REVENUE_COMPONENTS, *TRACKED_COLUMNS[1:])
_SECONDS_PER_HOUR = 3_600


def find_changed_sales(fact: DataFrame, staged_updates: DataFrame) -> DataFrame:
    """Return the new fact rows for inserted or updated sales, with the previous row in `old` (null for inserts).

    Both `fact` and the result include `sales_agents`. Each side of the join has one row per sale.
    """
    old = col("old")
    merged = struct(*merge_sales(col("old"), col("incoming"), FACT_STATE_COLUMNS))
    joined = (
        aggregate_by_sale(staged_updates, FACT_STATE_COLUMNS)
        .select(KEY, struct(*FACT_STATE_COLUMNS).alias("incoming"))
        .join(fact.select(KEY, struct("*").alias("old")), KEY, "left")
        .select(KEY, isolate_codegen(merged).alias("new"), old)
    )
    has_changed = col("new") != struct(
        *[old[name].alias(name) for name in FACT_STATE_COLUMNS]
    )
    return build_fact_from_state(
        filter_without_pushdown(joined, old.isNull() | has_changed).select(
            KEY, "new.*", old
        )
    )


def build_change_feed(raw_export: DataFrame, staged_updates: DataFrame) -> DataFrame:
    """Return one row per inserted or updated sale, with its changed columns and revenue delta.

    The raw export is filtered to the sale keys in the updates before it is staged and consolidated.
    """
    affected_sales = stage_sales(
        bloom_semi_join(raw_export, staged_updates.select(KEY))
    )
    old = col("old")
    revenue = col("revenue_total")
    changed_columns = join_names_where(
        {name: ~col(name).eqNullSafe(old[name]) for name in FACT_COLUMNS}
    )
    return find_changed_sales(
        build_fact_with_agents(affected_sales), staged_updates
    ).select(
        KEY,
        when(old.isNull(), "insert").otherwise("update").alias("change_type"),
        when(old.isNotNull(), changed_columns).alias("changed_columns"),
        old["revenue_total"].alias("old_revenue"),
        revenue.alias("new_revenue"),
        (revenue - or_zero(old["revenue_total"]))
        .cast(NET_AMOUNT_TYPE)
        .alias("revenue_change"),
    )


def build_sale_history(
    staged_export: DataFrame, staged_updates: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of `TRACKED_COLUMNS` per sale, with each version valid from its `sent_at`.

    `valid_from` is null for the version from the export, and `valid_to` is null for the current version.

    A delivery that increases no running maximum within its hour cannot increase one overall. Dropping
    those per hour mitigates skew: a hot key is spread across tasks and few rows reach its per-sale window.
    """
    deliveries = aggregate_by_key(
        staged_updates, [KEY, "sent_at"], _TRACKED_STATE_COLUMNS
    )
    hour_window = Window.partitionBy(
        KEY, floor(unix_seconds("sent_at") / _SECONDS_PER_HOUR)
    ).orderBy("sent_at")
    candidate_changes = _filter_changed_rows(
        _with_running_max(deliveries, _TRACKED_STATE_COLUMNS, hour_window),
        _TRACKED_STATE_COLUMNS,
        hour_window,
    )
    events = aggregate_by_key(staged_export, KEY, _TRACKED_STATE_COLUMNS).unionByName(
        candidate_changes, allowMissingColumns=True
    )

    sale_window = Window.partitionBy(KEY).orderBy(asc_nulls_first("sent_at"))
    states = add_revenue(_with_running_max(events, _TRACKED_STATE_COLUMNS, sale_window))
    return _filter_changed_rows(states, TRACKED_COLUMNS, sale_window).select(
        KEY,
        row_number().over(sale_window).alias("version_no"),
        col("sent_at").alias("valid_from"),
        lead("sent_at").over(sale_window).alias("valid_to"),
        *TRACKED_COLUMNS,
    )


def revenue_as_reported(staged_export: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Return monthly revenue as of the close of each UTC month in which `raw_updates` were sent.

    To avoid rebuilding the fact table for every close, each sale gets one state per month in which it
    was updated. States are aggregated by validity interval, and only the aggregates are exploded per close.
    """
    state_columns = (*SALE_TIME_COLUMNS, *REVENUE_COMPONENTS)
    updates_with_month = raw_updates.withColumn(
        "since", month_start(to_local_time(col("sent_at"), "UTC"))
    )
    close_months = updates_with_month.select(collect_set("since")).scalar()
    combined = staged_export.unionByName(
        stage_sales(updates_with_month), allowMissingColumns=True
    )
    sale_window = Window.partitionBy(KEY).orderBy(asc_nulls_first("since"))
    states = _with_running_max(
        aggregate_by_key(combined, [KEY, "since"], state_columns),
        state_columns,
        sale_window,
    )
    close_month = col("close_month")
    valid_from = col("since")
    valid_to = col("until")
    return (
        filter_dated_sales(
            add_revenue(states).withColumn("until", lead("since").over(sale_window))
        )
        .groupBy(valid_from, valid_to, "sale_month")
        .agg(*sales_and_revenue_aggs())
        .withColumn("closes", close_months)
        .withColumn("close_month", explode("closes"))
        .filter(
            (valid_from.isNull() | (valid_from <= close_month))
            & (valid_to.isNull() | (close_month < valid_to))
        )
        .groupBy(close_month, "sale_month")
        .agg(
            F.sum("sales_count").alias("sales_count"),
            total("revenue_total").alias("revenue_total"),
        )
    )


def _with_running_max(
    df: DataFrame, columns: Sequence[str], order: WindowSpec
) -> DataFrame:
    cumulative_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {name: F.max(name).over(cumulative_window) for name in columns}
    )


def _filter_changed_rows(
    df: DataFrame, columns: Sequence[str], order: WindowSpec
) -> DataFrame:
    """Keep the first row of each window partition and any row whose `columns` differ from the previous row."""
    values: Column = struct(*columns)
    return (
        df.withColumn("_same", values.eqNullSafe(lag(values).over(order)))
        .filter(~col("_same"))
        .drop("_same")
    )
