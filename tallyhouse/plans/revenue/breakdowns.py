"""Revenue breakdowns by dimension, time zone, hour and sale size."""

from functools import reduce
from itertools import compress, product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    grouping_id,
    hour,
    inline,
    lag,
    least,
    lit,
    rank,
    row_number,
    sequence,
    struct,
    weekday,
    when,
    year,
)

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.money import TOTAL_TYPE, or_zero, ratio, total
from tallyhouse.operators.aggregates import compute_cube_totals
from tallyhouse.operators.ranking import compute_value_positions
from tallyhouse.plans.mart.fact import filter_dated_sales
from tallyhouse.plans.revenue.growth import sales_and_revenue_aggs
from tallyhouse.schema import AGENT, LOCAL_TIME_ZONE, REPORTING_TIME_ZONES
from tallyhouse.sources.buckets import task_count

CUBE_DIMENSIONS = ("country", "source", "product_name")
CUBE_INPUT_BYTES_PER_TASK = 4 << 20
PERCENTILES = 100


def revenue_cube(credited: DataFrame) -> DataFrame:
    """Aggregate sales, revenue, discounts and distinct agents for every subset of `CUBE_DIMENSIONS`.

    Each sale is attributed to its first agent to avoid double counting. Rows are pre-aggregated by all
    dimensions and agent before expanding into the eight grouping sets. Distinct agents are counted by
    flagging one row per agent and group, so no task collects (group, agent) pairs. Flagging repartitions
    by agent, with the partition count scaled to the input size; no agent has more rows than the cube.
    """
    is_first_agent = col("agent_no") == 1
    agent_totals = credited.groupBy(*CUBE_DIMENSIONS, AGENT).agg(
        count_if(is_first_agent).alias("sales"),
        total(when(is_first_agent, col("revenue_total"))).alias("revenue"),
        total(when(is_first_agent, col("discount_amount"))).alias("discounts"),
    )
    levels = enumerate(product((True, False), repeat=len(CUBE_DIMENSIONS)))
    first_row_flags = {
        f"first_{level}": _is_first_agent_row({*compress(CUBE_DIMENSIONS, mask)})
        for level, mask in levels
    }
    return compute_cube_totals(
        agent_totals.repartition(
            task_count(credited, CUBE_INPUT_BYTES_PER_TASK), AGENT
        ).withColumns(first_row_flags),
        CUBE_DIMENSIONS,
        F.sum("sales").alias("sales_count"),
        total("revenue").alias("revenue_total"),
        total("discounts").alias("discount_total"),
        array(*map(count_if, first_row_flags))[grouping_id().cast("int")].alias(
            "agent_count"
        ),
    )


def _is_first_agent_row(grouping_set: set[str]) -> Column:
    """Flag the first row per agent and group. Any subset of three dimensions is a prefix of one of their rotations."""
    rotations = (
        CUBE_DIMENSIONS[start:] + CUBE_DIMENSIONS[:start]
        for start in range(len(CUBE_DIMENSIONS))
    )
    sort_cols = next(
        sort_cols
        for sort_cols in rotations
        if set(sort_cols[: len(grouping_set)]) == grouping_set
    )
    window = Window.partitionBy(AGENT).orderBy(*sort_cols)
    key_changes = (
        ~col(name).eqNullSafe(lag(name).over(window))
        for name in sort_cols[: len(grouping_set)]
    )
    return col(AGENT).isNotNull() & reduce(
        or_, key_changes, row_number().over(window) == 1
    )


def top_products_by_country(fact: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` products by revenue per country and year, including ties, with their revenue share.

    Sales are pre-aggregated, so each window partition has one row per product regardless of sales volume.
    """
    window = Window.partitionBy("country", "sale_year")
    return (
        filter_dated_sales(fact)
        .groupBy("country", year("sale_month").alias("sale_year"), "product_name")
        .agg(*sales_and_revenue_aggs())
        .withColumns(
            {
                "revenue_rank": rank()
                .over(window.orderBy(desc("revenue_total")))
                .cast("long"),
                "revenue_share": ratio(
                    "revenue_total", F.sum("revenue_total").over(window)
                ),
            }
        )
        .filter(col("revenue_rank") <= top_n)
    )


def campaign_performance(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, rebills, discounts and refunds by campaign and source.

    The discount rate includes only sales with a positive list price.
    """
    has_list_price = col("original_amount") > 0
    discounts, list_total = (
        total(when(has_list_price, col(name)))
        for name in ("discount_amount", "original_amount")
    )
    return fact.groupBy("campaign_name", "source").agg(
        *sales_and_revenue_aggs(),
        total("revenue_rebills_only").alias("rebill_revenue"),
        ratio(discounts, list_total).alias("discount_rate"),
        ratio(count_if("has_refund"), count("*")).alias("refund_rate"),
        F.min("order_ts_kyiv").alias("first_order_ts"),
        F.max("order_ts_kyiv").alias("last_order_ts"),
    )


def revenue_by_time_zone(fact: DataFrame) -> DataFrame:
    """Aggregate orders by month in each reporting time zone; `shifted_sales` counts those outside their Kyiv month."""
    timestamp_cols = {LOCAL_TIME_ZONE: "order_ts_kyiv"} | {
        zone: f"order_ts_{name}" for name, zone in REPORTING_TIME_ZONES.items()
    }
    months = [
        struct(
            lit(zone).alias("time_zone"), month_start(col(column)).alias("order_month")
        )
        for zone, column in timestamp_cols.items()
    ]
    is_shifted = col("order_month") != month_start(col("order_ts_kyiv"))
    return (
        fact.filter(col("order_ts_kyiv").isNotNull())
        .select("order_ts_kyiv", "revenue_total", inline(array(*months)))
        .groupBy("time_zone", "order_month")
        .agg(*sales_and_revenue_aggs(), count_if(is_shifted).alias("shifted_sales"))
    )


def order_hour_profile(fact: DataFrame) -> DataFrame:
    """Return orders and revenue for all 168 hours of the week in New York time; Monday is weekday 1."""
    hour_of_week = (weekday("order_ts_ny") * 24 + hour("order_ts_ny")).alias("slot")
    hourly_totals = (
        fact.filter(col("order_ts_kyiv").isNotNull())
        .groupBy(hour_of_week)
        .agg(*sales_and_revenue_aggs())
    )
    hour_spine = fact.sparkSession.range(0, 7 * 24, numPartitions=1).toDF("slot")
    sales_count = or_zero("sales_count")
    return hour_spine.join(hourly_totals, "slot", "left").select(
        (floor(col("slot") / 24) + 1).cast("int").alias("weekday_no"),
        (col("slot") % 24).cast("int").alias("hour_no"),
        sales_count.alias("sales_count"),
        or_zero("revenue_total").cast(TOTAL_TYPE).alias("revenue_total"),
        ratio(sales_count, F.sum(sales_count).over(Window.partitionBy())).alias(
            "sales_share"
        ),
    )


def revenue_concentration(fact: DataFrame) -> DataFrame:
    """Return revenue by sales percentile, largest first, with the cumulative share of positive revenue.

    Sales with equal revenue are interchangeable, so only distinct amounts are sorted, and each
    amount's range of row positions is split across the percentiles it overlaps.
    """
    total_rows = col("group_rows")
    revenue = col("revenue_total")

    def percentile_at(position: Column) -> Column:
        return call_function("div", (position - 1) * PERCENTILES, total_rows) + 1

    def last_position_of(percentile: Column) -> Column:
        return call_function(
            "div", percentile * total_rows + PERCENTILES - 1, lit(PERCENTILES)
        )

    percentile_range = sequence(
        percentile_at(col("rows_before") + 1), percentile_at(col("rows_through"))
    )
    percentile = col("percentile_no")
    sales_count = least("rows_through", last_position_of(percentile)) - greatest(
        "rows_before", last_position_of(percentile - 1)
    )
    positive_revenue = F.sum("gains")
    running_window = Window.orderBy("percentile_no")
    return (
        compute_value_positions(fact, "revenue_total", descending=True)
        .withColumn("percentile_no", explode(percentile_range))
        .withColumn("sales", sales_count)
        .filter(col("sales") > 0)
        .groupBy(percentile.cast("int").alias("percentile_no"))
        .agg(
            F.sum("sales").alias("sales_count"),
            F.min(revenue).alias("min_revenue"),
            F.max(revenue).alias("max_revenue"),
            total(revenue * col("sales")).alias("revenue_total"),
            total(when(revenue > 0, revenue * col("sales"))).alias("gains"),
        )
        .withColumn(
            "cumulative_share",
            ratio(
                positive_revenue.over(running_window),
                positive_revenue.over(Window.partitionBy()),
            ),
        )
        .drop("gains")
    )
