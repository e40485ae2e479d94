"""Approximate profiles that shuffle bounded-size sketches instead of individual values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
)

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.money import NET_AMOUNT_TYPE
from tallyhouse.operators.aggregates import compute_cube_totals
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.mart.fact import SALE_TIME_COLUMNS, sale_month_label
from tallyhouse.schema import AGENT, KEY

# 2^14 registers give distinct counts a standard error of 0.8 percent.
HLL_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_MEASURES = ("revenue_total", "discount_amount")
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Amounts below this have at most 15 digits, so the sketch's round trip through doubles is lossless.
_EXACT_DOUBLE_LIMIT = 10**11

FREQUENT_COLUMNS = (KEY, AGENT, "product_code", "campaign_name")
# With this many counters the count error is under 0.1 percent of the rows, so the threshold keeps
# every value above 1 percent and none below 0.5 percent.
MAX_TRACKED_ITEMS = 3_000
MIN_FREQUENT_SHARE = 0.0075
_MERGE_TASKS = 64


def approx_distinct_sales(staged: DataFrame) -> DataFrame:
    """Estimate distinct sale and agent counts by month and source, including totals.

    HyperLogLog sketches are built once by month and source, then merged to compute the totals.
    """
    months = [month_start(col(name)).alias(name) for name in SALE_TIME_COLUMNS]
    base_sketches = staged.groupBy(*months, "source").agg(
        count("*").alias("rows"),
        *[hll_sketch_agg(name, HLL_PRECISION).alias(name) for name in (KEY, AGENT)],
    )
    return compute_cube_totals(
        base_sketches.select("*", sale_month_label()),
        ["month_label", "source"],
        F.sum("rows").alias("staged_rows"),
        hll_sketch_estimate(hll_union_agg(KEY)).alias("approx_sales"),
        hll_sketch_estimate(hll_union_agg(AGENT)).alias("approx_agents"),
    )


def approx_amount_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of per-sale revenue and discount by product. Each estimate is an observed value."""
    group_cols = ["product_code", "measure_name"]
    value = col("value")
    values = fact.unpivot(
        "product_code", QUANTILE_MEASURES, "measure_name", "value"
    ).filter(value.isNotNull())
    percentiles = percentile_approx(
        value.cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = materialize(
        values.groupBy(*group_cols).agg(
            count("*").alias("value_count"),
            *[
                percentiles[index].cast(NET_AMOUNT_TYPE).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )
    if estimates.filter(
        greatest(*map(F.abs, QUANTILES)) >= _EXACT_DOUBLE_LIMIT
    ).isEmpty():
        return estimates
    nearest_values = [
        F.min(struct(F.abs(value - col(name)), value))["value"].alias(name)
        for name in QUANTILES
    ]
    return (
        values.join(estimates, group_cols)
        .groupBy(*group_cols, "value_count")
        .agg(*nearest_values)
    )


def approx_frequent_values(raw: DataFrame) -> DataFrame:
    """Return the ids, agents, products and campaigns that appear in about 1 percent of rows or more."""

    def build_sketch(name: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", coalesce(name, lit("")), lit(MAX_TRACKED_ITEMS)
        )

    def estimate_top_k(name: str) -> Column:
        merged = call_function(
            "approx_top_k_combine", col(name), lit(MAX_TRACKED_ITEMS)
        )
        return call_function(
            "approx_top_k_estimate", merged, lit(round(2 / MIN_FREQUENT_SHARE))
        )

    # Merge in two stages so that no single task receives the sketches from every partition.
    partial_sketches = (
        raw.withColumn("merge_task", pmod(spark_partition_id(), _MERGE_TASKS))
        .groupBy("merge_task")
        .agg(
            count("*").alias("rows"),
            *[build_sketch(name).alias(name) for name in FREQUENT_COLUMNS],
        )
    )
    return (
        partial_sketches.groupBy(lit(True))
        .agg(
            F.sum("rows").alias("total_rows"),
            *[estimate_top_k(name).alias(name) for name in FREQUENT_COLUMNS],
        )
        .unpivot("total_rows", FREQUENT_COLUMNS, "column_name", "top")
        .select(
            "column_name", inline("top").alias("label", "approx_rows"), "total_rows"
        )
        .filter(
            (col("label") != "")
            & (col("approx_rows") >= col("total_rows") * MIN_FREQUENT_SHARE)
        )
    )
