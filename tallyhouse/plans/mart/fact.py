"""Consolidate staged rows into one row per sale and build the fact table.

A sale can have multiple rows because of additional agents, stale versions and corrections. Each
value is aggregated as the maximum over those rows, so the result is unaffected by row order or
duplicates, and consolidated rows can be merged incrementally with later ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, when

from tallyhouse.functions.calendar import month_label
from tallyhouse.functions.money import AMOUNT_TYPE, NET_AMOUNT_TYPE, or_zero
from tallyhouse.functions.text import MISSING_LABEL, join_names
from tallyhouse.operators.aggregates import aggregate_by_key
from tallyhouse.operators.temporal import (
    add_elapsed_days,
    add_zone_columns,
    bucket_by_month,
)
from tallyhouse.schema import (
    AGENT,
    FLAG_COLUMNS,
    LOCAL_TIME_ZONE,
    KEY,
    REPORTING_TIME_ZONES,
    SALE_LABELS,
)

AGENTS = "sales_agents"
AGENT_LIST = "sales_agent_list"

SALE_TIME_COLUMNS = ("order_ts_kyiv", "subscription_start_ts_kyiv")
REVENUE_COMPONENTS = ("total_amount", "total_rebill_amount", "returned_amount")
SALE_VALUE_COLUMNS = (
    *SALE_LABELS,
    "order_ts_kyiv",
    "return_ts_kyiv",
    "last_rebill_ts_kyiv",
    "subscription_start_ts_kyiv",
    "subscription_end_ts_kyiv",
    "subscription_duration_months",
    *FLAG_COLUMNS,
    "total_amount",
    "discount_amount",
    "number_of_rebills",
    "original_amount",
    "returned_amount",
    "total_rebill_amount",
)
FACT_COLUMNS = (
    KEY,
    *SALE_LABELS,
    AGENT_LIST,
    "order_ts_kyiv",
    "order_ts_utc",
    "order_ts_ny",
    "return_ts_kyiv",
    "return_ts_utc",
    "return_ts_ny",
    "days_to_refund",
    "subscription_start_ts_kyiv",
    "subscription_end_ts_kyiv",
    "subscription_duration_months",
    *FLAG_COLUMNS,
    "original_amount",
    "discount_amount",
    "total_amount",
    "number_of_rebills",
    "total_rebill_amount",
    "returned_amount",
    "revenue_total",
    "revenue_rebills_only",
)
# The consolidated columns needed to derive the full fact table.
FACT_STATE_COLUMNS = (
    *[name for name in SALE_VALUE_COLUMNS if name in FACT_COLUMNS],
    AGENTS,
)


def aggregate_by_sale(
    staged: DataFrame, columns: Sequence[str] = (*SALE_VALUE_COLUMNS, AGENTS)
) -> DataFrame:
    """Aggregate to one row per sale with the given columns; `sales_agents` is an array of agent names."""
    flag_columns = [name for name in columns if name in FLAG_COLUMNS]
    max_columns = [name for name in columns if name not in (*flag_columns, AGENTS)]
    collect_columns = {AGENT: AGENTS} if AGENTS in columns else None
    return aggregate_by_key(
        staged, KEY, max_columns, flag_columns, collect_columns
    ).select(KEY, *columns)


def consolidate_sales(staged: DataFrame) -> DataFrame:
    """Return one row per sale with each column's maximum and the distinct agents joined into a string."""
    return aggregate_by_sale(staged).select(
        KEY, *SALE_VALUE_COLUMNS, join_names(col(AGENTS)).alias(AGENT_LIST)
    )


def net_revenue(components: Sequence[Column | str] = REVENUE_COMPONENTS) -> Column:
    """Return the initial charge plus rebills minus refunds, treating nulls as zero."""
    charged, rebilled, refunded = map(or_zero, components)
    return (charged + rebilled - refunded).cast(NET_AMOUNT_TYPE)


def add_revenue(df: DataFrame) -> DataFrame:
    """Add `revenue_total` and `revenue_rebills_only`. Discounts and chargebacks are not subtracted."""
    rebills = or_zero("total_rebill_amount").cast(AMOUNT_TYPE)
    return df.withColumns(
        {"revenue_total": net_revenue(), "revenue_rebills_only": rebills}
    )


def sales_fact(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the fact table from consolidated sales, adding UTC and New York times, days to refund and revenue.

    The columns in `keep` are appended after `FACT_COLUMNS`.
    """
    fact = add_zone_columns(
        sales,
        ["order_ts_kyiv", "return_ts_kyiv"],
        LOCAL_TIME_ZONE,
        REPORTING_TIME_ZONES,
    )
    fact = add_elapsed_days(fact, "order_ts_kyiv", "return_ts_kyiv", "days_to_refund")
    return add_revenue(fact).select(*FACT_COLUMNS, *keep)


def build_fact_from_state(sales: DataFrame) -> DataFrame:
    """Build the fact table from sales with `FACT_STATE_COLUMNS`, appending any non-fact input columns."""
    extra_columns = [name for name in sales.columns if name not in FACT_COLUMNS]
    return sales_fact(
        sales.withColumn(AGENT_LIST, join_names(col(AGENTS))), keep=extra_columns
    )


def build_fact_with_agents(staged: DataFrame) -> DataFrame:
    """Build the fact table from staged rows, including each sale's agents as the `sales_agents` array."""
    return build_fact_from_state(aggregate_by_sale(staged, FACT_STATE_COLUMNS))


def sale_agent_bridge(staged: DataFrame) -> DataFrame:
    """Return distinct (sale, agent) pairs. `sales_agent_list` is display-only, as names can contain commas."""
    return staged.filter(col(AGENT).isNotNull()).select(KEY, AGENT).distinct()


def build_credited_sales(staged: DataFrame) -> DataFrame:
    """Return one row per (sale, agent) pair, with the sale's consolidated values and full revenue.

    `staged_rows` is the pair's source row count and `agent_count` is the number of agents on the sale.
    `agent_no` numbers the agents from 1 in name order, so `agent_no = 1` selects each sale once.

    This is equivalent to joining the bridge table to the fact table, but stages the export only once.
    Rows are pre-aggregated by pair before the window, so a hot key sends only one row per agent to its task.
    """
    sale_agents = aggregate_by_key(
        staged, [KEY, AGENT], SALE_VALUE_COLUMNS, count_col="staged_rows"
    )
    agent_order_window = Window.partitionBy(KEY).orderBy(AGENT)
    sale_window = agent_order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    credited = sale_agents.select(
        KEY,
        AGENT,
        "staged_rows",
        count("*").over(sale_window).alias("agent_count"),
        row_number().over(agent_order_window).alias("agent_no"),
        *[F.max(name).over(sale_window).alias(name) for name in SALE_VALUE_COLUMNS],
    )
    return add_revenue(credited)


def product_label() -> Column:
    """Return the product code, falling back to the product name when the code is missing."""
    return when(col("product_code") == MISSING_LABEL, col("product_name")).otherwise(
        col("product_code")
    )


def sale_time() -> Column:
    """Return the sale timestamp: the order time, falling back to the subscription start."""
    return coalesce(*SALE_TIME_COLUMNS)


def sale_month_label() -> Column:
    """Return the sale month as `YYYY-MM` or `undated`, aliased to `month_label`."""
    return month_label(sale_time()).alias("month_label")


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Filter to sales with a sale timestamp, and add `sale_month` and `sale_date`."""
    return bucket_by_month(sales, SALE_TIME_COLUMNS, "sale_month").withColumn(
        "sale_date", sale_time().cast("date")
    )
