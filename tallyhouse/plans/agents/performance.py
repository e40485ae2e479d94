"""Agent performance metrics from the output of `build_credited_sales`. `N/A` is treated as an agent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.functions.money import (
    TOTAL_TYPE,
    ratio,
    share_remainder,
    total,
    truncated_share,
)
from tallyhouse.operators.ranking import add_rank
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.mart.fact import filter_dated_sales
from tallyhouse.schema import AGENT

KPI_COLUMNS = (
    AGENT,
    "sales_count",
    "total_revenue",
    "avg_revenue_per_sale",
    "avg_discount_per_sale",
    "revenue_rank",
)


def kpi_sum_inputs() -> dict[str, Column]:
    """Return the per-sale expressions to sum for agent KPIs, keyed by output column."""
    return {
        "sales_count": lit(1),
        "total_revenue": col("revenue_total"),
        "discount_count": col("discount_amount").isNotNull().cast("int"),
        "discount_total": col("discount_amount"),
    }


def rank_agents(agent_totals: DataFrame) -> DataFrame:
    """Add averages and `revenue_rank` to the per-agent sums of `kpi_sum_inputs`."""
    metrics = {
        "total_revenue": col("total_revenue").cast(TOTAL_TYPE),
        "avg_revenue_per_sale": ratio("total_revenue", "sales_count"),
        "avg_discount_per_sale": ratio("discount_total", "discount_count"),
    }
    return add_rank(
        agent_totals.withColumns(metrics), [desc("total_revenue")], "revenue_rank"
    )


def format_kpi_report(ranked: DataFrame) -> DataFrame:
    """Select the leaderboard columns and sort by rank, then agent."""
    return ranked.select(*KPI_COLUMNS).orderBy("revenue_rank", AGENT)


def agent_kpis(credited: DataFrame) -> DataFrame:
    """Compute agent KPIs and rank by revenue; ties share a rank and leave a gap.

    Every agent on a sale is credited with its full revenue, so the sum across agents may exceed company revenue.
    The mean discount excludes sales with a null discount.
    """
    totals = credited.groupBy(AGENT).agg(
        *[F.sum(expr).alias(name) for name, expr in kpi_sum_inputs().items()]
    )
    return format_kpi_report(rank_agents(totals))


def monthly_leaderboard(credited: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top agents by revenue, including ties, with their overall rank in the previous month."""
    monthly = (
        filter_dated_sales(credited)
        .groupBy("sale_month", AGENT)
        .agg(
            count("*").alias("sales_count"),
            total("revenue_total").alias("total_revenue"),
        )
    )
    agent_window = Window.partitionBy(AGENT).orderBy("sale_month")
    sold_last_month = lag("sale_month").over(agent_window) == add_months(
        "sale_month", -1
    )
    return (
        add_rank(monthly, [desc("total_revenue")], "revenue_rank", by=["sale_month"])
        .withColumn(
            "prev_rank", when(sold_last_month, lag("revenue_rank").over(agent_window))
        )
        .filter(col("revenue_rank") <= top_n)
    )


def split_credit(credited: DataFrame) -> DataFrame:
    """Split each sale's revenue equally among its agents, allocating the remainder to the first by name.

    `split_revenue` sums exactly to company revenue; `full_revenue` matches the leaderboard.
    """
    revenue = col("revenue_total")
    agent_count = col("agent_count")
    remainder = when(
        col("agent_no") == 1, share_remainder(revenue, agent_count)
    ).otherwise(0)
    agent_share = when(agent_count == 1, revenue).otherwise(
        truncated_share(revenue, agent_count) + remainder
    )
    return credited.groupBy(AGENT).agg(
        count("*").alias("sales_count"),
        count_if(agent_count > 1).alias("shared_sales"),
        total(revenue).alias("full_revenue"),
        total(agent_share).alias("split_revenue"),
    )


def refund_rates(credited: DataFrame) -> DataFrame:
    """Compute each agent's refund rate and its z-score relative to the company rate."""
    is_first_agent = col("agent_no") == 1
    agent_totals = materialize(
        credited.groupBy(AGENT).agg(
            count("*").alias("sales_count"),
            count_if("has_refund").alias("refunds"),
            count_if("has_chargeback").alias("chargebacks"),
            total("returned_amount").alias("returned_total"),
            count_if(is_first_agent).alias("company_sales"),
            count_if(is_first_agent & col("has_refund")).alias("company_refunds"),
        )
    )
    company_rate = agent_totals.select(
        ratio(F.sum("company_refunds"), F.sum("company_sales"))
    ).scalar()
    rate = col("refund_rate")
    expected = col("company_rate")
    return (
        agent_totals.drop("company_sales", "company_refunds")
        .withColumns(
            {
                "refund_rate": ratio("refunds", "sales_count"),
                "company_rate": company_rate,
            }
        )
        .withColumn(
            "z_score",
            try_divide(
                rate - expected, sqrt(expected * (1 - expected) / col("sales_count"))
            ),
        )
    )
