"""Agent discount reports, including adjustments for product mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from tallyhouse.functions.money import (
    NET_AMOUNT_TYPE,
    TOTAL_TYPE,
    ratio,
    approx_ratio,
    rounded_share,
    total,
)
from tallyhouse.operators.aggregates import filter_above_baseline
from tallyhouse.operators.effects import fit_two_way_effects
from tallyhouse.operators.ranking import quantile, compute_value_positions
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.mart.fact import AGENT_LIST
from tallyhouse.schema import AGENT, KEY

EFFECT_PENALTY = 10.0
IQR_MULTIPLIER = 3


def _aggregate_discounts(
    credited: DataFrame, group_cols: list[str], votes: str | None = None
) -> DataFrame:
    """Sum non-null discounts by group, optionally weighted by the `votes` column, and materialize the result.

    `company_total` and `company_votes` count each sale once, under its first agent, so company-wide
    metrics can be derived from this small aggregate without rescanning the sales.
    """
    discount = col("discount_amount")
    is_first_agent = col("agent_no") == 1
    weight = col(votes) if votes else lit(1)
    sums = (
        credited.filter(discount.isNotNull())
        .groupBy(*group_cols)
        .agg(
            total(discount * weight).alias("total"),
            F.sum(weight).alias("votes"),
            total(when(is_first_agent, discount)).alias("company_total"),
            count_if(is_first_agent).alias("company_votes"),
        )
    )
    return materialize(sums)


def high_discount_agents(credited: DataFrame) -> DataFrame:
    """Return agents whose mean discount is strictly above the company mean, highest first.

    The company mean counts each sale once. An agent's mean weights each sale by the number of staged
    rows for that agent, so it may differ from the mean in `agent_kpis`.
    """
    agent_totals = _aggregate_discounts(credited, [AGENT], votes="staged_rows")
    baseline = agent_totals.agg(
        total("company_total").alias("total"), F.sum("company_votes").alias("votes")
    )
    return (
        filter_above_baseline(agent_totals, baseline, "total", "votes")
        .select(
            AGENT,
            col("mean").alias("avg_discount"),
            col("baseline_mean").alias("global_avg_discount"),
            col("excess").alias("diff_vs_global"),
        )
        .orderBy(desc("diff_vs_global"), AGENT)
    )


def discount_vs_product_mix(credited: DataFrame) -> DataFrame:
    """Compare each agent's total discount with the total expected from per-product mean discounts."""
    product_mix = _aggregate_discounts(credited, [AGENT, "product_code"])
    product_means = product_mix.groupBy("product_code").agg(
        rounded_share(total("company_total"), F.sum("company_votes")).alias(
            "usual_discount"
        )
    )
    return (
        product_mix.join(product_means, "product_code")
        .groupBy(AGENT)
        .agg(
            F.sum("votes").alias("sales_count"),
            total("total").alias("discount_total"),
            total(col("usual_discount") * col("votes")).alias("expected_total"),
        )
        .withColumn(
            "excess_total",
            (col("discount_total") - col("expected_total")).cast(TOTAL_TYPE),
        )
        .withColumn("excess_per_sale", ratio("excess_total", "sales_count"))
    )


def discount_outlier_sales(fact: DataFrame) -> DataFrame:
    """Return sales whose discount exceeds their product's upper fence, Q3 + 3 * IQR."""
    discount = col("discount_amount")
    q1 = col("q1")
    q3 = col("q3")
    sales = materialize(
        fact.filter(discount.isNotNull()).select(
            KEY, "product_code", AGENT_LIST, discount
        )
    )
    fences = materialize(
        compute_value_positions(sales, "discount_amount", by=["product_code"])
        .groupBy("product_code")
        .agg(
            quantile("discount_amount", 1, 4).alias("q1"),
            quantile("discount_amount", 3, 4).alias("q3"),
        )
        .withColumn(
            "upper_fence", (q3 + IQR_MULTIPLIER * (q3 - q1)).cast(NET_AMOUNT_TYPE)
        )
    )
    outliers = salted_join(sales, fences, ["product_code"], [KEY]).filter(
        discount > col("upper_fence")
    )
    return outliers.select(*sales.columns, "q1", "q3", "upper_fence")


def discount_effects(credited: DataFrame, penalty: float = EFFECT_PENALTY) -> DataFrame:
    """Estimate raw and adjusted discount rates per agent and per product with a two-way effects model.

    Only sales with a positive list price and a discount between zero and that price are included.
    The penalty shrinks estimates for agents and products with few sales toward the overall rate.
    """
    discount = col("discount_amount")
    list_price = col("original_amount")
    observations = credited.filter(
        (list_price > 0) & discount.between(0, list_price)
    ).select(
        col(AGENT).alias("agent"),
        col("product_code").alias("product"),
        approx_ratio(discount, list_price).alias("rate"),
    )
    effects = fit_two_way_effects(observations, "agent", "product", "rate", penalty)
    return effects.withColumnsRenamed(
        {"raw_mean": "raw_rate", "adjusted_mean": "adjusted_rate"}
    )
