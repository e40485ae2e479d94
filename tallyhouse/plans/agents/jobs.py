"""Job entry points for agent reports on the sales export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.agents import discounts, names, network, performance
from tallyhouse.plans.mart.fact import build_credited_sales
from tallyhouse.plans.mart.layers import load_credited, load_fact, load_staged


def agent_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard with each agent's sales count, revenue, averages and rank."""
    return performance.agent_kpis(load_credited(spark, data_dir))


def agent_monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agents per month with their rank in the previous month."""
    return performance.monthly_leaderboard(
        load_credited(spark, data_dir, for_dating=True)
    )


def agent_split_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per agent, splitting shared sales instead of crediting each agent in full."""
    return performance.split_credit(load_credited(spark, data_dir))


def agent_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's refunds, chargebacks and refund rate z-score."""
    return performance.refund_rates(load_credited(spark, data_dir))


def high_discount_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agents whose mean discount exceeds the company mean."""
    return discounts.high_discount_agents(load_credited(spark, data_dir))


def agent_discount_vs_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's discounts with those expected from their product mix."""
    return discounts.discount_vs_product_mix(load_credited(spark, data_dir))


def agent_discount_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent and product discount rates, each adjusted for the other's effect."""
    return discounts.discount_effects(load_credited(spark, data_dir))


def discount_outlier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose discount is an outlier for the product, along with their agents."""
    return discounts.discount_outlier_sales(load_fact(spark, data_dir))


def agent_shared_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of shared sales per agent pair."""
    return network.shared_sales(load_credited(spark, data_dir))


def agent_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agents into teams based on recurring shared sales."""
    return network.assign_agent_teams(load_staged(spark, data_dir))


def resolve_agent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of an agent's name to its canonical name."""
    return names.resolve_agent_names(load_staged(spark, data_dir))


def resolved_agent_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard aggregated by canonical agent name."""
    return performance.agent_kpis(
        build_credited_sales(names.with_resolved_names(load_staged(spark, data_dir)))
    )
