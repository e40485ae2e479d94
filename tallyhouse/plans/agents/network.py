"""Agent co-selling network. Placeholder ids and missing agent names do not create edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode

from tallyhouse.functions.money import TOTAL_TYPE, or_zero, ratio
from tallyhouse.functions.text import is_placeholder_id
from tallyhouse.operators.cooccurrence import aggregate_pairs, find_recurring_pairs
from tallyhouse.operators.graph import add_components
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.agents.names import has_agent_name
from tallyhouse.plans.mart.fact import sale_agent_bridge
from tallyhouse.schema import AGENT, KEY


def _has_non_placeholder_id() -> Column:
    return ~is_placeholder_id(col(KEY))


def shared_sales(credited: DataFrame) -> DataFrame:
    """Return the shared sales count, revenue and Jaccard overlap for each agent pair with a sale in common."""
    valid_sales = credited.filter(_has_non_placeholder_id() & has_agent_name())
    sale_agents = materialize(
        valid_sales.select(KEY, AGENT, "agent_count", "revenue_total")
    )
    sales_counts = sale_agents.groupBy(AGENT).count()
    union_size = col("sales_a") + col("sales_b") - col("groups")
    return (
        aggregate_pairs(
            sale_agents.filter(col("agent_count") > 1), KEY, AGENT, ["revenue_total"]
        )
        .join(sales_counts.toDF("a", "sales_a"), "a")
        .join(sales_counts.toDF("b", "sales_b"), "b")
        .select(
            col("a").alias("agent_a"),
            col("b").alias("agent_b"),
            col("groups").alias("shared_sales"),
            col("revenue_total").cast(TOTAL_TYPE).alias("shared_revenue"),
            ratio("groups", union_size).alias("overlap"),
        )
    )


def assign_agent_teams(staged: DataFrame) -> DataFrame:
    """Assign teams as connected components, with an edge between agents who share at least two sales.

    A team is named after its first member in code point order. An isolated agent forms a team of one.
    """
    sale_agents = materialize(sale_agent_bridge(staged).filter(has_agent_name()))
    edges = materialize(
        find_recurring_pairs(sale_agents.filter(_has_non_placeholder_id()), KEY, AGENT)
    )
    degrees = edges.select(explode(array("a", "b")).alias(AGENT)).groupBy(AGENT).count()
    members = materialize(
        add_components(sale_agents.select(AGENT).distinct(), AGENT, edges, "team_name")
    )
    team_sizes = members.groupBy("team_name").agg(count("*").alias("team_size"))
    return (
        members.join(team_sizes, "team_name")
        .join(degrees, AGENT, "left")
        .select(AGENT, "team_name", "team_size", or_zero("count").alias("link_count"))
    )
