"""Segment agents by sales behaviour using k-means clustering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.money import ratio, total
from tallyhouse.functions.text import MISSING_LABEL
from tallyhouse.operators.clustering import add_clusters
from tallyhouse.operators.reuse import materialize
from tallyhouse.schema import AGENT

FEATURE_COLUMNS = ("avg_discount", "avg_charge", "refund_rate")
MIN_SALES = 10


def segment_agents(credited: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return the `FEATURE_COLUMNS` and `segment_no` of each named agent with at least `MIN_SALES` sales.

    Features are scaled to unit standard deviation. Segments are numbered from 1 by ascending mean
    discount. Fewer than `num_segments` are returned only if the agents' features are not distinct enough.
    """
    sales_count = count("*")
    agent_features = (
        credited.filter(col(AGENT) != MISSING_LABEL)
        .groupBy(AGENT)
        .agg(
            sales_count.alias("sales_count"),
            ratio(total("discount_amount"), sales_count).alias("avg_discount"),
            ratio(total("total_amount"), sales_count).alias("avg_charge"),
            ratio(count_if("has_refund"), sales_count).alias("refund_rate"),
        )
        .filter(col("sales_count") >= MIN_SALES)
    )
    return add_clusters(
        materialize(agent_features), FEATURE_COLUMNS, num_segments, "segment_no"
    )
