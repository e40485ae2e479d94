"""Connected components of a graph represented as an edge list.

Alternates large-star and small-star steps (Kiveris et al., "Connected components in MapReduce and
beyond", 2014) until every component is a star centred on its smallest node. The edge count never
grows, and a path graph converges in a logarithmic number of steps. High-degree nodes are pre-aggregated
before each shuffle and salted in each join, so no single task receives all of their edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.skew import salted_join


def add_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component ID: the smallest node reachable from `node_col` via the edges `a`, `b`."""
    labels_df = _contract_to_stars(edges_df).toDF(node_col, output_col)
    return nodes_df.join(labels_df, node_col, "left").select(
        *nodes_df.columns, coalesce(output_col, node_col).alias(output_col)
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` in the edges `a`, `b` with its `component`, identified by its smallest node."""
    nodes_df = edges_df.select(explode(array("a", "b")).alias("node")).distinct()
    return add_components(nodes_df, "node", edges_df, "component")


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Return an edge from each node `high` to its component's smallest node `low`, excluding self-loops."""
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    contracted_df = materialize(
        edges_df.filter(col("a") != col("b")).select(*endpoints).distinct()
    )
    while not _is_star_forest(contracted_df):
        contracted_df = materialize(_small_star(_large_star(contracted_df)))
    return contracted_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("degree") > 1)).count() == 0


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges_df,
        _find_min_neighbours(edges_df).toDF("low", "smallest"),
        ["low"],
        ["high"],
        "left",
    )
    return joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = salted_join(edges_df, _find_min_neighbours(edges_df), ["high"], ["low"])
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()
