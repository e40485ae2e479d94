"""Exact ranks, running counts and quantiles over groups of any size.

A window function processes each group in a single task. To avoid that bottleneck, large tables are
range-partitioned into blocks by sort order. Windows run within each block, and the few groups that
span block boundaries are corrected using their row counts in the other blocks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.money import or_zero
from tallyhouse.operators.reuse import materialize

ROWS_PER_BLOCK = 500_000


def add_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add each row's rank within its `by` group: 1 plus the number of rows that sort strictly before it."""
    blocks_df, window = _partition_into_blocks(df, by, order_by, lit(1), rows_per_block)
    rank = col("_earlier") + F.rank().over(window.orderBy(*order_by))
    return blocks_df.select(*df.columns, rank.cast("long").alias(output_col))


def compute_value_positions(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    descending: bool = False,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Compute the range of positions that each distinct value occupies in its sorted group.

    Returns one row per group and value. The value spans the 1-based positions `rows_before + 1` to
    `rows_through` inclusive, out of `group_rows`. Equal values are aggregated before sorting.
    """
    order = desc(value_col) if descending else asc(value_col)
    counts_df = df.groupBy(*by, value_col).agg(count("*").alias("_rows"))
    blocks_df, window = _partition_into_blocks(
        counts_df, by, [order], col("_rows"), rows_per_block
    )
    cumulative_count = col("_earlier") + F.sum("_rows").over(window.orderBy(order))
    return blocks_df.select(
        *by,
        value_col,
        (cumulative_count - col("_rows")).alias("rows_before"),
        cumulative_count.alias("rows_through"),
        (col("_elsewhere") + F.sum("_rows").over(window)).alias("group_rows"),
    )


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Aggregate `compute_value_positions` output to the value at position ceil(n * numerator / denominator)."""
    reaches_quantile = (
        col("rows_through") * denominator >= col("group_rows") * numerator
    )
    return min_by(value_col, when(reaches_quantile, col("rows_through")))


def _partition_into_blocks(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    rows_per_block: int,
) -> tuple[DataFrame, WindowSpec]:
    """Range-partition `df` into blocks and return it with a window partitioned by group and block.

    Adds `_earlier`, the group's total weight in preceding blocks, and `_elsewhere`, its total weight
    in all other blocks.
    """
    materialized_df = materialize(df)
    block_count = math.ceil(materialized_df.count() / rows_per_block)
    if block_count <= 1:
        return materialized_df.withColumns(
            {"_earlier": lit(0), "_elsewhere": lit(0)}
        ), Window.partitionBy(*by)

    # Range boundaries are sampled, so materialize the block IDs before anything depends on them.
    partitioned_df = materialized_df.repartitionByRange(block_count, *by, *order_by)
    blocks_df = materialize(partitioned_df.withColumn("_block", spark_partition_id()))

    # Only a block's first and last groups can span other blocks, so each block has at most two corrections.
    window = Window.partitionBy(*by)
    join_key = struct(*by, "_block")
    corrections_df = (
        blocks_df.groupBy(*by, "_block")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            join_key.alias("_place"),
            (F.sum("_weight").over(window.orderBy("_block")) - col("_weight")).alias(
                "_earlier"
            ),
            (F.sum("_weight").over(window) - col("_weight")).alias("_elsewhere"),
        )
        .filter(col("_elsewhere") > 0)
    )
    corrected_df = blocks_df.join(
        broadcast(corrections_df), join_key == col("_place"), "left"
    )
    zero_filled_df = corrected_df.withColumns(
        {name: or_zero(name) for name in ("_earlier", "_elsewhere")}
    )
    return zero_filled_df, Window.partitionBy(*by, "_block")
