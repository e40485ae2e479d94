"""Find pairs of members that co-occur in groups.

The input, `memberships_df`, has one row per group and member. Pairs are returned as `a`, `b` with `a < b`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.reuse import materialize

MEMBERS_PER_BLOCK = 256


def aggregate_pairs(
    memberships_df: DataFrame,
    group_col: str,
    member_col: str,
    sum_cols: Sequence[str] = (),
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return each co-occurring pair with its number of shared `groups` and the sums of `sum_cols`.

    `sum_cols` must be constant within each group. Only pairs that appear in the result are generated,
    and groups with identical members are aggregated first. Large groups are hashed into blocks,
    and each pair of blocks forms a tile that can be processed by any task.
    """
    group_values = [F.max(name).alias(name) for name in sum_cols]
    sums = [F.sum(name).alias(name) for name in sum_cols]
    block_count = ceil(col("_size") / members_per_block)
    blocks_df = materialize(
        _filter_multi_member_groups(memberships_df, group_col)
        .groupBy(
            group_col,
            pmod(xxhash64(member_col), block_count).alias("_block"),
            block_count.alias("_blocks"),
        )
        .agg(sort_array(collect_list(member_col)).alias("_members"), *group_values)
    )
    block = col("_block")
    last_block = col("_blocks") - 1
    left_df = blocks_df.filter(block < last_block).select(
        group_col,
        block.alias("_row"),
        explode(sequence(block + 1, last_block)).alias("_column"),
        "_members",
        *sum_cols
    )
    right_df = blocks_df.filter(block > 0).select(
        group_col,
        explode(sequence(lit(0), block - 1)).alias("_row"),
        block.alias("_column"),
        col("_members").alias("_partners"),
    )
    # Tiles with null `_partners` generate the pairs within a single block.
    tiles_df = blocks_df.unionByName(
        left_df.join(right_df, [group_col, "_row", "_column"]), allowMissingColumns=True
    )
    partners = coalesce(
        "_partners", F.slice("_members", col("_place") + 2, size("_members"))
    )
    return (
        tiles_df.groupBy("_members", "_partners")
        .agg(count("*").alias("groups"), *sums)
        # Tiles are small but explode into many rows, so keep Spark from coalescing them into a few partitions.
        .repartition(
            memberships_df.sparkSession.sparkContext.defaultParallelism,
            "_members",
            "_partners",
            "groups",
        )
        .select("*", posexplode("_members").alias("_place", "_one"))
        .select("groups", *sum_cols, "_one", explode(partners).alias("_other"))
        .groupBy(
            least("_one", "_other").alias("a"), greatest("_one", "_other").alias("b")
        )
        .agg(F.sum("groups").alias("groups"), *sums)
    )


def find_recurring_pairs(
    memberships_df: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return the pairs of members that share at least two groups.

    Such pairs still co-occur after each member's largest group is excluded, so candidates are generated
    only from the remaining memberships, and a single huge group produces none. Candidates that
    co-occur only once are verified by looking up one member in the other's excluded group.
    """
    shared_df = materialize(
        _filter_multi_member_groups(
            memberships_df.select(group_col, member_col), group_col
        )
    )
    largest_df = materialize(
        shared_df.groupBy(member_col).agg(
            F.max(struct("_size", group_col)).alias("_largest")
        )
    )
    remaining_df = (
        shared_df.join(largest_df, member_col)
        .filter(col(group_col) != col("_largest")[group_col])
        .select(group_col, member_col)
    )

    # Only the smaller of the two excluded groups can contain both members.
    lookup_member = when(col("_of_a") <= col("_of_b"), col("b")).otherwise(col("a"))
    return (
        aggregate_pairs(remaining_df, group_col, member_col)
        .join(largest_df.toDF("a", "_of_a"), "a")
        .join(largest_df.toDF("b", "_of_b"), "b")
        .select(
            "a",
            "b",
            "groups",
            least("_of_a", "_of_b")[group_col].alias(group_col),
            lookup_member.alias(member_col),
        )
        .join(shared_df, [group_col, member_col], "left")
        .filter((col("groups") > 1) | col("_size").isNotNull())
        .select("a", "b")
    )


def _filter_multi_member_groups(memberships_df: DataFrame, group_col: str) -> DataFrame:
    """Keep the rows of groups with more than one member, adding the group size as `_size`."""
    sizes_df = memberships_df.groupBy(group_col).agg(count("*").alias("_size"))
    return memberships_df.join(sizes_df.filter(col("_size") > 1), group_col)
