"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

MAX_HOT_KEYS = 1000
SAMPLE_ONE_IN = 64


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df` to `lookup_df`, which has few rows per key, salting hot keys to spread them across tasks.

    If Spark knows that `lookup_df` fits within the broadcast threshold, it is broadcast to avoid a
    shuffle. Otherwise, the `MAX_HOT_KEYS` most frequent keys in a sample are salted by hashing
    `salt_cols`, with at most one salt per shuffle partition, and their lookup rows are replicated
    for each salt. Any other key accounts for under 0.1% of the rows and is joined unsalted. Sampling
    affects only the partitioning, never the result, but requires reading `skewed_df` twice.
    """
    join_keys = list(join_keys)
    row_hash = xxhash64(*salt_cols)
    if _is_broadcastable(lookup_df):
        return skewed_df.join(broadcast(lookup_df), join_keys, how)
    num_partitions = int(
        skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = skewed_df.filter(
        pmod(shiftright(row_hash, 32), lit(SAMPLE_ONE_IN)) == 0
    )
    frequent_keys_df = (
        sample_df.groupBy(join_keys)
        .agg(count("*").alias("_salts"))
        .filter(col("_salts") > 1)
    )
    hot_keys_df = broadcast(
        frequent_keys_df.orderBy(desc("_salts"), *join_keys).limit(MAX_HOT_KEYS)
    )
    num_salts = least(coalesce("_salts", lit(1)), lit(num_partitions))
    salted_df = skewed_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", pmod(row_hash, num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
