"""Helpers that avoid unnecessary recomputation and shuffling."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.sources.workspace import scratch_folder

# Caps the broadcast data at 32 MB. With ten million keys, the false positive rate is about 2.5%.
BLOOM_FILTER_WORDS = 1 << 21


def materialize(df: DataFrame, exit_stack: ExitStack | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared scratch folder and reading it back.

    Unlike a cache, the Parquet copy survives executor loss. It also supports column pruning and has
    size statistics, which Spark uses to plan broadcast joins. If `exit_stack` is given, the copy
    is deleted when it closes.
    """
    path = f"{scratch_folder(df.sparkSession, exit_stack)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the actions inside the `with` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without evaluating them twice.

    Predicate pushdown inlines the column expressions into a regular filter. Exploding an array that
    has one element only when the condition holds selects the same rows but is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Drop rows of `df` that cannot match `keys_df`, without shuffling `df`.

    The keys are aggregated into a Bloom filter of at most `num_words` rows, which bounds the broadcast
    size regardless of the key count. There are no false negatives, but false positives increase as the
    filter fills, so this is only a prefilter for a later exact step. The key columns must have the
    same names and types in both DataFrames. Apply it before computing expensive columns, since Spark
    does not reliably push the filter below them.
    """
    return _apply_bloom_filter(df, keys_df, num_words, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows that `bloom_semi_join` drops, without shuffling `df`. None of them matches `keys_df`."""
    return _apply_bloom_filter(df, keys_df, num_words, "left_anti")


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_words: int, how: str
) -> DataFrame:
    key_hash = xxhash64(*keys_df.columns)
    bloom_df = (
        keys_df.select(key_hash.alias("digest"))
        .groupBy(pmod("digest", lit(num_words)).alias("_word"))
        .agg(bit_or(_bloom_bit_mask(col("digest"))).alias("_bits"))
    )
    has_bits = bitwise_not("_bits").bitwiseAND(_bloom_bit_mask(key_hash)) == 0
    return df.join(
        broadcast(bloom_df),
        (pmod(key_hash, lit(num_words)) == col("_word")) & has_bits,
        how,
    )


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask by setting the two bit positions encoded in the hash's top 12 bits."""
    positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (52, 58)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return first_bit.bitwiseOR(second_bit)
