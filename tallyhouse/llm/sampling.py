"""Bounded samples for model training. Sampling is hash-based, so results are independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 52


def uniform_hash(column: str) -> Column:
    """Hash a column to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(column), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def sample_bottom_k(df: DataFrame, sample_key: Column, size: int) -> DataFrame:
    """Return up to `size` rows with the smallest `sample_key` (see `uniform_hash`), pre-filtering to limit the shuffle."""
    return (
        df.filter(sample_key * df.count() <= 2 * size + 100)
        .orderBy(sample_key, *df.columns)
        .limit(size)
    )


def sample_documents(docs: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` rows of `candidates` and join them to `docs`, broadcasting the sample to avoid shuffling text."""
    return docs.join(
        broadcast(sample_bottom_k(candidates, uniform_hash("doc_id"), size).distinct()),
        "doc_id",
    )
