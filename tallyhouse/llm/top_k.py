"""Exact top-k search by inner product with the no-random-access algorithm (Fagin, Lotem and Naor, 2001).

Spark pairs every query block with every candidate block. Each task sorts its candidates once per
dimension and scans the sorted lists: in descending order where the query's weight is positive, and
in ascending order otherwise. The scanned entries give a lower and an upper bound on each candidate's
score. A query terminates when no candidate outside a shortlist can reach its k-th best lower bound,
and exact scores are then computed for the shortlist. Spark merges the per-block results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from tallyhouse.llm.batches import configure_workers
from tallyhouse.llm.vectors import to_matrix, is_finite

# Fractions of each list to scan before checking the bounds. In high dimensions, bounds only tighten late in the scan.
DEPTH_CHECKPOINTS = (1 / 2, 7 / 8, 31 / 32, 1)
SHORTLIST_FACTOR = 3
_MAX_BOUNDS_PER_CHUNK = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and `embedding` for the finite vectors, with each component x quantized to floor(scale * x)."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(is_finite(col("embedding"))).select(
        "vec_id", quantized.alias("embedding")
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    query_block_size: int = 4096,
    candidate_block_size: int = 8192,
) -> DataFrame:
    """Return the top `k` candidates for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `embedding`. Ties go to the smaller id, and `exclude_own`
    excludes candidates with the query's id. Rows with a null id, vector or component are dropped, and
    shorter vectors are zero-padded. Duplicate candidates can be returned more than once; queries are
    deduplicated by id, keeping the smallest vector. Scores are exact, but are clamped to the range of
    a long. The block sizes do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    configure_workers(queries.sparkSession)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    candidates = _filter_valid_vectors(candidates)
    query_count, query_width = _get_count_and_width(queries)
    candidate_count, candidate_width = _get_count_and_width(candidates)
    width = max(query_width, candidate_width, 1)
    num_query_blocks = query_count // query_block_size + 1
    num_candidate_blocks = candidate_count // candidate_block_size + 1

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("vec_id")
        query_ids = query_table["vec_id"].to_numpy()
        candidate_ids = candidate_table["vec_id"].to_numpy()
        query_matrix = to_matrix(query_table["embedding"], width)
        candidate_matrix = to_matrix(candidate_table["embedding"], width)
        self_match_ids = (query_ids, candidate_ids) if exclude_own else None
        results = [np.empty((3, 0), np.int64)]
        results += [
            (query_ids[i], candidate_ids[j], scores)
            for i, j, scores in search_block(
                query_matrix, candidate_matrix, k, self_match_ids
            )
        ]
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    query_blocks = _replicate_across_blocks(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_blocks = _replicate_across_blocks(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    keys = ("query_block", "candidate_block")
    num_partitions = num_query_blocks * num_candidate_blocks
    cogrouped = (
        query_blocks.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .cogroup(candidate_blocks.repartition(num_partitions, *keys).groupBy(*keys))
    )
    shortlists = cogrouped.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shortlists.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """Candidates sorted by each column in descending order, with value bounds from the entries scanned so far.

    Once an entry is scanned, `lower` and `upper` both hold its exact value. Until then, `lower` holds
    the list's minimum and `upper` holds the value at the current scan position.
    """

    def __init__(self, matrix: np.ndarray):
        self._rows = np.argsort(-matrix.T, axis=1)
        self._values = np.take_along_axis(matrix.T, self._rows, axis=1)
        self.lower = np.repeat(self._values[:, -1:], len(matrix), axis=1)
        self.upper = np.repeat(self._values[:, :1], len(matrix), axis=1)
        self.depth = 0

    def read_to(self, depth: int) -> None:
        """Advance the scan of every list to `depth` entries and update the bounds."""
        scan_slice = np.s_[:, self.depth : depth]
        np.put_along_axis(
            self.lower, self._rows[scan_slice], self._values[scan_slice], axis=1
        )
        self.upper = np.maximum(self.lower, self._values[:, depth - 1 : depth])
        self.depth = depth


def search_block(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    self_match_ids: tuple[np.ndarray, np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, candidate indices and exact scores for a superset of each query's top `k`.

    Pass the query ids and candidate ids as `self_match_ids` to exclude pairs with the same id.
    """
    if not len(queries) or not len(candidates):
        return
    dtype = _select_exact_dtype(queries, candidates)
    queries = queries.astype(dtype)
    candidates = candidates.astype(dtype)
    # An ascending scan with a negative weight equals a descending scan of the negated list with a positive weight.
    weights = np.maximum(np.hstack([queries, -queries]), 0)
    sorted_lists = SortedLists(np.hstack([candidates, -candidates]))
    is_active = np.ones(len(queries), bool)
    for fraction in DEPTH_CHECKPOINTS:
        if not is_active.any():
            return
        sorted_lists.read_to(int(np.ceil(fraction * len(candidates))))
        for chunk in np.array_split(
            np.flatnonzero(is_active),
            is_active.sum() * len(candidates) // _MAX_BOUNDS_PER_CHUNK + 1,
        ):
            lower = _saturate(weights[chunk] @ sorted_lists.lower)
            upper = _saturate(weights[chunk] @ sorted_lists.upper)
            is_allowed = (
                self_match_ids[0][chunk, None] != self_match_ids[1]
                if self_match_ids
                else np.ones(lower.shape, bool)
            )
            shortlist_mask = (
                _prune_candidates(np.where(is_allowed, lower, -np.inf), upper, k)
                & is_allowed
            )
            is_done = np.count_nonzero(shortlist_mask, axis=1) <= SHORTLIST_FACTOR * k
            is_active[chunk[is_done]] = False
            query_idx, candidate_idx = np.nonzero(shortlist_mask[is_done])
            query_idx = chunk[is_done][query_idx]
            yield query_idx, candidate_idx, _saturate(
                (queries[query_idx] * candidates[candidate_idx]).sum(axis=1)
            ).astype(np.int64)


def _prune_candidates(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the candidates that can still reach each query's top k. Ties go to the lower index."""
    k = min(k, lower.shape[1])
    threshold = np.partition(lower, -k, axis=1)[:, -k, None]
    tie_slots = k - np.count_nonzero(lower > threshold, axis=1)
    query_idx, tied_idx = np.nonzero(lower == threshold)
    tie_cutoff = tied_idx[query_idx.searchsorted(np.arange(len(lower))) + tie_slots - 1]
    return (upper > threshold) | (
        (upper == threshold) & (np.arange(lower.shape[1]) <= tie_cutoff[:, None])
    )


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes every inner product exactly."""
    score_bound = (np.abs(queries.astype(float)).sum(axis=1).max() + 1) * (
        np.abs(candidates.astype(float)).max() + 1
    )
    return (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )


def _saturate(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite(col("embedding"))
    )
    return valid_vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<long>")
    )


def _get_count_and_width(vectors: DataFrame) -> tuple[int, int]:
    count, width = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, width or 0


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each row to a block by hashing its id, and replicate it for every block of the other side."""
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int").alias(block_col)
    return vectors.select(
        "*",
        block_id,
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_block_col),
    )
