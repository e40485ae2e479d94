"""Deduplicate embeddings using spherical k-means cells and blocked cosine similarity, keeping one per group.

Each vector is assigned to several of its nearest cells, so similar vectors on opposite sides of a cell
boundary are still compared. There are no false positives, but pairs that share no cell are missed: about
one in thirty at a cosine similarity of 0.9, and almost none above 0.95. With `cells=1` the search is exhaustive.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import configure_workers
from tallyhouse.llm.links import build_star_edges
from tallyhouse.llm.vectors import to_list_array, to_matrix, is_finite, normalize_rows
from tallyhouse.operators.graph import add_components
from tallyhouse.operators.reuse import cached, materialize
from tallyhouse.operators.skew import salted_join

MAX_CENTROID_VALUES = 1 << 24  # 64 MB to broadcast
SAMPLE_PER_CELL = 40
_MAX_PRODUCTS_PER_CHUNK = 1 << 19
_DIGEST_COLS = ["digest_1", "digest_2"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    cells: int | None = None,
    probes: int | None = None,
    block_size: int = 2048,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and a `kept` flag for each row.

    Vectors are linked if their cosine similarity is at least `threshold`. `n_links` counts the other rows
    directly linked, `component_id` is the smallest id in the connected component, and the row with that id
    is kept. Rows with a null id, or a null, zero or non-finite vector, have no links and are kept.
    Shorter vectors are zero-padded. Repeated rows are treated like any other duplicates.

    `cells` defaults to twice the square root of the distinct vector count, and `probes` (cells per vector)
    grows logarithmically with it. Identical vectors are compared once, and a cell with more than
    `block_size` vectors is split into blocks that are compared pairwise in separate tasks.
    """
    configure_workers(vectors.sparkSession)
    embedding = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite(embedding)
        & exists(embedding, lambda x: x != 0)
    )
    digests = [
        when(is_valid, xxhash64(lit(name), embedding)).alias(name)
        for name in _DIGEST_COLS
    ]
    hashed_df = vectors.select(col("vec_id").cast("long"), "embedding", *digests)
    by_embedding = hashed_df.dropna(subset=_DIGEST_COLS).groupBy(
        *_DIGEST_COLS, "embedding"
    )
    distinct_df = materialize(
        by_embedding.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )

    num_vectors, dim = distinct_df.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    cells = max(
        1,
        min(
            cells or 2 * math.isqrt(num_vectors),
            num_vectors,
            MAX_CENTROID_VALUES // dim,
        ),
    )
    probes = min(cells, probes or max(4, round(0.6 * math.log2(cells))))
    centroids = _prune_centroids(
        fit_centroids(distinct_df, num_vectors, cells, dim), threshold, probes
    )
    assigned_df = materialize(_assign_cells(distinct_df, centroids, probes))
    matches_df = materialize(
        _compare_within_cells(assigned_df, dim, threshold, block_size)
    )

    degrees_df = matches_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    edges_df = matches_df.select(col("node").alias("a"), col("towards").alias("b"))
    components_df = add_components(
        distinct_df.drop("embedding").join(degrees_df, "node", "left"),
        "node",
        edges_df,
        "component_id",
    )
    labelled_df = salted_join(
        materialize(hashed_df.drop("embedding")),
        components_df,
        _DIGEST_COLS,
        ["vec_id"],
        "left",
    )
    component_id = coalesce("component_id", "vec_id")
    return labelled_df.select(
        "vec_id",
        (coalesce("partners", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def fit_centroids(
    vectors: DataFrame, num_vectors: int, cells: int, dim: int, num_iterations: int = 4
) -> np.ndarray:
    """Fit unit-norm centroids with spherical k-means on a sample of about `SAMPLE_PER_CELL` vectors per cell."""
    sample_key = xxhash64("embedding")
    sample_df = vectors.filter(
        pmod(sample_key, lit(max(num_vectors, 1))) < SAMPLE_PER_CELL * cells
    ).select("embedding")
    with cached(sample_df.repartition(cells // 256 + 1)) as train_df:
        seeds = train_df.orderBy(sample_key).limit(cells).toArrow()["embedding"]
        centroids = normalize_rows(to_matrix(seeds, dim)).astype(np.float32)
        for _ in range(num_iterations if cells > 1 else 0):
            centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
            sums_df = train_df.mapInArrow(
                partial(_sum_by_cell, centroids=centroids_bc),
                "place long, total double",
            )
            totals = (
                sums_df.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
            )
            centroids_bc.unpersist()
            cell_sums = np.zeros(centroids.shape)
            cell_sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
            is_nonzero = cell_sums.any(axis=1)
            centroids = centroids.copy()
            centroids[is_nonzero] = normalize_rows(cell_sums[is_nonzero])
    return centroids


def _prune_centroids(
    centroids: np.ndarray, threshold: float, probes: int
) -> np.ndarray:
    """Keep only the first `probes` centroids in each group of near-duplicate centroids.

    Without pruning, a large group of near-duplicates gets many centroids and its members rarely share a cell.
    """
    step = max(1, 8 * _MAX_PRODUCTS_PER_CHUNK // max(len(centroids), 1))
    keep_mask = np.ones(len(centroids), bool)
    for start in range(0, len(centroids), step):
        is_similar = (
            centroids[start : start + step] @ centroids[: start + step].T >= threshold
        )
        keep_mask[start : start + step] = (
            np.tril(is_similar, start - 1).sum(axis=1) < probes
        )
    return centroids[keep_mask]


def _find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, probes: int
) -> np.ndarray:
    chunks = np.array_split(
        unit_vectors.astype(np.float32),
        len(unit_vectors) * len(centroids) // (8 * _MAX_PRODUCTS_PER_CHUNK) + 1,
    )
    nearest = [
        np.argpartition(chunk @ centroids.T, -probes, axis=1)[:, -probes:].astype(
            np.int32
        )
        for chunk in chunks
    ]
    return np.concatenate(nearest)


def _sum_by_cell(
    batches: Iterator[pa.RecordBatch], centroids: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's unit vectors by nearest centroid, keyed by index into the flattened centroid matrix."""
    sums = np.zeros(centroids.value.shape)
    for batch in batches:
        unit_vectors = normalize_rows(to_matrix(batch["embedding"], sums.shape[1]))
        np.add.at(
            sums,
            _find_nearest_cells(unit_vectors, centroids.value, 1)[:, 0],
            unit_vectors,
        )
    indices = np.flatnonzero(sums)
    yield pa.record_batch({"place": indices, "total": sums.flat[indices]})


def _assign_cells(distinct: DataFrame, centroids: np.ndarray, probes: int) -> DataFrame:
    """Return each vector with a `cells` column listing its `probes` nearest cells."""
    centroids_bc = distinct.sparkSession.sparkContext.broadcast(centroids)
    dim = centroids.shape[1]

    @arrow_udf("array<int>")
    def nearest_cells_udf(embeddings: pa.Array) -> pa.Array:
        return to_list_array(
            _find_nearest_cells(
                normalize_rows(to_matrix(embeddings, dim)), centroids_bc.value, probes
            )
        )

    return distinct.select(
        "node", "copies", "embedding", nearest_cells_udf("embedding").alias("cells")
    )


def _compare_within_cells(
    assigned_df: DataFrame, dim: int, threshold: float, block_size: int
) -> DataFrame:
    """Compare vectors per cell. Each row holds a `node` and a partial degree (`partners`) or an edge (`towards`)."""
    exploded_df = assigned_df.withColumn("cell", explode("cells"))
    # Safe to broadcast: one row per cell, and MAX_CENTROID_VALUES bounds the number of cells.
    sizes_df = broadcast(
        exploded_df.groupBy("cell").agg(ceil(count("*") / block_size).alias("blocks"))
    )
    blocks_df = exploded_df.join(sizes_df, "cell").withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )
    pairs_df = blocks_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    pairs_df = pairs_df.withColumns(
        {"first": least("block", "other"), "second": greatest("block", "other")}
    )

    def compare(table: pa.Table) -> pa.Table:
        return _compare_blocks(table, dim, threshold)

    return pairs_df.groupBy("cell", "first", "second").applyInArrow(
        compare, "node long, partners long, towards long"
    )


def _compare_blocks(table: pa.Table, dim: int, threshold: float) -> pa.Table:
    """Compare two blocks of a cell, or a block with itself. Each pair is counted only in its lowest shared cell."""
    cell, left_block, right_block = (
        table[name][0].as_py() for name in ("cell", "first", "second")
    )
    nodes, copy_counts, block_ids = (
        table[name].to_numpy() for name in ("node", "copies", "block")
    )
    unit_vectors = normalize_rows(to_matrix(table["embedding"], dim))
    cells = to_matrix(table["cells"], len(table["cells"][0]))
    lower_cells = np.where(cells < cell, cells, -1)
    left_rows = np.flatnonzero(block_ids == left_block)
    right_rows = np.flatnonzero(block_ids == right_block)
    degrees = np.zeros(len(table))
    right_matrix = unit_vectors[right_rows].T
    src = dst = np.empty(0, np.int64)
    for chunk in np.array_split(
        left_rows, len(left_rows) * len(right_rows) // _MAX_PRODUCTS_PER_CHUNK + 1
    ):
        is_similar = unit_vectors[chunk] @ right_matrix >= threshold
        if left_block == right_block:
            is_similar &= chunk[:, None] < right_rows
        left, right = np.nonzero(is_similar)
        left, right = chunk[left], right_rows[right]
        for lower_cell in lower_cells.T:
            is_new_pair = (lower_cell[left, None] != cells[right]).all(axis=1)
            left = left[is_new_pair]
            right = right[is_new_pair]
        degrees += np.bincount(left, copy_counts[right], len(table)) + np.bincount(
            right, copy_counts[left], len(table)
        )
        src, dst = build_star_edges(
            np.concatenate([src, nodes[left]]), np.concatenate([dst, nodes[right]])
        )
    matched_rows = np.flatnonzero(degrees)
    degree_table = pa.table(
        {
            "node": nodes[matched_rows],
            "partners": degrees[matched_rows].astype(np.int64),
        }
    )
    return pa.concat_tables(
        [degree_table, pa.table({"node": src, "towards": dst})],
        promote_options="default",
    )
