"""Near-duplicate document detection using SimHash fingerprints and pivot-based filtering.

By the triangle inequality, if two fingerprints differ in r bits, their distances to any third differ
by at most r. Each fingerprint's distances to a fixed set of pivots are therefore precomputed. A pair is
pruned if it differs by more than r on any of these coordinates, and only the rest are compared bitwise.

The distances also determine partitioning. The first pivot is zero, and the next 32 are disjoint two-bit
masks, so r flipped bits can change at most r of those coordinates relative to the first. With r + 1
bands of coordinates, a near-duplicate pair must match on one band and share its *cell* (bucket).
Oversized cells are split the same way on the remaining coordinates. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, lit, size, struct
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    configure_workers,
    text_or_empty,
)
from tallyhouse.llm.links import build_star_edges
from tallyhouse.operators.graph import add_components
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.skew import salted_join

SEED = 42
CELL_PIVOTS, RANDOM_PIVOTS = 32, 16
PIVOTS = np.array(
    [0]
    + [3 << 2 * i for i in range(CELL_PIVOTS)]
    + [xxh64_intdigest(b"pivot", seed) for seed in range(RANDOM_PIVOTS)],
    np.uint64,
)
_SHINGLES_AT_ONCE = 1 << 15
_PAIRS_AT_ONCE = 1 << 20
_CELL_KEY_COLS = ["agreed", "coordinates"]


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the lowercased word shingle hashes.

    A text shorter than `shingle_words` is treated as one shingle. A text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(), "little"
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id` and its 64-bit `fingerprint` as a signed long."""
    configure_workers(docs.sparkSession)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return docs.select(
        col("doc_id").cast("long"),
        compute_fingerprints(text_or_empty()).alias("fingerprint"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Null and empty texts all
    hash to zero and so form one group. Duplicate input rows are preserved.
    """
    return group_fingerprints(
        materialize(fingerprint_documents(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by the smallest text.

    All columns are preserved. Rows with a null id are dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        rows.withColumn("place", row_number).filter(col("place") == 1).select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, cell_size: int = 1024
) -> DataFrame:
    """Add `component_id` to a materialized table of `doc_id` and `fingerprint`.

    Fingerprints are deduplicated before the search. A row with a null id adds no edges; it takes the
    component of an identical fingerprint, or null if there is none. Cells with more than `cell_size`
    fingerprints are split; this threshold does not affect the result.
    """
    if not 0 <= max_distance < CELL_PIVOTS:
        raise ValueError(f"max_distance must be between 0 and {CELL_PIVOTS - 1}")
    configure_workers(fingerprints.sparkSession)
    with_ids = fingerprints.filter(col("doc_id").isNotNull())
    distinct = materialize(
        with_ids.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    cells = _build_cells(distinct, max_distance, cell_size)
    edges = cells.mapInArrow(
        partial(_link_cells, max_distance=max_distance), "a long, b long"
    )
    labels = add_components(distinct, "node", edges, "component_id").drop("node")
    labelled = salted_join(fingerprints, labels, ["fingerprint"], ["doc_id"], "left")
    return labelled.select("doc_id", "fingerprint", "component_id")


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances from fingerprints to the pivots, with one row per pivot."""
    return np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]
    ).astype(np.int8)


def _build_cells(distinct: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Bucket fingerprints into `members` lists so that every pair within `max_distance` shares at least one cell."""
    to_split = distinct.withColumn("agreed", lit(0).cast("long"))
    bands = max_distance + 1
    remaining_coordinates = CELL_PIVOTS
    leaf_members = []
    while True:
        schema = "fingerprint long, node long, agreed long, coordinates long"
        members = materialize(
            to_split.mapInArrow(partial(_split_cells, bands=bands), schema)
        )
        remaining_coordinates -= -(-remaining_coordinates // bands)
        sizes = members.groupBy(_CELL_KEY_COLS).count()
        oversized = sizes.filter(col("count") > cell_size).select(_CELL_KEY_COLS)
        if remaining_coordinates < bands or oversized.count() == 0:
            leaf_members.append(members)
            break
        oversized = materialize(oversized)
        leaf_members.append(
            salted_join(
                members, oversized, _CELL_KEY_COLS, ["fingerprint"], "left_anti"
            )
        )
        to_split = salted_join(
            members, oversized, _CELL_KEY_COLS, ["fingerprint"], "left_semi"
        )
    members_agg = collect_set(struct("fingerprint", "node")).alias("members")
    cells = (
        reduce(DataFrame.unionByName, leaf_members)
        .repartition(*_CELL_KEY_COLS)
        .groupBy(_CELL_KEY_COLS)
        .agg(members_agg)
    )
    return cells.filter(size("members") > 1).select("members")


def _split_cells(
    batches: Iterator[pa.RecordBatch], bands: int
) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to one child cell per band of the coordinates not yet in its cell's `agreed` mask.

    Both `agreed` and `coordinates` use two bits per cell pivot.
    """
    for batch in batches:
        pivot_distances = compute_pivot_distances(
            batch["fingerprint"].to_numpy().view(np.uint64)
        )
        coordinates = np.zeros(len(batch), np.uint64)
        for i in range(CELL_PIVOTS):
            coordinates |= (
                (pivot_distances[i + 1] - pivot_distances[0] + 2) // 2
            ).astype(np.uint64) << np.uint64(2 * i)
        masks, mask_indices = np.unique(
            batch["agreed"].to_numpy().view(np.uint64), return_inverse=True
        )
        unused_pivots = [
            [int(pivot) for pivot in PIVOTS[1 : CELL_PIVOTS + 1] if not pivot & mask]
            for mask in masks
        ]
        for band in range(bands):
            child_masks = (
                masks
                | np.array(
                    [sum(pivots[band::bands]) for pivots in unused_pivots], np.uint64
                )
            )[mask_indices]
            cell_key = {
                "agreed": child_masks.view(np.int64),
                "coordinates": (coordinates & child_masks).view(np.int64),
            }
            yield pa.record_batch(
                {"fingerprint": batch["fingerprint"], "node": batch["node"], **cell_key}
            )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the fingerprints in each cell that are within `max_distance` of each other."""
    for batch in batches:
        members = batch["members"].flatten()
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        nodes = members.field("node").to_numpy()
        pivot_distances = compute_pivot_distances(fingerprints)
        for left, right in _generate_candidate_pairs(offsets):
            # Iterate in reverse: the random pivots come last and prune the most pairs.
            for distances in pivot_distances[::-1]:
                is_candidate = (
                    np.abs(distances[left] - distances[right]) <= max_distance
                )
                left = left[is_candidate]
                right = right[is_candidate]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            yield pa.record_batch(
                list(build_star_edges(nodes[left[is_match]], nodes[right[is_match]])),
                names=["a", "b"],
            )


def _generate_candidate_pairs(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs (i, j) with i < j within each cell, in chunks of bounded size."""
    indices = np.arange(offsets[-1])
    pair_counts = offsets[1:][offsets_to_segment_ids(offsets)] - indices - 1
    split_points = np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_AT_ONCE)) + 1
    for chunk in np.split(indices, split_points):
        pair_offsets = lengths_to_offsets(pair_counts[chunk])
        segment_ids = offsets_to_segment_ids(pair_offsets)
        yield chunk[segment_ids], chunk[segment_ids] + 1 + np.arange(
            pair_offsets[-1]
        ) - pair_offsets[segment_ids]
