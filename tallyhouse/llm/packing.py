"""Pack tokenised documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Packing is hierarchical. Each partition bin-packs its own pieces with best-fit decreasing and finalises
the nearly full bins, so most tokens are never shuffled. Underfull bins become the items of the next
level, where they are repacked by fewer tasks, as in a tree aggregation.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_distinct,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from tallyhouse.llm.batches import (
    coalesce_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    configure_workers,
    find_run_offsets,
    unwrap_bytes,
    text_or_empty,
    wrap_bytes,
)
from tallyhouse.llm.bpe import ID_BYTES, BytePairCodec
from tallyhouse.llm.words import append_end_tokens
from tallyhouse.operators.reuse import materialize

SEQUENCE_TOKENS = 2048
TASK_BYTES = 16 << 20  # Bytes of token ids a task packs at once: about 2,000 sequences
_BINS_PER_BATCH = 256
_MAX_LEVELS = 32
_BINS_SCHEMA = (
    "n_tokens long, token_ids binary,"
    " pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>"
)
# Maps a record batch to its flattened token ids and row offsets.
TokenIdReader = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def pack_texts(docs: DataFrame, codec: BytePairCodec, **options) -> DataFrame:
    """Tokenise each row's `text` and pack it in the same task; see `pack_encoded` for options and output schema."""

    def encode(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = codec.shared.value.compiled_encoder.encode(batch["text"])
        return data.view("<i4"), offsets // ID_BYTES

    return _pack_hierarchically(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        encode,
        **options,
    )


def pack_encoded(encoded_docs: DataFrame, **options) -> DataFrame:
    """Pack rows with a `token_ids` array into sequences with `sequence_id`, `n_tokens`, `token_ids` and `pieces`.

    `end_id` (default 0) is appended to each row. Only rows longer than `capacity` (default 2048) are
    split, into pieces of that length plus a remainder. Each sequence stores its token ids as
    little-endian 32-bit integers and lists each piece's `doc_id`, index (`piece`), `start` in the
    document, `length` and `offset` in the sequence. A bin is finalised once its fill ratio reaches
    `nearly_full` (default 0.99). Each level reduces the task count by a factor of up to `fan_in` (default 16).

    A null or empty array yields only the end token, and null token ids are skipped. Duplicate rows and
    rows with a null `doc_id` are packed like any other. Pieces of equal length are placed in input order.
    """

    def read_token_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch["ids"].flatten().to_numpy(), lengths_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )

    ids = array_compact(col("token_ids").cast("array<int>")).alias("ids")
    return _pack_hierarchically(
        encoded_docs.select(col("doc_id").cast("long"), ids), read_token_ids, **options
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pieces` into one row per piece, with its `sequence_id` and its slice of `token_ids`."""
    start, length = (
        (col(name) * ID_BYTES).cast("int") for name in ("offset", "length")
    )
    ids = substring("token_ids", start + 1, length)
    return sequences.select(inline("pieces"), "sequence_id", "token_ids").withColumn(
        "token_ids", ids
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin it fits in; equal-sized items keep their input order.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"Sizes must be between 0 and {capacity}")
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0  # Bit n is set if some bin has exactly n free slots
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def _pack_hierarchically(
    df: DataFrame,
    read_token_ids: TokenIdReader,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    nearly_full: float = 0.99,
    fan_in: int = 16,
) -> DataFrame:
    """Repack underfull bins level by level while they fit into at most half as many tasks as before.

    This keeps bins that cannot be filled, as in a corpus of equal-length documents, from ending up in one task.
    """
    if capacity < 1 or fan_in < 2:
        raise ValueError("capacity must be at least 1 and fan_in at least 2")
    configure_workers(df.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terminated = (
            (batch["doc_id"], *append_end_tokens(*read_token_ids(batch), end_id))
            for batch in batches
        )
        return _pack_items(
            (_split_documents(*documents, capacity) for documents in terminated),
            capacity,
        )

    def materialize_level(bins: DataFrame, level: int) -> DataFrame:
        sequence_id = (monotonically_increasing_id() * _MAX_LEVELS + level).alias(
            "sequence_id"
        )
        return materialize(
            bins.select(sequence_id, "*", spark_partition_id().alias("task"))
        )

    is_underfull = col("n_tokens") < nearly_full * capacity
    bins, final_bins, num_tasks = (
        materialize_level(df.mapInArrow(pack_partition, _BINS_SCHEMA), 0),
        [],
        None,
    )
    while num_tasks != 1:
        underfull_bins = bins.filter(is_underfull)
        num_bins, num_tokens, num_source_tasks = underfull_bins.agg(
            count("*"), F.sum("n_tokens"), count_distinct("task")
        ).first()
        next_num_tasks = math.ceil(
            max(
                (num_tasks or num_source_tasks) / fan_in,
                (num_tokens or 0) * ID_BYTES / TASK_BYTES,
            )
        )
        if num_bins < 2 or (num_tasks and next_num_tasks > math.ceil(num_tasks / 2)):
            break
        num_tasks = next_num_tasks
        final_bins.append(bins.filter(~is_underfull))
        # Hash partitioning gives each task a mix of sizes, even if the input was sorted by length.
        items = underfull_bins.repartition(
            num_tasks, pmod(xxhash64("sequence_id"), lit(num_tasks))
        ).drop("sequence_id", "task")
        bins = materialize_level(
            items.mapInArrow(partial(_pack_items, capacity=capacity), _BINS_SCHEMA),
            len(final_bins),
        )
    return reduce(DataFrame.unionByName, final_bins, bins).drop("task")


def _split_documents(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split documents into pieces of at most `capacity` tokens and return one bin per piece."""
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_index = offsets_to_segment_ids(piece_offsets)
    piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
    bounds = np.append(offsets[doc_index] + piece_index * capacity, len(ids))
    pieces = {
        "doc_id": doc_ids.take(doc_index),
        "piece": piece_index.astype(np.int32),
        "start": piece_index * capacity,
    }
    return _build_bin_batch(
        ids.view(np.uint8),
        {**pieces, "length": np.diff(bounds)},
        np.arange(len(bounds)),
    )


def _pack_items(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Merge the input bins using best-fit decreasing."""
    for items in coalesce_batches(batches, TASK_BYTES):
        bin_ids, offsets = best_fit_decreasing(items["n_tokens"].to_numpy(), capacity)
        order = np.lexsort([offsets, bin_ids])
        for indices in np.split(
            order, find_run_offsets(bin_ids[order])[_BINS_PER_BATCH:-1:_BINS_PER_BATCH]
        ):
            chunk = items.take(indices)
            pieces = pa.RecordBatch.from_struct_array(chunk["pieces"].flatten())
            piece_offsets = chunk["pieces"].offsets.to_numpy()[
                find_run_offsets(bin_ids[indices])
            ]
            data, _ = unwrap_bytes(chunk["token_ids"])
            yield _build_bin_batch(
                data, dict(zip(pieces.schema.names, pieces.columns)), piece_offsets
            )


def _build_bin_batch(
    data: np.ndarray, pieces: dict, piece_offsets: np.ndarray
) -> pa.RecordBatch:
    """Group consecutive pieces into bins delimited by `piece_offsets`; `data` holds their concatenated token id bytes."""
    token_offsets = lengths_to_offsets(np.asarray(pieces["length"]))
    bin_bounds = token_offsets[piece_offsets]
    piece_batch = pa.record_batch(
        {
            **pieces,
            "offset": token_offsets[:-1]
            - bin_bounds[offsets_to_segment_ids(piece_offsets)],
        }
    )
    return pa.record_batch(
        {
            "n_tokens": np.diff(bin_bounds),
            "token_ids": wrap_bytes(data, bin_bounds * ID_BYTES).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                pa.array(piece_offsets, pa.int32()), piece_batch.to_struct_array()
            ),
        }
    )
