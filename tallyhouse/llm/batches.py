"""Helpers for passing text and vectors to NumPy in size-limited Arrow batches."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit

import tallyhouse

BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Configure the session's Python workers without overriding user settings.

    Processing a batch uses tens of times its size in memory, so batches are kept small. In local
    mode the workers' `PYTHONPATH` is also set to find this package; on a cluster, ship it with `--py-files`.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        sc.environment.setdefault(
            "PYTHONPATH", str(Path(tallyhouse.__file__).resolve().parent.parent)
        )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def unwrap_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a non-null string array and its `len(values) + 1` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and its segment offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `target_bytes`. The last batch may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)
