"""Sharded n-gram counts and the join that scores documents against them.

Each token in a batch yields an n-gram, which maps to the shard holding all counts needed to score it.
A batch's n-grams are shuffled as one payload per shard: a small sorted Parquet table in the `parcel`
column. This costs three bytes per token, versus about twenty with one row per token. Each shard replies
with a payload of per-document sums, which are expanded to rows only after aggregation across all shards.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from tallyhouse.llm.batches import (
    coalesce_batches,
    configure_workers,
    find_run_offsets,
    text_or_empty,
)
from tallyhouse.operators.reuse import materialize

# Average number of document partitions' worth of n-grams that each join task receives.
PARTITIONS_PER_TASK = 1
_MAX_PENDING_ENTRIES = 500_000
_BYTES_PER_PARCEL = 256 << 10
_BYTES_AT_ONCE = 48 << 20
_REPLY_CHUNK_BYTES = 8 << 20
_PAYLOAD_SCHEMA = "shard int, parcel binary"


class Ngrams(NamedTuple):
    """Per-token arrays for a batch: shard, 64-bit context key, token id and text index."""

    shard: np.ndarray
    context: np.ndarray
    token: np.ndarray
    text: np.ndarray

    def by_shard(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard id with the indices of its n-grams."""
        shard_ids = self.shard.astype(np.min_scalar_type(self.shard.max(initial=0)))
        order = np.argsort(shard_ids, kind="stable")
        offsets = find_run_offsets(shard_ids[order])
        return (
            (int(shard_ids[order[start]]), order[start:end])
            for start, end in zip(offsets, offsets[1:])
        )


class NgramCounts:
    """Task-local n-gram counts, sorted by context and token. Entries that share a context form a *group*."""

    def __init__(
        self, context: np.ndarray, token: np.ndarray, count: np.ndarray | None = None
    ):
        keys, self._contexts = _build_sort_keys(context, token)
        if count is None:
            self._keys, self.count = np.unique_counts(keys)
        else:
            order = np.argsort(keys)
            keys = keys[order]
            starts = find_run_offsets(keys)[:-1]
            self._keys = keys[starts]
            self.count = np.add.reduceat(count[order], starts)

    @property
    def group(self) -> np.ndarray:
        return self._keys >> 32

    @property
    def context(self) -> np.ndarray:
        return self._contexts[self.group]

    @property
    def token(self) -> np.ndarray:
        return self._keys.astype(np.uint32)

    def group_of(self, context: np.ndarray) -> np.ndarray:
        """Return the group index of each context, or -1 if not found."""
        return find_sorted(self._contexts, context)

    def count_in(self, group: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return the count of each token in its group, or 0 if not found."""
        return take_or_default(
            self.count, find_sorted(self._keys, group << 32 | token), 0
        )

    def parcel(self) -> bytes:
        return _serialize_payload(
            context=self.context, token=self.token, count=self.count
        )


NgramExtractor = Callable[[pa.Array], Ngrams]
# Takes a shard's counts and returns a function from contexts and tokens to named metrics, such as log probabilities.
ScorerFactory = Callable[
    [NgramCounts], Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]
]


@dataclass(frozen=True)
class ShardedCounts:
    """A materialized table of serialized counts (`parcel`) per `shard`, together with its n-gram extractor."""

    table: DataFrame
    shards: int
    ngrams_of: NgramExtractor

    @classmethod
    def of(
        cls, docs: DataFrame, extractor: NgramExtractor, shards: int
    ) -> "ShardedCounts":
        """Count the n-grams in all texts, pre-aggregating so that a frequent n-gram is shuffled once per batch."""
        configure_workers(docs.sparkSession)

        def count_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ngrams in _read_ngrams(batches, extractor, shards):
                shard_counts = (
                    (shard, NgramCounts(ngrams.context[idx], ngrams.token[idx]))
                    for shard, idx in ngrams.by_shard()
                )
                yield _rows((shard, counts.parcel()) for shard, counts in shard_counts)

        payloads = docs.select(text_or_empty().alias("text")).mapInArrow(
            count_batches, _PAYLOAD_SCHEMA
        )
        return cls._of_parcels(payloads, extractor, shards)

    @classmethod
    def total(cls, parts: Sequence["ShardedCounts"]) -> "ShardedCounts":
        """Merge counts from different texts. All parts must use the same extractor and sharding."""
        if len(parts) == 1:
            return parts[0]
        payloads = reduce(DataFrame.unionByName, (part.table for part in parts))
        return cls._of_parcels(payloads, parts[0].ngrams_of, parts[0].shards)

    @classmethod
    def _of_parcels(
        cls, payloads: DataFrame, extractor: NgramExtractor, shards: int
    ) -> "ShardedCounts":
        totals = payloads.repartitionById(shards, "shard").mapInArrow(
            _merge_shard_counts, _PAYLOAD_SCHEMA
        )
        return cls(materialize(totals), shards, extractor)

    def map_shards(
        self, summarize: Callable[[NgramCounts], dict[str, np.ndarray]], schema: str
    ) -> DataFrame:
        """Apply `summarize` to each shard's counts and return the resulting rows."""

        def summarize_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(summarize(NgramCounts(**columns)))
                for _, columns in _deserialize_payloads(batches)
            )

        return self.table.mapInArrow(summarize_shards, schema)

    def pruned(
        self,
        keep: Callable[[NgramCounts], NgramCounts],
        entries_per_shard: int,
        min_shards: int,
    ) -> "ShardedCounts":
        """Prune each shard with `keep` and compact into as few shards as needed. Shard `s` maps to `s % shards`."""

        def prune_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, columns in _deserialize_payloads(batches):
                retained = keep(NgramCounts(**columns))
                yield _rows([(shard, retained.parcel())]).append_column(
                    "entries", pa.array([len(retained.count)])
                )

        pruned_counts = materialize(
            self.table.mapInArrow(prune_shards, f"{_PAYLOAD_SCHEMA}, entries long")
        )
        extractor = self.ngrams_of
        num_entries = pruned_counts.agg(F.sum("entries")).first()[0] or 0
        shards = min(self.shards, max(min_shards, num_entries // entries_per_shard))

        def extract_resharded(texts: pa.Array) -> Ngrams:
            ngrams = extractor(texts)
            return ngrams._replace(shard=ngrams.shard % shards)

        return self._of_parcels(
            pruned_counts.select((col("shard") % shards).alias("shard"), "parcel"),
            extract_resharded,
            shards,
        )

    def score(
        self,
        docs: DataFrame,
        scorer_factory: ScorerFactory,
        metrics: Sequence[str],
        shard_loads: np.ndarray | None = None,
    ) -> DataFrame:
        """Join all n-grams to their shards and return `n_tokens` and the sum of each metric per `doc_id`.

        The join is salted. Each shard is replicated once per fixed number of document partitions,
        weighted by the expected `shard_loads` if given, so the work per task is bounded even for
        hot contexts. Each task holds its shard in memory and streams the n-grams against it.
        Rows with a null id are dropped, and rows with the same id are summed.
        """
        texts = docs.where(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        extractor = self.ngrams_of
        shards = self.shards
        num_partitions = max(texts.rdd.getNumPartitions(), 1)
        shard_loads = np.ones(shards) if shard_loads is None else shard_loads
        replicas = np.ceil(
            num_partitions
            * shard_loads
            / (PARTITIONS_PER_TASK * max(shard_loads.sum(), 1))
        )
        replicas = replicas.clip(min=1).astype(np.int32)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ngrams in _read_ngrams(batches, extractor, shards):
                yield _rows(
                    (shard, _build_lookup_request(ngrams, idx))
                    for shard, idx in ngrams.by_shard()
                )

        def score_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scorer = scorer_factory(
                NgramCounts(np.empty(0, np.uint64), np.empty(0, np.uint32))
            )
            for source_partition, columns in _deserialize_payloads(batches):
                if "count" in columns:
                    scorer = scorer_factory(NgramCounts(**columns))
                    continue
                scores, ones = scorer(columns["context"], columns["token"]), np.ones(
                    len(columns["token"])
                )
                sums = _sum_by_document(
                    columns["doc_id"],
                    **{name: scores[name] for name in metrics},
                    n_tokens=ones,
                )
                yield _rows([(source_partition, _serialize_payload(**sums))])

        num_salts, task_offset = (
            lit(values.tolist())[col("shard")]
            for values in (replicas, replicas.cumsum() - replicas)
        )
        # Counts have no source partition; an origin of -1 sorts them before the lookup requests.
        counts = self.table.withColumns(
            {"salt": explode(sequence(lit(0), num_salts - 1)), "origin": lit(-1)}
        )
        requests = texts.mapInArrow(build_requests, _PAYLOAD_SCHEMA).withColumn(
            "origin", spark_partition_id()
        )
        payloads = counts.unionByName(
            requests.withColumn("salt", col("origin") % num_salts)
        )
        joined = payloads.repartitionById(
            int(replicas.sum()), task_offset + col("salt")
        ).sortWithinPartitions("origin")
        replies = joined.select(col("origin").alias("shard"), "parcel").mapInArrow(
            score_requests, _PAYLOAD_SCHEMA
        )
        schema = ", ".join(
            ["doc_id long", *(f"{name} double" for name in (*metrics, "n_tokens"))]
        )
        sums = replies.repartitionById(num_partitions, "shard").mapInArrow(
            _aggregate_replies, schema
        )
        n_tokens = F.sum("n_tokens").cast("long").alias("n_tokens")
        return sums.groupBy("doc_id").agg(
            n_tokens, *(F.sum(name).alias(name) for name in metrics)
        )


def take_or_default(
    values: np.ndarray, indices: np.ndarray, default: float
) -> np.ndarray:
    """Return the values at `indices`, using `default` where the index is -1."""
    return (
        np.where(indices >= 0, values[indices], default)
        if len(values)
        else np.full(len(indices), default)
    )


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = sorted_values.searchsorted(targets).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)


def _build_sort_keys(
    context: np.ndarray, token: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer (context, token) sort key per n-gram, and the sorted distinct contexts."""
    groups, contexts = pd.factorize(context, sort=True, size_hint=1 << 12)
    return groups << 32 | token, contexts


def _read_ngrams(
    batches: Iterator[pa.RecordBatch], extractor: NgramExtractor, shards: int
) -> Iterator[Ngrams]:
    """Extract n-grams, coalescing batches to avoid tiny payloads when there are many shards.

    If the input has a `doc_id` column, its values replace the text indices.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = extractor(batch["text"])
        if "doc_id" in batch.column_names:
            ngrams = ngrams._replace(text=batch["doc_id"].to_numpy()[ngrams.text])
        return pa.record_batch(ngrams._asdict())

    for chunk in coalesce_batches(
        map(extract_batch, batches), min(shards * _BYTES_PER_PARCEL, _BYTES_AT_ONCE)
    ):
        yield Ngrams(*(column.to_numpy() for column in chunk.columns))


def _merge_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one shard's payloads, compacting whenever pending entries exceed both the limit and the merged size."""

    def merge(parts: list[tuple]) -> NgramCounts:
        return NgramCounts(*map(np.concatenate, zip(*parts)))

    shard, parts, num_pending = None, [], 0
    for shard, columns in _deserialize_payloads(batches):
        parts.append(tuple(columns.values()))
        num_pending += len(columns["count"])
        if num_pending > max(_MAX_PENDING_ENTRIES, len(parts[0][0])):
            merged = merge(parts)
            parts, num_pending = [(merged.context, merged.token, merged.count)], 0
    if parts:
        yield _rows([(shard, merge(parts).parcel())])


def _sum_by_document(
    doc_id: np.ndarray, **metrics: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum each metric by `doc_id`, with the results sorted by id."""
    doc_indices, unique_ids = pd.factorize(doc_id, sort=True, size_hint=1 << 12)
    return {
        "doc_id": unique_ids,
        **{name: np.bincount(doc_indices, values) for name, values in metrics.items()},
    }


def _aggregate_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the replies from all shards for one partition's documents, one chunk at a time."""
    totals = []
    for chunk in coalesce_batches(
        (pa.record_batch(columns) for _, columns in _deserialize_payloads(batches)),
        _REPLY_CHUNK_BYTES,
    ):
        rows = pa.concat_batches([*totals, chunk])
        totals = [
            pa.record_batch(
                _sum_by_document(
                    **{name: rows[name].to_numpy() for name in rows.column_names}
                )
            )
        ]
    yield from totals


def _build_lookup_request(ngrams: Ngrams, indices: np.ndarray) -> bytes:
    """Serialize the selected n-grams with their document ids, sorted for better compression and faster lookups."""
    indices = indices[
        np.argsort(
            _build_sort_keys(ngrams.context[indices], ngrams.token[indices])[0],
            kind="stable",
        )
    ]
    return _serialize_payload(
        context=ngrams.context[indices],
        token=ngrams.token[indices],
        doc_id=ngrams.text[indices],
    )


def _serialize_payload(**columns: np.ndarray) -> bytes:
    sink, (*key_cols, value_col) = pa.BufferOutputStream(), columns
    pq.write_table(
        pa.table(columns),
        sink,
        compression="zstd",
        use_byte_stream_split=key_cols,
        use_dictionary=[value_col],
    )
    return sink.getvalue().to_pybytes()


def _deserialize_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    for batch in batches:
        for shard, payload in zip(batch["shard"], batch["parcel"]):
            table = pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
            yield shard.as_py(), {
                name: table[name].to_numpy() for name in table.column_names
            }


def _rows(payloads: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    by_shard = dict(payloads)
    return pa.record_batch(
        [[*by_shard], [*by_shard.values()]],
        pa.schema({"shard": pa.int32(), "parcel": pa.binary()}),
    )
