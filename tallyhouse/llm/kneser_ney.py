"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) with sharded counts.

N-grams are sharded by their second-to-last token. This colocates each n-gram with its lower orders down
to the bigram and all their contexts, so a single join gives a token's probability. Only the
vocabulary (as 64-bit hashes), the unigram distribution and the discounts are broadcast.

Tokens are case-sensitive and include punctuation and line breaks. An out-of-vocabulary (OOV) token is
replaced by the class of its first character, and shares that class's probability equally with the
other rare tokens in the training text. A token that completes an immediately repeated bigram is
replaced by a similar class, `STUTTER`. Otherwise, a common word repeated many times would
score as well as prose.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, lit, xxhash64
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import (
    offsets_to_segment_ids,
    configure_workers,
    unwrap_bytes,
    text_or_empty,
)
from tallyhouse.llm.shard_counts import (
    NgramCounts,
    Ngrams,
    ShardedCounts,
    find_sorted,
    take_or_default,
)
from tallyhouse.llm.words import (
    BYTE_KINDS,
    KIND_COUNT,
    Tokens,
    append_end_tokens,
    split_tokens,
    translate,
)
from tallyhouse.operators.reuse import materialize

# Ids below KIND_COUNT are OOV classes. No token starts with a space, so 0 is free to mark text boundaries.
BOUNDARY = 0
STUTTER = KIND_COUNT
FIRST_WORD = KIND_COUNT + 1
MAX_ORDER = 5
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
MIN_SHARDS, TOKENS_PER_SHARD = 8, 2_000_000
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. `discounts[n][c]` is the discount for an n-gram with count c, where c is capped at 3."""

    counts: ShardedCounts
    discounts: dict[int, np.ndarray]
    unigrams: np.ndarray
    rare_tokens: int
    shard_tokens: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, vocabulary_size: int | None = None
    ) -> "KneserNeyModel":
        """Train on all texts in `docs`. The vocabulary contains every token that occurs at least twice.

        `vocabulary_size`, if given, limits it to the most frequent tokens. Ids use 32 bits up to order 3,
        21 at order 4 and 16 at order 5; a vocabulary that does not fit raises instead of being truncated.
        """
        return CountedParts.of(docs, [lit(True)], order, vocabulary_size).model()

    @classmethod
    def of_counts(
        cls, counts: ShardedCounts, order: int, known_tokens: int, rare_tokens: int
    ) -> "KneserNeyModel":
        """Estimate the discounts and the unigram distribution from the highest-order counts."""
        compute_stats = partial(_compute_shard_stats, order=order, shards=counts.shards)
        stats_df = counts.map_shards(compute_stats, "n long, key long, entries long")
        totals = (
            stats_df.groupBy("n", "key")
            .agg(F.sum("entries").alias("entries"))
            .toArrow()
        )
        n, key, entries = (column.to_numpy() for column in totals.columns)
        continuations = np.bincount(
            key[n == 1], entries[n == 1], FIRST_WORD + known_tokens
        ).astype(np.int64)
        discounts = {
            k: estimate_discounts(np.bincount(key[n == k], entries[n == k], 5))
            for k in range(2, order + 1)
        }
        shard_tokens = np.bincount(key[n == 0], entries[n == 0], counts.shards)
        return cls(
            counts,
            discounts,
            _estimate_unigram_distribution(continuations),
            rare_tokens,
            shard_tokens,
        )

    def perplexity(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens` and `perplexity`. End-of-text counts as a token, so an empty text has one.

        Rows with a null id are dropped, and rows with the same id are scored together.
        """
        scorer = partial(
            _make_scorer,
            discounts=self.discounts,
            unigrams=self.unigrams,
            rare_tokens=self.rare_tokens,
        )
        scores_df = self.counts.score(
            docs, scorer, ["log_probability"], self.shard_tokens
        )
        perplexity = exp(-col("log_probability") / col("n_tokens"))
        return scores_df.select(
            "doc_id", col("n_tokens").cast("long"), perplexity.alias("perplexity")
        )


@dataclass(frozen=True)
class CountedParts:
    """N-gram counts per corpus split over a shared vocabulary, used to build models without rescanning the text."""

    parts: tuple[ShardedCounts, ...]
    order: int
    known_tokens: int
    rare_tokens: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        predicates: Sequence[Column],
        order: int = 3,
        vocabulary_size: int | None = None,
    ) -> "CountedParts":
        """Count n-grams in the split selected by each of the `predicates`; see `KneserNeyModel.train`."""
        if not 2 <= order <= MAX_ORDER or (vocabulary_size or 0) < 0:
            raise ValueError(
                "The order must be between 2 and 5, and the vocabulary size must not be negative"
            )
        configure_workers(docs.sparkSession)
        vocabulary, rare_tokens, total_tokens = _build_vocabulary(docs, vocabulary_size)
        known_tokens = len(vocabulary.hashes)
        if FIRST_WORD + known_tokens > 1 << _bits_per_id(order):
            raise ValueError(
                f"{known_tokens} tokens do not fit the ids of order {order}; choose a lower order"
            )
        shards = max(MIN_SHARDS, total_tokens // TOKENS_PER_SHARD)
        vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
        extract_ngrams = partial(
            _extract_ngrams, vocabulary=vocabulary_bc, order=order, shards=shards
        )
        counts = tuple(
            ShardedCounts.of(docs.filter(predicate), extract_ngrams, shards)
            for predicate in predicates
        )
        return cls(counts, order, known_tokens, rare_tokens)

    def model(self, without: int | None = None) -> KneserNeyModel:
        """Build a model from all splits, optionally excluding the one at index `without`."""
        counts = ShardedCounts.total(
            [part for index, part in enumerate(self.parts) if index != without]
        )
        return KneserNeyModel.of_counts(
            counts, self.order, self.known_tokens, self.rare_tokens
        )


class _Vocabulary(NamedTuple):
    """Sorted hashes of the vocabulary tokens, with each token's rank by descending frequency."""

    hashes: np.ndarray
    ranks: np.ndarray

    def ranks_of(self, tokens: pa.Array) -> np.ndarray:
        """Return the rank of each token, or -1 for OOV tokens."""
        encoded = tokens.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh64_intdigest, distinct, repeat(_SPARK_HASH_SEED)), np.uint64
        ).view(np.int64)
        return take_or_default(self.ranks, find_sorted(self.hashes, hashes), -1)[
            encoded.indices.to_numpy()
        ]


def estimate_discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, where `histogram[c]` is the number of n-grams with count c.

    Falls back to fixed discounts when the text is too small or too repetitive for a meaningful estimate.
    """
    if not histogram[1:5].all():
        return np.array(FALLBACK_DISCOUNTS)
    c = np.arange(1, 4)
    discounts = (
        c
        - (c + 1)
        * histogram[1]
        / (histogram[1] + 2 * histogram[2])
        * histogram[c + 1]
        / histogram[c]
    )
    return np.array([0, *discounts] if (discounts > 0).all() else FALLBACK_DISCOUNTS)


def _bits_per_id(order: int) -> int:
    """Return the bit width per token id that lets a full context fit in 64 bits."""
    return min(32, 64 // (order - 1))


def _build_vocabulary(
    docs: DataFrame, max_size: int | None
) -> tuple[_Vocabulary, int, int]:
    """Return the vocabulary, the number of distinct OOV tokens, and the total token count."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts = split_tokens(batch["text"]).values.value_counts().flatten()
            yield pa.record_batch({"token": tokens.cast(pa.binary()), "n": counts})

    partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_tokens, "token binary, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("n"))
    )
    vocab_df = counts_df.filter(col("n") > 1).orderBy(desc("n"), "token")
    hashes = (
        (vocab_df if max_size is None else vocab_df.limit(max_size))
        .select(xxhash64("token"))
        .toArrow()[0]
        .to_numpy()
    )
    ranks = np.argsort(hashes).astype(np.int32)
    num_distinct, total_tokens = counts_df.agg(F.count("*"), F.sum("n")).first()
    return (
        _Vocabulary(hashes[ranks], ranks),
        num_distinct - len(hashes),
        total_tokens or 0,
    )


def _extract_ngrams(
    texts: pa.Array, vocabulary: Broadcast, order: int, shards: int
) -> Ngrams:
    """Return each token with its bit-packed context, which has the most recent id in the highest bits."""
    tokens = split_tokens(texts)
    data, starts = unwrap_bytes(tokens.values)
    ranks = vocabulary.value.ranks_of(tokens.values)
    ids = np.where(
        ranks >= 0, ranks + FIRST_WORD, translate(data[starts[:-1]], BYTE_KINDS)
    ).astype(np.uint32)
    ids[_flag_repeated_bigrams(tokens)] = STUTTER
    ids, offsets = append_end_tokens(ids, tokens.offsets, BOUNDARY)
    context = np.zeros(len(ids), np.uint64)
    prev_ids = ids
    for _ in range(order - 1):
        prev_ids = np.roll(prev_ids, 1)
        prev_ids[offsets[:-1]] = BOUNDARY
        context = context << _bits_per_id(order) | prev_ids
    return Ngrams(
        _assign_shards(context, order, shards),
        context,
        ids,
        offsets_to_segment_ids(offsets),
    )


def _assign_shards(context: np.ndarray, order: int, shards: int) -> np.ndarray:
    return (context >> _bits_per_id(order) * (order - 2)) % shards


def _flag_repeated_bigrams(tokens: Tokens) -> np.ndarray:
    """Flag each token that ends a bigram identical to the one two positions earlier in the same text."""
    text_ids = offsets_to_segment_ids(tokens.offsets)
    is_repeat = np.zeros(len(tokens.values), bool)
    is_repeat[2:] = pc.equal(tokens.values[2:], tokens.values[:-2]).to_numpy(
        zero_copy_only=False
    )
    is_repeat[2:] &= text_ids[2:] == text_ids[:-2]
    return is_repeat & np.roll(is_repeat, 1)


def _compute_adjusted_counts(
    highest: NgramCounts, order: int
) -> dict[int, NgramCounts]:
    """Return a shard's counts for orders 2 and up. Below the highest order, count distinct preceding tokens.

    N-grams at the start of a text have no preceding token, so they keep their raw counts.
    """
    tables = {order: highest}
    for n in range(order - 1, 1, -1):
        higher_order = tables[n + 1]
        context = higher_order.context >> _bits_per_id(order)
        at_start = context & (1 << _bits_per_id(order)) - 1 == BOUNDARY
        tables[n] = NgramCounts(
            context, higher_order.token, np.where(at_start, higher_order.count, 1)
        )
    return tables


def _compute_shard_stats(
    highest: NgramCounts, order: int, shards: int
) -> dict[str, np.ndarray]:
    """Return a shard's counts of counts up to 4 (n >= 2), bigrams per last token (n = 1) and token total (n = 0)."""
    tables = _compute_adjusted_counts(highest, order)
    keys = {1: tables[2].token} | {
        n: table.count[table.count <= 4] for n, table in tables.items()
    }
    stats = [(n, *np.unique(values, return_counts=True)) for n, values in keys.items()]
    stats.append(
        (
            0,
            _assign_shards(highest.context[:1], order, shards).astype(np.int64),
            [highest.count.sum()],
        )
    )
    columns = np.hstack(
        [(np.full(len(key), n), key, entries) for n, key, entries in stats]
    )
    return dict(zip(("n", "key", "entries"), columns))


def _estimate_unigram_distribution(continuations: np.ndarray) -> np.ndarray:
    """Estimate unigram probabilities by interpolating discounted continuation counts with a uniform distribution."""
    if not continuations.any():
        return np.full(len(continuations), 1 / len(continuations))
    discounts = estimate_discounts(np.bincount(continuations, minlength=5))[
        continuations.clip(max=3)
    ]
    return (continuations - discounts + discounts.mean()) / continuations.sum()


def _make_scorer(
    highest: NgramCounts,
    discounts: dict[int, np.ndarray],
    unigrams: np.ndarray,
    rare_tokens: int,
) -> Callable:
    order = max(discounts)
    levels = []
    for n, table in sorted(_compute_adjusted_counts(highest, order).items()):
        backoff_mass = np.bincount(table.group, discounts[n][table.count.clip(max=3)])
        levels.append((n, table, np.bincount(table.group, table.count), backoff_mass))

    def score(context: np.ndarray, token: np.ndarray) -> dict[str, np.ndarray]:
        prob = unigrams[token]
        for n, table, totals, backoff_mass in levels:
            group = table.group_of(context >> _bits_per_id(order) * (order - n))
            count = table.count_in(group, token)
            discounted = count - discounts[n][count.clip(max=3)]
            prob = (
                discounted + take_or_default(backoff_mass, group, 1) * prob
            ) / take_or_default(totals, group, 1)
        class_size = np.where(
            (token != BOUNDARY) & (token < FIRST_WORD), rare_tokens + 1, 1
        )
        return {"log_probability": np.log(prob / class_size)}

    return score
