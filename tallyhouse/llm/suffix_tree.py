"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree's states are variable-length contexts. Its root is the unigram distribution with add-0.5
smoothing. The frequent n-grams of each length are the candidate contexts. A candidate is retained if
its next-word distribution diverges from that of its next shorter suffix, and its distribution is
smoothed towards the suffix's. A token is scored by the longest retained suffix of the preceding words.

The number of frequent contexts is bounded, so they are broadcast. Next-word counts include rare words
and grow with the corpus, so they stay in a distributed table. It is sharded by next word, which
co-locates a word's counts for a context and all of its suffixes. The full table is used for the
divergence test and then pruned to the much smaller subset that affects probabilities, which texts are
joined to for scoring. Words and scored rows are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import (
    coalesce_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    configure_workers,
    text_or_empty,
)
from tallyhouse.llm.shard_counts import NgramCounts, Ngrams, ShardedCounts
from tallyhouse.llm.words import append_end_tokens, split_words
from tallyhouse.operators.reuse import materialize

END_TOKEN = 0  # end-of-text symbol, also used as the context of a text's first word
RARE_TOKEN = -1  # sentinel id for any infrequent word or n-gram
ROOT_PRIOR = 0.5
SUFFIX_PRIOR = 1.0
MIN_SHARDS, TOKENS_PER_SHARD = 8, 1_000_000
_KEY_CHUNK_BYTES = 16 << 20


class Level(NamedTuple):
    """Frequent contexts of one length, identified by their index in `keys`. The root has only the empty context.

    A single word's key is its symbol. A longer context has a *prefix* (all but its last word) and a
    *suffix* (all but its first); its key is `prefix << 32 | suffix`, using their ids in the previous level.

    `escape` is the log10 backoff weight, which scales the suffix's prediction for words that have no
    explicit probability in the context. It is 0 for contexts that are not `retained`.
    """

    keys: pd.Index
    count: np.ndarray
    retained: np.ndarray
    escape: np.ndarray

    @classmethod
    def untested(cls, keys: np.ndarray, count: np.ndarray) -> "Level":
        return cls(
            pd.Index(keys), count, np.zeros(len(keys), bool), np.zeros(len(keys))
        )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained tree: `levels` (root first), next-word counts per state (`followers`) and token counts per shard."""

    levels: tuple[Level, ...]
    followers: ShardedCounts
    shard_tokens: np.ndarray
    training_tokens: int
    vocabulary_size: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        max_depth: int = 3,
        min_probability: float = 1e-6,
        min_count: int = 3,
        min_divergence: float = 0.1,
    ) -> "SuffixTreeModel":
        """Train on all texts in `docs`, after ASCII lowercasing and splitting on ASCII whitespace.

        A context is frequent if it occurs at least `min_count` times and its frequency relative to all
        tokens is at least `min_probability`, which caps each level at 1 / `min_probability` contexts.
        Next words need not be frequent. A context of up to `max_depth` words is retained if its
        Kullback-Leibler divergence from its suffix is at least `min_divergence` nats.
        """
        if max_depth < 1 or min_count < 2 or min_probability <= 0:
            raise ValueError(
                "max_depth must be at least 1, min_count at least 2 and min_probability above 0"
            )
        configure_workers(docs.sparkSession)
        broadcast = docs.sparkSession.sparkContext.broadcast
        vocabulary = materialize(
            _count_keys(docs, lambda texts: _TokenBatch(texts).symbols())
        )
        num_tokens, vocabulary_size = vocabulary.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        min_support = max(min_count, math.ceil(min_probability * num_tokens))

        levels = (
            Level.untested(np.array([0]), np.array([num_tokens])),
            _collect_frequent_contexts(vocabulary, min_support),
        )
        while len(levels) <= max_depth and len(levels[-1].keys):
            levels += (
                _collect_frequent_contexts(
                    _count_keys(
                        docs,
                        partial(_generate_candidate_keys, levels=broadcast(levels)),
                    ),
                    min_support,
                ),
            )

        num_shards = max(MIN_SHARDS, num_tokens // TOKENS_PER_SHARD)
        followers = ShardedCounts.of(
            docs,
            partial(_extract_ngrams, levels=broadcast(levels), shards=num_shards),
            num_shards,
        )
        for depth in range(1, len(levels)):
            stats_fn = partial(
                _compute_shard_stats,
                levels=broadcast(levels),
                distinct=vocabulary_size,
                depth=depth,
            )
            shard_stats = followers.map_shards(
                stats_fn,
                "context long, count double, predicted double, divergence double",
            )
            levels = (
                *levels[:depth],
                fit_level(levels[depth], shard_stats, min_divergence),
                *levels[depth + 1 :],
            )

        prune_fn = partial(
            _get_deciding_counts, levels=broadcast(levels), distinct=vocabulary_size
        )
        followers = followers.pruned(prune_fn, TOKENS_PER_SHARD, MIN_SHARDS)
        tokens_by_shard = dict(
            vocabulary.groupBy(pmod("key", lit(num_shards)) % followers.shards)
            .sum("count")
            .collect()
        )
        shard_tokens = np.array(
            [tokens_by_shard.get(shard, 0) for shard in range(followers.shards)]
        )
        return cls(levels, followers, shard_tokens, num_tokens, vocabulary_size)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

        Scores are log10 probabilities; `base_score` uses only the unigram root. The end of a text counts
        as a token, so a null or empty text has one token. Duplicate rows and rows with a null id are
        scored like any other. A model trained on an empty corpus scores every text 0.
        """
        configure_workers(docs.sparkSession)
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        hashed_rows = texts.withColumn("row", xxhash64("doc_id", "text"))
        levels = docs.sparkSession.sparkContext.broadcast(self.levels)
        score_sums = self.followers.score(
            hashed_rows.select(col("row").alias("doc_id"), "text"),
            partial(_make_scorer, levels=levels, distinct=self.vocabulary_size),
            ["n_known", "base_score", "score"],
            self.shard_tokens,
        ).withColumnRenamed("doc_id", "row")
        # Duplicate rows were aggregated together, so divide the sums by the number of copies.
        num_copies = col("count").cast("int")
        return (
            hashed_rows.groupBy("row", "doc_id").count().join(score_sums, "row")
        ).select(
            explode(array_repeat("doc_id", num_copies)).alias("doc_id"),
            *(
                (col(name) / num_copies).cast("long").alias(name)
                for name in ("n_tokens", "n_known")
            ),
            *((col(name) / num_copies).alias(name) for name in ("base_score", "score")),
        )


def fit_level(level: Level, shard_stats: DataFrame, min_divergence: float) -> Level:
    """Run the divergence test on a level's contexts, given per-shard sums over words with an explicit probability.

    The remaining probability mass is split among all other words in proportion to the suffix's prediction.
    """
    totals = (
        shard_stats.groupBy("context").sum("count", "predicted", "divergence").toArrow()
    )
    context, *sums = (column.to_numpy() for column in totals.columns)
    count, predicted, divergence = (
        np.bincount(context, values, len(level.keys)) for values in sums
    )
    suffix_mass = (1.0 - predicted).clip(min=np.finfo(float).eps)
    backoff_mass = (level.count - count + SUFFIX_PRIOR * suffix_mass) / (
        level.count + SUFFIX_PRIOR
    )
    retained = (
        divergence + _compute_kl_terms(backoff_mass, suffix_mass) >= min_divergence
    )
    return level._replace(
        retained=retained,
        escape=np.log10(np.where(retained, backoff_mass / suffix_mass, 1)),
    )


class _TreeShard:
    """The part of the tree that covers the next words in one shard.

    A *state* is a context's global id across all levels. The stored counts are grouped by word and
    keyed by the longest frequent state preceding it; `tables` rolls them up to the contexts of each level.
    Set `summed` if the counts are already rolled up.
    """

    def __init__(
        self,
        stored: NgramCounts,
        levels: tuple[Level, ...],
        distinct: int,
        summed: bool = False,
    ):
        num_tokens = levels[0].count[0]
        self._levels = levels
        self._root_total = _root_total(num_tokens, distinct)
        self._min_evidence = math.log(max(num_tokens, 1))
        word = stored.context
        level_matches = (self._contexts if summed else self._suffixes)(stored.token)
        self.tables = [
            NgramCounts(word[idx], context, stored.count[idx])
            for idx, context in level_matches
        ]

    def deciding_counts(self) -> NgramCounts:
        """Return the rolled-up counts needed for prediction: the root's and those that yield explicit probabilities."""
        level_offsets = _compute_level_offsets(self._levels)
        root = self.tables[0]
        parts = [(root.context, root.token, root.count)]
        for depth, (level, table) in enumerate(
            zip(self._levels[1:], self.tables[1:]), 1
        ):
            idx = np.flatnonzero(level.retained[table.token])
            word = table.context[idx]
            context = table.token[idx].astype(np.int64)
            count = table.count[idx]
            _, suffix = self._suffixes(level_offsets[depth] + context)[depth - 1]
            *_, predicted = self.predict(word, level_offsets[depth - 1] + suffix)
            is_explicit, _ = self.estimate(count, level.count[context], predicted)
            parts.append(
                (
                    word[is_explicit],
                    level_offsets[depth] + context[is_explicit],
                    count[is_explicit],
                )
            )
        return NgramCounts(*map(np.concatenate, zip(*parts)))

    def predict(
        self, word: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's unigram count, unigram probability and probability given its state."""
        root = self.tables[0]
        unigram_count = root.count_in(
            root.group_of(word), np.zeros(len(word), np.int64)
        )
        base_probability = (unigram_count + ROOT_PRIOR) / self._root_total
        probability = base_probability.copy()
        for level, table, (idx, context) in zip(
            self._levels, self.tables, self._suffixes(state)
        ):
            retained = level.retained[context]
            idx, context = idx[retained], context[retained]
            count = table.count_in(table.group_of(word[idx]), context)
            predicted = probability[idx]
            is_explicit, smoothed = self.estimate(
                count, level.count[context], predicted
            )
            probability[idx] = np.where(
                is_explicit, smoothed, predicted * 10 ** level.escape[context]
            )
        return unigram_count, base_probability, probability

    def estimate(
        self, count: np.ndarray, total: np.ndarray, predicted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether a word seen `count` times in a context's `total` gets an explicit probability, and its value.

        In a large vocabulary, some words follow any context unusually often by chance. The log-likelihood
        ratio against the suffix's prediction must therefore be at least the log of the total token count.
        """
        llr = _compute_kl_terms(count, total * predicted) + _compute_kl_terms(
            total - count, total * (1 - predicted)
        )
        smoothed = (count + SUFFIX_PRIOR * predicted) / (total + SUFFIX_PRIOR)
        return (count > 0) & (llr >= self._min_evidence), smoothed

    def _contexts(self, state: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, return the indices of the states that belong to it and their context ids in that level."""
        level_offsets = _compute_level_offsets(self._levels)
        level_indices = (
            np.flatnonzero((start <= state) & (state < end))
            for start, end in zip(level_offsets, level_offsets[1:])
        )
        return [
            (idx, state[idx].astype(np.int64) - start)
            for start, idx in zip(level_offsets, level_indices)
        ]

    def _suffixes(self, state: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, return the indices of the states at least that deep and their suffix ids in that level."""
        level_offsets = _compute_level_offsets(self._levels)
        state = state.astype(np.int64)
        level_matches = []
        for depth in reversed(range(len(self._levels))):
            idx = np.flatnonzero(state >= level_offsets[depth])
            context = state[idx] - level_offsets[depth]
            level_matches.append((idx, context))
            keys = self._levels[depth].keys.to_numpy()
            state[idx] = (
                level_offsets[depth - 1] + (keys[context] & 0xFFFFFFFF)
                if depth > 1
                else 0
            )
        return level_matches[::-1]


class _TokenBatch:
    """A tokenized batch of texts, each terminated by `END_TOKEN`."""

    def __init__(self, texts: pa.Array):
        words = split_words(pc.ascii_lower(texts))
        encoded = words.values.dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        self._distinct = np.append(hashes.view(np.int64), END_TOKEN)
        self._codes, self.offsets = append_end_tokens(
            encoded.indices.to_numpy(), words.offsets, len(hashes)
        )

    def symbols(self) -> np.ndarray:
        return self._distinct[self._codes]

    def walk(
        self, levels: tuple[Level, ...]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each non-root level, yield the ids of the n-grams ending at each token and at the previous token."""
        ngram_ids = levels[1].keys.get_indexer(self._distinct)[self._codes]
        context_ids = np.roll(ngram_ids, 1)
        yield ngram_ids, context_ids
        for level in levels[2:]:
            idx, keys = _extend_contexts(context_ids, ngram_ids)
            ngram_ids = np.full(len(ngram_ids), RARE_TOKEN)
            ngram_ids[idx] = level.keys.get_indexer(keys)
            context_ids = np.roll(ngram_ids, 1)
            context_ids[self.offsets[:-1]] = RARE_TOKEN
            yield ngram_ids, context_ids


def _extend_contexts(
    context: np.ndarray, tail: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and keys of candidate (n+1)-grams, which can only be frequent if their prefix and suffix are."""
    idx = np.flatnonzero((context != RARE_TOKEN) & (tail != RARE_TOKEN))
    return idx, context[idx] << 32 | tail[idx]


def _generate_candidate_keys(texts: pa.Array, levels: Broadcast) -> np.ndarray:
    *_, (ngram_ids, context_ids) = _TokenBatch(texts).walk(levels.value)
    return _extend_contexts(context_ids, ngram_ids)[1]


def _count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the `count` of each `key` across all texts. Tasks pre-aggregate to avoid shuffle skew from hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_batches = (
            pa.record_batch({"key": extract_keys(batch["text"])}) for batch in batches
        )
        for chunk in coalesce_batches(key_batches, _KEY_CHUNK_BYTES):
            yield pa.record_batch(
                list(np.unique_counts(chunk["key"].to_numpy())), names=["key", "count"]
            )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _collect_frequent_contexts(counts: DataFrame, min_support: int) -> Level:
    """Collect the contexts that occur at least `min_support` times, sorted by key."""
    frequent = counts.where(col("count") >= min_support).toArrow().sort_by("key")
    return Level.untested(frequent["key"].to_numpy(), frequent["count"].to_numpy())


def _compute_level_offsets(levels: tuple[Level, ...]) -> np.ndarray:
    return lengths_to_offsets(np.array([len(level.keys) for level in levels]))


def _extract_ngrams(texts: pa.Array, levels: Broadcast, shards: int) -> Ngrams:
    """Pair each word with its longest frequent state. The word goes in the 64-bit field that counts are grouped by."""
    token_batch = _TokenBatch(texts)
    word = token_batch.symbols()
    state = np.zeros(len(word), np.int64)
    for level_offset, (_, context_ids) in zip(
        _compute_level_offsets(levels.value)[1:], token_batch.walk(levels.value)
    ):
        state = np.where(context_ids != RARE_TOKEN, level_offset + context_ids, state)
    return Ngrams(
        (word % shards).astype(np.uint32),
        word,
        state.astype(np.uint32),
        offsets_to_segment_ids(token_batch.offsets),
    )


def _compute_shard_stats(
    stored: NgramCounts, levels: Broadcast, distinct: int, depth: int
) -> dict[str, np.ndarray]:
    """Compute one shard's per-context sums for the divergence test, over words with an explicit probability."""
    shard = _TreeShard(stored, levels.value, distinct)
    table = shard.tables[depth]
    context = table.token.astype(np.int64)
    # No context at this level is retained yet, so the prediction backs off to its suffix.
    *_, predicted = shard.predict(
        table.context, _compute_level_offsets(levels.value)[depth] + context
    )
    is_explicit, smoothed = shard.estimate(
        table.count, levels.value[depth].count[context], predicted
    )
    contexts, group_ids = np.unique(context[is_explicit], return_inverse=True)
    terms = {
        "count": table.count,
        "predicted": predicted,
        "divergence": _compute_kl_terms(smoothed, predicted),
    }
    sums = {
        name: np.bincount(group_ids, values[is_explicit]).astype(float)
        for name, values in terms.items()
    }
    return {"context": contexts, **sums}


def _get_deciding_counts(
    stored: NgramCounts, levels: Broadcast, distinct: int
) -> NgramCounts:
    return _TreeShard(stored, levels.value, distinct).deciding_counts()


def _make_scorer(stored: NgramCounts, levels: Broadcast, distinct: int) -> Callable:
    shard = _TreeShard(stored, levels.value, distinct, summed=True)

    def score(word: np.ndarray, state: np.ndarray) -> dict[str, np.ndarray]:
        unigram_count, base_probability, probability = shard.predict(word, state)
        return {
            "n_known": unigram_count > 0,
            "base_score": np.log10(base_probability),
            "score": np.log10(probability),
        }

    return score


def _root_total(tokens: int, distinct: int) -> float:
    """Return the unigram denominator: the token count plus one prior per known word and one for all unseen words."""
    return tokens + ROOT_PRIOR * (distinct + 1)


def _compute_kl_terms(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Compute element-wise Kullback-Leibler divergence terms, which are 0 where `observed` is 0."""
    tiny = np.finfo(float).tiny
    return observed * (
        np.log(np.maximum(observed, tiny)) - np.log(np.maximum(expected, tiny))
    )
