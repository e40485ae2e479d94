"""Dense features for detecting abusive language, and the lexicon that most of them are based on.

The lexicon is learned: a term is included if it occurs in significantly more toxic documents than
expected by chance, and stronger evidence puts it in a higher tier. Terms are words normalized for
case, punctuation and leetspeak, plus their stems, which cover inflections.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, arrow_udf, col, when

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    unwrap_bytes,
    wrap_bytes,
)
from tallyhouse.llm.vectors import to_list_array, to_matrix
from tallyhouse.llm.words import build_byte_table, split_words, translate
from tallyhouse.operators.reuse import materialize

FOLDS = 8
MAX_LEXICON_TERMS = 50_000
MAX_TERM_LETTERS = 40
STEM_LETTERS = (3, 5, 7)
# A term's minimum log-likelihood ratio for each tier, and the minimum toxic fraction of its occurrences.
TIER_LLR_THRESHOLDS = (4.0, 8.0, 14.0)
MIN_TOXIC_SHARE = 0.6
NEARBY_WORDS, PASSAGE_WORDS = 5, 50

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves youre u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
""".split()
# Characters substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

_TIERS = range(1, len(TIER_LLR_THRESHOLDS) + 1)
FEATURE_NAMES = (
    *(f"{kind}_density_{tier}" for kind in ("word", "stem") for tier in _TIERS),
    "weighted_density",
    "lexicon_hits",
    "distinct_lexicon_hits",
    "worst_passage_hits",
    "second_person_density",
    "second_person_proximity",
    "capital_share",
    "shouted_word_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)

_LEETSPEAK_TRANSLATION = bytes.maketrans(
    "".join(LEETSPEAK_MAP).encode(), "".join(LEETSPEAK_MAP.values()).encode()
)
_PUNCTUATION = build_byte_table({string.punctuation: 1})
_EXCLAMATION = build_byte_table({"!?": 1})
_CAPITALS = build_byte_table({string.ascii_uppercase: 1})
_LETTERS = build_byte_table({string.ascii_letters: 1})


class Lexicon(NamedTuple):
    """Terms and their tiers. Column f is learned with fold f held out; the last column is learned from all folds."""

    terms: pa.Array
    tiers: np.ndarray

    def tiers_of(self, terms: pa.Array) -> np.ndarray:
        """Return one row of tiers per term, all zeros for terms that are not in the lexicon."""
        default_row = np.zeros((1, FOLDS + 1), np.int8)
        return np.vstack([self.tiers, default_row])[
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


class _WordBatch:
    """Dictionary-encoded words of a batch of texts. `code` maps each word to its index in the distinct-word arrays."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        self.code = encoded.indices.to_numpy()
        self.offsets = words.offsets
        self.text = offsets_to_segment_ids(words.offsets)
        self.written = encoded.dictionary.view(pa.large_string())
        trimmed = pc.ascii_rtrim(pc.utf8_lower(self.written), string.punctuation)
        data, byte_offsets = unwrap_bytes(
            pc.ascii_ltrim(trimmed, "".join(set(string.punctuation) - {"$", "@"}))
        )
        translated = translate(data, _LEETSPEAK_TRANSLATION)
        is_repeat = np.append(False, translated[1:] == translated[:-1])
        is_repeat = np.append(is_repeat[: len(translated)], False)
        is_repeat[byte_offsets] = False
        is_elongation = is_repeat[:-1] & (is_repeat[1:] | np.roll(is_repeat, 1)[:-1])
        keep_mask = ~is_elongation & (translate(translated, _PUNCTUATION) == 0)
        normalized = wrap_bytes(
            translated[keep_mask], lengths_to_offsets(keep_mask)[byte_offsets]
        ).view(pa.large_string())
        self.plain = pc.utf8_slice_codeunits(normalized, 0, MAX_TERM_LETTERS)
        self.stems = [
            pc.utf8_replace_slice(self.plain, length, MAX_TERM_LETTERS, "-")
            for length in STEM_LETTERS
        ]
        is_altered = _sum_segments(~keep_mask | (translated != data), byte_offsets) > 0
        self.obfuscated = is_altered & (
            _sum_segments(translate(data, _LETTERS), byte_offsets) > 0
        )

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes flagged by `byte_table` in each distinct word."""
        data, byte_offsets = unwrap_bytes(self.written)
        return _sum_segments(translate(data, byte_table), byte_offsets)


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn up to `MAX_LEXICON_TERMS` terms from a materialized DataFrame of `text`, `toxic` (0 or 1) and `fold`."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, group int, uses long"
    )
    group_sums = [
        F.sum(when(col("group") == group, col("uses")).otherwise(0))
        for group in range(2 * FOLDS)
    ]
    term_counts = materialize(
        partial_counts.groupBy("term").agg(array(*group_sums).alias("uses"))
    )
    totals = np.array(
        [
            total or 0
            for total in term_counts.agg(
                *(F.sum(col("uses")[i]) for i in range(2 * FOLDS))
            ).first()
        ]
    )

    @arrow_udf("array<double>")
    def compute_llr(counts: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_log_likelihood_ratio(to_matrix(counts, 2 * FOLDS), totals)
        )

    scored_terms = term_counts.select("term", compute_llr("uses").alias("evidence"))
    top_terms = (
        scored_terms.orderBy(array_max("evidence").desc(), "term")
        .limit(MAX_LEXICON_TERMS)
        .toArrow()
    )
    tiers = np.digitize(
        to_matrix(top_terms["evidence"], FOLDS + 1), TIER_LLR_THRESHOLDS
    ).astype(np.int8)
    has_tier = tiers.any(axis=1)
    return Lexicon(
        top_terms["term"].filter(has_tier).combine_chunks().cast(pa.large_string()),
        tiers[has_tier],
    )


def extract_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> np.ndarray:
    """Compute each text's `FEATURE_NAMES` features with its out-of-fold lexicon; fold `FOLDS` uses the full lexicon."""
    words = _WordBatch(texts)
    codes, offsets = words.code, words.offsets
    lengths = np.diff(offsets).clip(min=1)
    word_tiers = lexicon.tiers_of(words.plain)[codes, folds[words.text]]
    stem_tiers = np.maximum.reduce([*map(lexicon.tiers_of, words.stems)])[
        codes, folds[words.text]
    ]
    is_hit = np.maximum(word_tiers, stem_tiers) > 1
    hit_positions = np.flatnonzero(is_hit)
    hit_text_ids = words.text[is_hit].astype(np.int64)
    is_pronoun = pc.is_in(
        words.plain, pa.array(SECOND_PERSON_PRONOUNS, pa.large_string())
    ).to_numpy(zero_copy_only=False)[codes]
    uppercase_counts = words.count(_CAPITALS)
    letter_counts = words.count(_LETTERS)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return _sum_segments(values, offsets) / lengths

    return np.column_stack(
        [
            *(
                mean_per_text(tiers >= tier)
                for tiers in (word_tiers, stem_tiers)
                for tier in _TIERS
            ),
            mean_per_text(word_tiers**2 + stem_tiers**2),
            _sum_segments(is_hit, offsets),
            np.bincount(
                _distinct(hit_text_ids << 32 | codes[is_hit]) >> 32,
                minlength=len(texts),
            ),
            _max_hits_per_passage(hit_positions, hit_text_ids, offsets),
            mean_per_text(is_pronoun),
            np.bincount(
                hit_text_ids,
                _compute_proximity(hit_positions, is_pronoun, words.text),
                len(texts),
            )
            / lengths,
            _sum_segments(uppercase_counts[codes], offsets)
            / _sum_segments(letter_counts[codes], offsets).clip(min=1),
            mean_per_text(
                ((uppercase_counts > 2) & (uppercase_counts == letter_counts))[codes]
            ),
            mean_per_text(words.count(_EXCLAMATION)[codes]),
            mean_per_text(words.count(_PUNCTUATION)[codes]),
            mean_per_text(words.obfuscated[codes]),
            mean_per_text(words.obfuscated[codes] & is_hit),
        ]
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term occurrences per (label, fold) `group`. Each normalized word is counted once per text."""
    for batch in batches:
        words = _WordBatch(batch["text"])
        normalized_codes = words.plain.dictionary_encode().indices.to_numpy()
        canonical_codes = np.unique(normalized_codes, return_index=True)[1][
            normalized_codes
        ]
        word_text_pairs = _distinct(canonical_codes[words.code] << 32 | words.text)
        group_ids = (batch["toxic"].to_numpy() * FOLDS + batch["fold"].to_numpy())[
            word_text_pairs.astype(np.int32)
        ]
        for terms in map(pc.dictionary_encode, (words.plain, *words.stems)):
            keys, counts = np.unique_counts(
                terms.indices.to_numpy().astype(np.int64)[word_text_pairs >> 32] << 32
                | group_ids
            )
            term = terms.dictionary.take(keys >> 32).cast(pa.string())
            yield pa.record_batch(
                {"term": term, "group": keys.astype(np.int32), "uses": counts}
            )


def _compute_log_likelihood_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of each term's toxic rate against that of all terms, or 0 if the rate is too low.

    Using all terms rather than all documents as the baseline corrects for toxic texts being longer or shorter.
    """

    def sum_out_of_fold(group_counts: np.ndarray) -> np.ndarray:
        fold_counts = np.pad(
            group_counts.reshape(-1, 2, FOLDS), ((0, 0), (0, 0), (0, 1))
        )
        return (fold_counts.sum(axis=2, keepdims=True) - fold_counts).swapaxes(0, 1)

    (clean, toxic), (total_clean, total_toxic) = sum_out_of_fold(
        counts
    ), sum_out_of_fold(totals)
    base_rate = (total_toxic + 1) / (total_clean + total_toxic + 2)
    toxic_rate = toxic / (clean + toxic).clip(min=1)
    llr = toxic * np.log(np.where(toxic, toxic_rate / base_rate, 1))
    llr += clean * np.log(np.where(clean, (1 - toxic_rate) / (1 - base_rate), 1))
    return np.where(
        (toxic > 1) & (toxic_rate >= base_rate.clip(min=MIN_TOXIC_SHARE)), llr, 0
    )


def _max_hits_per_passage(
    positions: np.ndarray, text_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's maximum hit count in a `PASSAGE_WORDS` sliding window, which long texts do not dilute."""
    window_ends = np.minimum(positions + PASSAGE_WORDS, offsets[text_ids + 1])
    max_hits = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(
        max_hits,
        text_ids,
        positions.searchsorted(window_ends) - np.arange(len(positions)),
    )
    return max_hits


def _compute_proximity(
    positions: np.ndarray, is_target: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance to the nearest target word in its text, or 0 beyond `NEARBY_WORDS`."""
    proximity = np.zeros(len(positions))
    for offset in (*range(-NEARBY_WORDS, 0), *range(1, NEARBY_WORDS + 1)):
        neighbors = (positions + offset).clip(0, len(text_ids) - 1)
        is_match = (
            is_target[neighbors]
            & (neighbors == positions + offset)
            & (text_ids[neighbors] == text_ids[positions])
        )
        proximity = np.maximum(proximity, is_match / abs(offset))
    return proximity


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _distinct(values: np.ndarray) -> np.ndarray:
    return np.unique_counts(values).values
