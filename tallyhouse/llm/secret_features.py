"""Feature extraction for the secret tagger: token shape, neighbouring words and file type."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    unwrap_bytes,
)
from tallyhouse.llm.words import Tokens, build_byte_table, translate

# Keywords that signal a secret, words that link a keyword to its value, and keywords that signal a non-secret.
CUE_WORDS = """
    password passwd passphrase pwd pass secret token key apikey credential credentials auth authorization bearer
    is was to
    id user host version commit build uuid http https www com
""".split()
# Key prefixes used by well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp",
    "gho",
    "glpat",
    "hf",
    "sk",
    "xoxb",
    "xoxp",
)
NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 1, 2)
LENGTH_BUCKET_BOUNDS = (2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 32, 33, 40, 48, 64)

_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX, _MARK = (1 << bit for bit in range(6))
_CHAR_FLAGS = build_byte_table(
    {
        string.ascii_lowercase: _LOWER | _NOT_HEX,
        string.ascii_uppercase: _UPPER | _NOT_HEX,
        "abcdef": _LOWER,
        "ABCDEF": _UPPER,
        string.digits: _DIGIT,
    },
    default=_MARK,
    foreign=_FOREIGN | _LOWER | _NOT_HEX,
)
_KIND_BITS = _LOWER | _UPPER | _DIGIT
# Punctuation that occurs inside keys. A *run* is a sequence of these, letters and digits with no whitespace.
_RUN_PUNCTUATION = np.frombuffer(b"+/_.-", np.uint8)
_ASSIGNMENT_CHARS = np.frombuffer(b"=:{", np.uint8)
_FIRST_CUE_ID = 128
_FIRST_KIND_ID = _FIRST_CUE_ID + len(CUE_WORDS)
_PADDING_ID = _FIRST_KIND_ID + _KIND_BITS + 1

TEMPLATE_COUNT = 10 + len(NEIGHBOUR_OFFSETS)
_VALUES_PER_TEMPLATE = 2048
FEATURE_COUNT = TEMPLATE_COUNT * _VALUES_PER_TEMPLATE


def extract_token_features(tokens: Tokens) -> np.ndarray:
    """Return the index of the single active feature for each feature template and token."""
    if not len(tokens.values):
        return np.empty((TEMPLATE_COUNT, 0), np.uint16)
    data, bounds = unwrap_bytes(tokens.values)
    lengths = np.diff(bounds)
    text_ids = offsets_to_segment_ids(tokens.offsets)
    byte_flags = translate(data, _CHAR_FLAGS)
    token_flags = np.bitwise_or.reduceat(byte_flags, bounds[:-1]).astype(np.uint16)
    cum_transitions = lengths_to_offsets(
        (byte_flags[1:] ^ byte_flags[:-1]) & _KIND_BITS != 0
    )
    word_ids, prefix_ids = _encode_tokens(tokens.values, data[bounds[:-1]], token_flags)

    is_adjacent = np.append(
        False,
        (np.diff(tokens.starts) == lengths[:-1]) & (text_ids[1:] == text_ids[:-1]),
    )
    in_run = (token_flags != _MARK) | np.isin(word_ids, _RUN_PUNCTUATION)
    continues_run = is_adjacent & in_run & np.roll(in_run, 1)
    run_offsets = find_run_offsets(np.cumsum(~continues_run))
    run_ids = offsets_to_segment_ids(run_offsets)
    run_lengths = np.diff(bounds[run_offsets])
    run_flags = np.bitwise_or.reduceat(token_flags, run_offsets[:-1])
    run_shape = (run_flags << 4 | _bucketize_lengths(run_lengths))[run_ids]
    # Random strings switch between lowercase, uppercase and digits far more often than identifiers do.
    transition_rates = (
        (
            cum_transitions[bounds[run_offsets[1:]] - 1]
            - cum_transitions[bounds[run_offsets[:-1]]]
        )
        * 8
        // run_lengths
    )
    run_randomness = (
        transition_rates.astype(np.uint16) << 4 | _bucketize_lengths(run_lengths)
    )[run_ids]

    template_values = [
        word_ids << 1 | is_adjacent,
        word_ids << 1 | np.roll(is_adjacent, -1),
        token_flags << 4 | _bucketize_lengths(lengths),
        run_shape << 1 | continues_run,
        run_randomness << 1 | continues_run,
        (prefix_ids[run_offsets[:-1]] << 4 | _bucketize_lengths(run_lengths))[run_ids]
        << 1
        | continues_run,
        *(
            _get_neighbour_ids(word_ids, text_ids, offset)
            for offset in NEIGHBOUR_OFFSETS
        ),
        *(
            _get_neighbour_ids(word_ids, text_ids, offset)[run_offsets[:-1]][run_ids]
            << 3
            | run_flags[run_ids] & _KIND_BITS
            for offset in (-1, -2, -3)
        ),
        _compute_file_type_features(word_ids, token_flags, tokens.offsets)[text_ids],
    ]
    return (
        np.stack(template_values)
        + (np.arange(TEMPLATE_COUNT, dtype=np.uint16) * _VALUES_PER_TEMPLATE)[:, None]
    )


def _encode_tokens(
    values: pa.Array, first_bytes: np.ndarray, token_flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's word id (its punctuation byte, cue word or else character classes) and key prefix id."""
    encoded = values.dictionary_encode()
    vocab = encoded.dictionary.view(pa.large_string())
    indices = encoded.indices.to_numpy()
    cue_index = (
        pc.index_in(pc.ascii_lower(vocab), pa.array(CUE_WORDS, pa.large_string()))
        .fill_null(-1)
        .to_numpy()[indices]
    )
    word_ids = np.where(
        cue_index >= 0,
        _FIRST_CUE_ID + cue_index,
        _FIRST_KIND_ID + (token_flags & _KIND_BITS),
    )
    prefix_ids = np.zeros(len(vocab), np.uint16)
    for prefix_id, prefix in enumerate(KEY_PREFIXES, 1):
        prefix_ids[pc.starts_with(vocab, prefix).to_numpy(zero_copy_only=False)] = (
            prefix_id
        )
    return (
        np.where(token_flags == _MARK, first_bytes, word_ids).astype(np.uint16),
        prefix_ids[indices],
    )


def _bucketize_lengths(lengths: np.ndarray) -> np.ndarray:
    bucket_lookup = np.digitize(
        np.arange(LENGTH_BUCKET_BOUNDS[-1] + 1), LENGTH_BUCKET_BOUNDS
    ).astype(np.uint16)
    return bucket_lookup.take(lengths, mode="clip")


def _get_neighbour_ids(
    word_ids: np.ndarray, text_ids: np.ndarray, offset: int
) -> np.ndarray:
    return np.where(
        np.roll(text_ids, -offset) == text_ids,
        np.roll(word_ids, -offset),
        np.uint16(_PADDING_ID),
    )


def _compute_file_type_features(
    word_ids: np.ndarray, token_flags: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Bucket each text's token count and its assignment and digit token ratios, which separate code and data from prose."""
    token_counts = np.diff(offsets)
    assignment_buckets, digit_buckets = (
        np.digitize(
            np.diff(lengths_to_offsets(mask)[offsets]) / token_counts.clip(min=1),
            (0.03, 0.1, 0.3),
        )
        for mask in (np.isin(word_ids, _ASSIGNMENT_CHARS), token_flags & _DIGIT != 0)
    )
    return (
        np.digitize(token_counts, (30, 300, 3000)) << 4
        | assignment_buckets << 2
        | digit_buckets
    ).astype(np.uint16)
