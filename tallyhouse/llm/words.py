"""Vectorized tokenization of text batches into words or finer-grained tokens."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import lengths_to_offsets, unwrap_bytes, wrap_bytes

# Byte classes. LOWER and above form alphanumeric tokens; FOREIGN is any non-ASCII byte.
BLANK, NEWLINE, MARK, LOWER, UPPER, DIGIT, FOREIGN = range(7)
KIND_COUNT = 7


def build_byte_table(
    values: dict[str, int], default: int = 0, foreign: int | None = None
) -> bytes:
    """Build a lookup table for `translate` that maps each listed ASCII character to its value."""
    table = bytearray([default] * 128 + [default if foreign is None else foreign] * 128)
    for characters, value in values.items():
        for character in characters:
            table[ord(character)] = value
    return bytes(table)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through the lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


BYTE_KINDS = build_byte_table(
    {
        " \t\v\f\r": BLANK,
        "\n": NEWLINE,
        string.ascii_lowercase: LOWER,
        string.ascii_uppercase: UPPER,
        string.digits: DIGIT,
    },
    default=MARK,
    foreign=FOREIGN,
)


class Tokens(NamedTuple):
    """Flattened tokens for a batch. The tokens of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray  # Byte offsets from the start of the first text in the batch


def split_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace."""
    data, text_offsets = unwrap_bytes(texts)
    token_mask = translate(data, BYTE_KINDS) > NEWLINE
    return _tokenize_by_mask(data, text_offsets, token_mask, token_mask)


def split_tokens(texts: pa.Array) -> Tokens:
    """Split texts into alphanumeric runs, with a separate token for each ASCII punctuation mark and newline."""
    data, text_offsets = unwrap_bytes(texts)
    kinds = translate(data, BYTE_KINDS)
    return _tokenize_by_mask(data, text_offsets, kinds != BLANK, kinds >= LOWER)


def _tokenize_by_mask(
    data: np.ndarray,
    text_offsets: np.ndarray,
    token_mask: np.ndarray,
    merge_mask: np.ndarray,
) -> Tokens:
    """Tokenize the bytes selected by `token_mask`, merging adjacent bytes that are both in `merge_mask`."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = merge_mask[1:] & merge_mask[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(token_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(token_mask & ~is_continuation[1:]) + 1
    return Tokens(
        wrap_bytes(np.compress(token_mask, data), lengths_to_offsets(ends - starts)),
        starts.searchsorted(text_offsets),
        starts,
    )


def append_end_tokens(
    token_ids: np.ndarray, offsets: np.ndarray, end_token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_token_id` to each text and return the updated token IDs and offsets."""
    return np.insert(token_ids, offsets[1:], end_token_id), offsets + np.arange(
        len(offsets)
    )
