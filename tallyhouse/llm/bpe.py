"""Byte-pair encoding and decoding with the vocabulary of a `tokenizer.json` file.

The file's normaliser and word splitter are applied by the `tokenizers` library, so that Unicode is
read exactly as there. Merging and decoding are done here. A corpus repeats its words, so each
batch is cut into chunks at word ends and every worker remembers the chunks that it has encoded.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    configure_workers,
    unwrap_bytes,
    text_or_empty,
    wrap_bytes,
)
from tallyhouse.llm.words import build_byte_table, translate

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4
REMEMBERED_BYTES = 14 << 20
_REMOVED = -1

_SPACE, _STOP, _LETTER = 1, 2, 3
_CHUNK_KINDS = build_byte_table(
    {string.whitespace: _SPACE, ".,": _STOP, string.ascii_letters: _LETTER}
)
# UTF-8 lead bytes of the two- and three-byte ranges that contain Unicode whitespace.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer that is broadcast to the executors.

    Token ids are stored as an integer array or, if `packed`, as binary little-endian uint32 values.
    """

    shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "BytePairCodec":
        """Read a tokenizer file, by default `word_bpe_49k.json` in the folder that `TOKENIZER_DIR` names."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
        spec = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        _require_supported_tokenizer(json.loads(spec))
        configure_workers(spark)
        return cls(spark.sparkContext.broadcast(TokenizerFile(spec)))

    def encode(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Add a `token_ids` column without inserting special tokens. Null or empty text yields no ids."""

        @arrow_udf("binary" if packed else "array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            data, offsets = self.shared.value.encoder.encode(texts)
            if packed:
                return wrap_bytes(data, offsets).cast(pa.binary())
            return pa.ListArray.from_arrays(
                pa.array(offsets // ID_BYTES, pa.int32()), data.view("<i4")
            )

        return docs.withColumn("token_ids", encode(text_or_empty()))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add a `decoded` column by concatenating the vocabulary strings of `token_ids`, packed or not.

        Tokens are joined with spaces if the tokenizer has no decoder. Special tokens are included,
        unknown and null ids are skipped, and a null list decodes to an empty string.
        """

        @arrow_udf("string")
        def decode(token_ids: pa.Array) -> pa.Array:
            decoder = self.shared.value.decoder
            if pa.types.is_list(token_ids.type):
                lengths = token_ids.value_lengths().fill_null(0).to_numpy()
                return decoder.decode(
                    token_ids.flatten().fill_null(-1).to_numpy(),
                    lengths_to_offsets(lengths),
                )
            data, offsets = unwrap_bytes(token_ids.fill_null(b""))
            return decoder.decode(data.view("<i4"), offsets // ID_BYTES)

        return encoded_df.withColumn("decoded", decode("token_ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add packed `token_ids` and `decoded` in one pass. Chaining `encode` and `decode` would encode twice."""
        output_cols = ["token_ids", "decoded"]

        @arrow_udf("token_ids binary, decoded string")
        def encode_decode(texts: pa.Array) -> pa.Array:
            data, offsets = self.shared.value.encoder.encode(texts)
            decoded = self.shared.value.decoder.decode(
                data.view("<i4"), offsets // ID_BYTES
            )
            return pc.make_struct(
                wrap_bytes(data, offsets).cast(pa.binary()),
                decoded,
                field_names=output_cols,
            )

        nested_df = docs.drop(*output_cols).select(
            struct("*").alias("row"), encode_decode(text_or_empty()).alias("added")
        )
        return nested_df.select("row.*", "added.*")


class TokenizerFile:
    """Tokenizer JSON with lazily built encoders and a decoder, cached on a worker until it switches jobs."""

    def __init__(self, spec: str):
        self._spec = spec

    @cached_property
    def encoder(self) -> "ChunkEncoder":
        return ChunkEncoder(MergeTable(self._spec).encode)

    @cached_property
    def compiled_encoder(self) -> "ChunkEncoder":
        """An encoder that produces the same ids in half the time by delegating merges to `tokenizers`."""
        tokenizer = Tokenizer.from_str(self._spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return ChunkEncoder(
            lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids
        )

    @cached_property
    def decoder(self) -> "Decoder":
        return Decoder(self._spec)


def merge_symbols(
    symbols: list[int], ranks: dict[int, int], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols in rank order in O(n log n) time, breaking ties from left to right.

    `ranks` maps a pair, packed as `left << 32 | right`, to its rank; `merged_ids` maps that to the merged symbol.
    The symbols form a doubly linked list, and a heap holds the rank and position of every mergeable
    pair. Stale entries, whose pair has changed since they were pushed, are skipped when popped.
    """
    get_rank, end = ranks.get, len(symbols)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))
    heap = [
        rank << 32 | pos
        for pos in range(end - 1)
        if (rank := get_rank(symbols[pos] << 32 | symbols[pos + 1])) is not None
    ]
    heapify(heap)
    # A single sentinel follows the last symbol and, at index -1, precedes the first. It never merges.
    symbols = [*symbols, _REMOVED]
    while heap:
        entry = heappop(heap)
        rank, pos = entry >> 32, entry & 0xFFFFFFFF
        neighbour = next_pos[pos]
        if get_rank(symbols[pos] << 32 | symbols[neighbour]) != rank:
            continue
        merged = merged_ids[rank]
        left = prev_pos[pos]
        right = next_pos[neighbour]
        symbols[pos], symbols[neighbour] = merged, _REMOVED
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank(symbols[left] << 32 | merged)) is not None:
            heappush(heap, rank << 32 | left)
        if (rank := get_rank(merged << 32 | symbols[right])) is not None:
            heappush(heap, rank << 32 | pos)
    return [symbol for symbol in symbols if symbol != _REMOVED]


class MergeTable:
    """A tokenizer's vocabulary and ranked merges."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        model = config["model"]
        self._ids = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            self._ids[left] << 32 | self._ids[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._results = [self._ids[left + right] for left, right in pairs]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode(self, text: str) -> list[int]:
        """Encode a single text as token ids."""
        ids = []
        for part in self._special.split(text):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            for word, _ in self._split(self._normalize(part)):
                symbols = [
                    *map(self._ids.get, word[:-1]),
                    self._ids.get(word[-1] + self._word_end),
                ]
                if None in symbols:
                    symbols = [symbol for symbol in symbols if symbol is not None]
                ids += merge_symbols(symbols, self._ranks, self._results)
        return ids


class ChunkEncoder:
    """Encodes batches of texts chunk by chunk, with an LRU cache of chunks capped at `REMEMBERED_BYTES`."""

    def __init__(self, encode_chunk: Callable[[str], list[int]]):
        self._encode_chunk = encode_chunk
        self._chunks = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated packed ids of all texts and the byte offsets that delimit each text."""
        data, text_offsets = unwrap_bytes(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = wrap_bytes(data, chunk_offsets).dictionary_encode()
        ids, offsets = unwrap_bytes(
            self._ids_of(chunks.dictionary.cast(pa.binary())).take(chunks.indices)
        )
        return ids, offsets[chunk_offsets.searchsorted(text_offsets)]

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        indices = pc.index_in(self._chunks, distinct)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct)), hits)
        texts = (
            chunk.decode(errors="replace")
            for chunk in distinct.take(misses).to_numpy(zero_copy_only=False)
        )
        new_ids = pa.array(
            [array("I", self._encode_chunk(text)).tobytes() for text in texts],
            pa.binary(),
        )
        ids = pa.concat_arrays([self._ids.filter(indices.is_valid()), new_ids]).take(
            np.argsort(np.append(hits, misses))
        )

        self._chunks = pa.concat_arrays(
            [distinct, self._chunks.filter(indices.is_null())]
        )
        self._ids = pa.concat_arrays([ids, self._ids.filter(indices.is_null())])
        sizes = pc.add(
            pc.binary_length(self._chunks), pc.binary_length(self._ids)
        ).to_numpy()
        num_retained = sizes.cumsum().searchsorted(REMEMBERED_BYTES)
        self._chunks, self._ids = self._chunks[:num_retained], self._ids[:num_retained]
        pa.default_memory_pool().release_unused()
        return ids


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: text boundaries, whitespace starts, and a period or comma after a letter."""
    kinds = translate(data, _CHUNK_KINDS)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] == _SPACE) & (kinds[:-1] != _SPACE) | (
        kinds[1:] == _STOP
    ) & (kinds[:-1] == _LETTER)
    is_boundary[2:] &= data[:-1] != _TWO_BYTE_SPACE_LEAD
    for lead in _THREE_BYTE_SPACE_LEADS:
        is_boundary[3:] &= data[:-2] != lead
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Decoder:
    """Decodes token ids by concatenating their vocabulary strings."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        self._byte_level = config["decoder"] is not None
        char_to_byte = _build_byte_alphabet()
        tokens = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._byte_level
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        tokens.update(
            {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        )
        self._strings = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of `ids` delimited by `offsets` into a string."""
        unknown = np.flatnonzero((ids < 0) | (ids >= len(self._strings)))
        tokens = self._strings.take(np.delete(ids, unknown))
        token_lists = pa.LargeListArray.from_arrays(
            offsets - unknown.searchsorted(offsets), tokens
        )
        joined = pc.binary_join(
            token_lists, pa.scalar(b"" if self._byte_level else b" ", pa.large_binary())
        )
        if self._byte_level:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.binary()).view(pa.string())


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes: visible Latin-1 maps to itself, and other bytes use code points from U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _require_supported_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "byte_fallback",
                    "ignore_merges",
                ),
            )
        )
        or last_step["type"] != "ByteLevel"
        or last_step["add_prefix_space"]
        or (config["decoder"] or {}).get("type") not in (None, "ByteLevel")
    ):
        raise ValueError(
            "Only plain byte-level BPE that splits at white space is supported"
        )
