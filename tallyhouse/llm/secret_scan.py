"""Detect and redact credentials with regex patterns and a conditional random field (CRF).

The patterns reliably catch the common formats. The CRF assigns each token a BIO (begin, inside,
outside) tag and covers what they miss: other key formats, and passwords identifiable only from
context. It is trained on corpus text with pattern matches and injected synthetic credentials
labelled as secrets, so it also learns what normal text looks like in this corpus.
"""

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    xxhash64,
)

from tallyhouse.llm.batches import configure_workers, unwrap_bytes, text_or_empty
from tallyhouse.llm.crf import LinearChainCRF, fit_crf
from tallyhouse.llm.sampling import sample_documents
from tallyhouse.llm.secret_examples import inject_examples
from tallyhouse.llm.secret_features import (
    FEATURE_COUNT,
    TEMPLATE_COUNT,
    extract_token_features,
)
from tallyhouse.llm.vectors import to_list_array, to_matrix
from tallyhouse.llm.words import Tokens, split_tokens

OUTSIDE, BEGIN, INSIDE = range(3)
WINDOW_TOKENS, WINDOWS_PER_EXAMPLE = 24, 8
MIN_EXAMPLES = 1500
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, value_start: long>>"


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. A match counts if capture group `value` has at least `min_length` characters."""

    kind: str
    expression: str
    value: int
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 0, 16),
)
TAGGED_KIND = "tagged"


class Span(NamedTuple):
    """A detected secret. For an assignment the span includes the name, and the secret itself begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretScanner:
    """A secret detector that combines the regex patterns with a trained CRF tagger."""

    tagger: LinearChainCRF

    @classmethod
    def train(cls, docs: DataFrame, max_documents: int = 2000) -> "SecretScanner":
        """Fit the tagger on at most `max_documents` documents, oversampling them if there are few.

        Secret injection, feature extraction and window sampling run in Spark; the CRF is fitted on only
        a few short windows per example. With no documents, it trains on the synthetic text alone.
        """
        configure_workers(docs.sparkSession)
        texts = docs.select(
            col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
        )
        doc_ids = texts.select("doc_id").dropna()
        empty_doc = docs.sparkSession.range(1, numPartitions=1).select(
            col("id").alias("doc_id"), lit("").alias("text")
        )
        sample = (
            sample_documents(texts, doc_ids, max_documents)
            .groupBy("doc_id")
            .agg(F.min("text").alias("text"))
        )
        num_repeats = MIN_EXAMPLES // (min(doc_ids.count(), max_documents) + 1) + 1
        examples = sample.unionByName(empty_doc).withColumn(
            "use", explode(sequence(lit(1), lit(num_repeats)))
        )
        seeded_examples = examples.select(
            "text", xxhash64("doc_id", "use").alias("seed")
        )
        windows = seeded_examples.mapInArrow(
            _generate_training_windows, "features array<int>, labels array<int>"
        ).toArrow()

        features = to_matrix(windows["features"], TEMPLATE_COUNT * WINDOW_TOKENS)
        labels = to_matrix(windows["labels"], WINDOW_TOKENS)
        order = np.lexsort([*labels.T, *features.T])
        features_by_template = (
            features[order].reshape(-1, TEMPLATE_COUNT, WINDOW_TOKENS).swapaxes(0, 1)
        )
        return cls(fit_crf(features_by_template, labels[order], FEATURE_COUNT, tags=3))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add a `secrets` column of spans with `kind`, `start`, `end` (exclusive) and `value_start`.

        Positions are zero-based code point offsets. Spans are sorted by start, then in `SECRET_PATTERNS`
        order; spans of different kinds may overlap. Tagger spans have kind `tagged`, so a secret found
        by both a pattern and the tagger is listed twice. Null or empty text yields an empty array.
        Each row is scanned independently, with or without an id, and no shuffle is needed.
        """
        configure_workers(docs.sparkSession)
        tagger = self.tagger
        spans_type = pa.list_(
            pa.struct(
                {"kind": pa.string()} | dict.fromkeys(Span._fields[1:], pa.int64())
            )
        )

        @arrow_udf(SPANS_TYPE)
        def scan_udf(texts: pa.Array) -> pa.Array:
            data, bounds = unwrap_bytes(texts)
            findings = zip(find_secrets(texts, tagger), bounds, bounds[1:])
            return pa.array(
                [
                    _to_code_point_spans(spans, data[start:end])
                    for spans, start, end in findings
                ],
                spans_type,
            )

        return docs.withColumn("secrets", scan_udf(text_or_empty()))

    def redact(self, docs: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
        """Replace every secret in `text` with `replacement`, merging overlapping spans. Nulls are preserved."""
        configure_workers(docs.sparkSession)
        tagger = self.tagger

        @arrow_udf("string")
        def redact_udf(texts: pa.Array) -> pa.Array:
            findings = zip(texts.cast(pa.large_binary()), find_secrets(texts, tagger))
            redacted_texts = [
                _replace(text.as_py(), spans, replacement.encode()) if spans else None
                for text, spans in findings
            ]
            return pa.array(redacted_texts, pa.binary()).view(pa.string())

        return docs.withColumn("text", coalesce(redact_udf(text_or_empty()), "text"))


def find_secrets(texts: pa.Array, tagger: LinearChainCRF) -> list[list[Span]]:
    """Return the secret spans in each text as UTF-8 byte offsets. Texts must be non-null."""
    _, bounds = unwrap_bytes(texts)
    spans_by_text = match_patterns(texts)
    tokens = split_tokens(texts)
    tags = tagger.decode(extract_token_features(tokens), tokens.offsets[:-1])
    for text_index, start, end in _extract_tagged_spans(tokens, tags):
        spans_by_text[text_index].append(
            Span(
                TAGGED_KIND,
                *(int(offset - bounds[text_index]) for offset in (start, end, start))
            )
        )
    return spans_by_text


def match_patterns(texts: pa.Array) -> list[list[Span]]:
    """Return byte spans per text for each pattern's leftmost non-overlapping matches that meet its `min_length`."""
    texts = texts.cast(pa.large_binary())
    spans_by_text = [[] for _ in range(len(texts))]
    for kind, regex, group, min_length in SECRET_PATTERNS:
        # Pre-filter with Arrow's regex engine, which rules out most texts much faster than Python's.
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, regex)
        ).to_pylist():
            matches = re.finditer(regex.encode(), texts[text_index].as_py())
            spans_by_text[text_index] += [
                Span(kind, *m.span(), m.start(group))
                for m in matches
                if len(m[group]) >= min_length
            ]
    return spans_by_text


def _extract_tagged_spans(
    tokens: Tokens, tags: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Decode BIO tags into a (text index, start byte, end byte) tuple per secret."""
    is_secret = tags != OUTSIDE
    continues_span = np.append((tags == INSIDE) & np.roll(is_secret, 1), False)
    continues_span[tokens.offsets] = False
    first = np.flatnonzero(is_secret & ~continues_span[:-1])
    last = np.flatnonzero(is_secret & ~continues_span[1:])
    ends = tokens.starts[last] + pc.binary_length(tokens.values.take(last)).to_numpy()
    return zip(
        tokens.offsets.searchsorted(first, "right") - 1, tokens.starts[first], ends
    )


def _to_code_point_spans(spans: list[Span], text: np.ndarray) -> list[Span]:
    """Convert spans from UTF-8 byte offsets to code point offsets and sort them by start."""
    if not spans:
        return spans
    continuation_bytes = np.flatnonzero(text & 0xC0 == 0x80)
    offsets = np.array([span[1:] for span in spans])
    offsets -= continuation_bytes.searchsorted(offsets)
    return sorted(
        (
            Span(span.kind, *span_offsets)
            for span, span_offsets in zip(spans, offsets.tolist())
        ),
        key=lambda span: span.start,
    )


def _replace(text: bytes, spans: list[Span], replacement: bytes) -> bytes:
    segments, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])


def _generate_training_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield features and labels for short token windows around each example's secrets, decoys and a random position."""
    for batch in batches:
        examples = map(
            _build_example_windows, batch["text"].to_pylist(), batch["seed"].to_pylist()
        )
        yield pa.record_batch(
            [to_list_array(np.vstack(arrays)) for arrays in zip(*examples)],
            names=["features", "labels"],
        )


def _build_example_windows(text: str, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = random.Random(seed)
    text, spans, decoy_starts = inject_examples(text, rng)
    texts = pa.array([text])
    tokens = split_tokens(texts)
    ends = tokens.starts + pc.binary_length(tokens.values).to_numpy()
    spans += [(span.value_start, span.end) for span in match_patterns(texts)[0]]
    labels = np.full(len(ends), OUTSIDE, np.int32)
    for start, end in spans:
        start_token = ends.searchsorted(start, "right")
        end_token = tokens.starts.searchsorted(end)
        if (labels[start_token:end_token] == OUTSIDE).all():
            labels[start_token], labels[start_token + 1 : end_token] = BEGIN, INSIDE

    anchors = tokens.starts.searchsorted(
        [start for start, _ in spans] + decoy_starts
    ).tolist()
    anchors = rng.sample(anchors, min(len(anchors), WINDOWS_PER_EXAMPLE - 1)) + [
        rng.randrange(len(labels))
    ]
    # Windows that run past the end of a short text wrap around to its start.
    windows = (
        np.array(anchors)[:, None] + np.arange(WINDOW_TOKENS) - WINDOW_TOKENS // 4
    ) % len(labels)
    features = (
        extract_token_features(tokens)[:, windows]
        .swapaxes(0, 1)
        .reshape(len(anchors), -1)
    )
    return features.astype(np.int32), labels[windows]
