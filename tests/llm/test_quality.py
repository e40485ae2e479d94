import math
import random
import re
import string
import time
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import jobs, kneser_ney, shard_counts
from tallyhouse.llm.kneser_ney import KneserNeyModel
from tallyhouse.llm.quality import classify_quality, compute_language_quantiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.compare import collect_rows
from tests.support.shuffles import track_shuffle_bytes
from tests.support.tables import table

CHAR_CLASSES = {
    "<break>": "\n",
    "<lower>": string.ascii_lowercase,
    "<upper>": string.ascii_uppercase,
    "<0>": string.digits,
}


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int, vocabulary_size: int):
        frequency = Counter(token for text in texts for token in self.tokens(text))
        repeated = (token for token in frequency if frequency[token] > 1)
        ranked = sorted(repeated, key=lambda token: (-frequency[token], token.encode()))
        self.order = order
        self.known = set(ranked[:vocabulary_size])
        self.symbols = [
            *self.known,
            *CHAR_CLASSES,
            "<mark>",
            "<foreign>",
            "<stutter>",
            "<end>",
        ]
        self.rare = len(frequency) - len(self.known)
        raw_counts = Counter()
        left_contexts = defaultdict(set)
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            for start in range(order):
                raw_counts[ngram[start:]] += 1
                left_contexts[ngram[start:]].add(ngram[start - 1 : start])
        self.followers = defaultdict(dict)
        count_of_counts = Counter()
        for ngram in raw_counts:
            use_raw_count = len(ngram) == order or (
                len(ngram) > 1 and ngram[0] == "<start>"
            )
            self.followers[ngram[:-1]][ngram[-1]] = count = (
                raw_counts[ngram] if use_raw_count else len(left_contexts[ngram])
            )
            count_of_counts[len(ngram), count] += 1
        self.discounts = {
            n: self.estimate(*(count_of_counts[n, count] for count in range(1, 5)))
            for n in range(1, order + 1)
        }

    @staticmethod
    def estimate(n1: int, n2: int, n3: int, n4: int) -> list[float]:
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    @staticmethod
    def tokens(text: str | None) -> list[str]:
        return re.findall("[A-Za-z0-9\x80-\U0010ffff]+|[^ \t\v\f\r]", text or "")

    def symbol(self, token: str) -> str:
        classes = [name for name, chars in CHAR_CLASSES.items() if token[0] in chars]
        classes.append("<mark>" if token[0] < "\x80" else "<foreign>")
        return token if token in self.known else classes[0]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = self.tokens(text)
        symbols = ["<start>"] * (self.order - 1)
        for end, token in enumerate(tokens, 1):
            is_repeated_bigram = (
                end >= 4 and tokens[end - 2 : end] == tokens[end - 4 : end - 2]
            )
            symbols.append("<stutter>" if is_repeated_bigram else self.symbol(token))
        symbols.append("<end>")
        return list(zip(*(symbols[start:] for start in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / len(self.symbols)
        lower_order_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return lower_order_prob
        discounts = {
            symbol: self.discounts[len(ngram)][min(count, 3)]
            for symbol, count in followers.items()
        }
        discounted_count = followers.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            followers.values()
        )

    def perplexity(self, text: str | None) -> float:
        ngram_counts = Counter(self.ngrams(text))
        oov_count = sum(
            count
            for ngram, count in ngram_counts.items()
            if ngram[-1] not in (*self.known, "<end>")
        )
        log_prob = sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(
            (oov_count * math.log(self.rare + 1) - log_prob) / ngram_counts.total()
        )


@pytest.mark.parametrize("order", [2, 3, 5])
def test_perplexity_matches_reference_model_even_with_replicated_shards(
    spark, monkeypatch, order
):
    monkeypatch.setattr(shard_counts, "PARTITIONS_PER_TASK", 1 / 8 if order == 3 else 2)
    rng = random.Random(order)
    training = [
        generate_text(rng, 6)
        + rng.choice(["", f"\n{rng.randrange(50)}, é{rng.randrange(50)}"])
        for _ in range(80)
    ]
    texts = [
        *training[:5],
        *(generate_text(rng, 3) for _ in range(10)),
        *EDGE_CASE_TEXTS,
        "hot " * 100_000,
    ]
    reference = ReferenceKneserNeyModel([*training, ""], order, vocabulary_size=120)
    assert sum(
        reference.probability((*reference.ngrams(texts[0])[2][:-1], symbol))
        for symbol in reference.symbols
    ) == pytest.approx(1)
    model = KneserNeyModel.train(
        make_documents_df(spark, enumerate([*training, None])),
        order,
        vocabulary_size=120,
    )
    actual = sorted(
        collect_rows(model.perplexity(make_documents_df(spark, enumerate(texts))))
    )
    assert [n_tokens for _, n_tokens, _ in actual] == [
        len(reference.ngrams(text)) for text in texts
    ]
    assert [perplexity for *_, perplexity in actual] == pytest.approx(
        [reference.perplexity(text) for text in texts]
    )


def test_vocabulary_includes_all_repeated_tokens_regardless_of_number_or_length(spark):
    texts = [
        " ".join(f"w{start + offset:05}" for offset in range(100))
        for start in range(0, 70_000, 100)
    ]
    texts[-1] += "x" * 100
    training = make_documents_df(spark, enumerate(texts * 2))
    model = KneserNeyModel.train(training)
    assert model.rare_tokens == 0
    assert model.shard_tokens.sum() == 2 * 101 * len(texts) and model.shard_tokens.all()
    perplexities = dict(
        collect_rows(
            model.perplexity(make_documents_df(spark, enumerate(texts))),
            "doc_id",
            "perplexity",
        )
    )
    assert [*perplexities.values()] == pytest.approx([perplexities[0]] * len(texts))
    with pytest.raises(ValueError, match="do not fit"):
        KneserNeyModel.train(training, order=5)


def test_language_quantiles_use_held_out_rows_when_sufficient(spark):
    rows = [("en", float(value), value <= 10) for value in range(1, 101)]
    rows += [("xx", float(value), value == 100) for value in range(100, 1001, 100)]
    quantiles = compute_language_quantiles(
        table(spark, "language string, perplexity double, held_out boolean", rows), 0.8
    )
    assert dict(collect_rows(quantiles)) == pytest.approx(
        {"en": 8, "xx": 800}, rel=1e-3
    )


def test_keeps_unlabelled_prose_and_rejects_junk(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    trusted = jobs.read_trusted_ids(spark, medium_dir).filter("doc_id % 4 != 0")
    kept_by_id = dict(
        collect_rows(
            classify_quality(jobs.read_documents(spark, medium_dir), trusted),
            "doc_id",
            "kept",
        )
    )
    held_out_good_kept = [
        kept_by_id[doc_id]
        for doc_id, is_good in labels.items()
        if is_good and doc_id % 4 == 0
    ]
    junk_kept = [
        kept_by_id[doc_id] for doc_id, is_good in labels.items() if not is_good
    ]
    assert sum(held_out_good_kept) >= 0.97 * len(held_out_good_kept) and sum(
        junk_kept
    ) <= 0.05 * len(junk_kept)


def test_junk_does_not_inflate_threshold_for_unlabelled_language(spark):
    rng = random.Random(0)
    good_rows = [
        (doc_id, generate_text(rng, 8), lang)
        for doc_id, lang in enumerate(["en"] * 120 + ["xx", None] * 20)
    ]
    # Generate synthetic junk text from random letters.
    junk_texts = (
        " ".join("".join(rng.choices(string.ascii_letters, k=7)) for _ in range(50))
        for _ in range(8)
    )
    junk_rows = list(zip(range(200, 208), junk_texts, ["xx", None] * 4))
    result = classify_quality(
        make_documents_df(spark, [*good_rows, *junk_rows]),
        spark.range(120).toDF("doc_id"),
    )
    assert sorted(
        doc_id for doc_id, kept in collect_rows(result, "doc_id", "kept") if kept
    ) == [*range(160)]


def test_trains_on_all_distinct_trusted_texts(spark, monkeypatch):
    token_counts = []
    original_of = shard_counts.ShardedCounts.of

    def record_counts(*args) -> shard_counts.ShardedCounts:
        counts = original_of(*args)
        token_counts.extend(
            collect_rows(
                counts.map_shards(
                    lambda shard: {"tokens": [shard.count.sum()]}, "tokens long"
                )
            )
        )
        return counts

    monkeypatch.setattr(kneser_ney.ShardedCounts, "of", record_counts)
    docs = spark.range(31_000).selectExpr(
        "id AS doc_id", "'page ' || id % 30000 AS text", "'en' AS lang"
    )
    assert classify_quality(docs, docs.select("doc_id")).count() == 31_000
    assert sum(n_tokens for (n_tokens,) in token_counts) == 30_000 * 3


def test_threshold_uses_held_out_scores_of_all_trusted_documents(spark):
    rng = random.Random(0)
    docs = make_documents_df(
        spark, [(doc_id, generate_text(rng, 8), "en") for doc_id in range(202)]
    )
    result = classify_quality(
        docs, spark.range(101).toDF("doc_id"), quantile=0.5, margin=1.0, allowance=0.0
    )
    _, perplexities, thresholds = zip(
        *sorted(collect_rows(result, "doc_id", "perplexity", "threshold"))
    )
    trusted_median = sorted(perplexities[:101])[50]
    untrusted_median = sorted(perplexities[101:])[50]
    assert thresholds == pytest.approx([trusted_median] * 202, rel=1.1e-3)
    assert trusted_median == pytest.approx(untrusted_median, rel=0.1)


def test_rejects_junk_despite_empty_texts_and_duplicate_outliers_in_trusted_set(spark):
    rng = random.Random(0)
    good_rows = [(generate_text(rng, 8), lang) for lang in ["en"] * 100 + ["de"] * 20]
    # Generate synthetic junk text from random letters.
    outlier, junk = (
        " ".join("".join(rng.choices(string.ascii_letters, k=7)) for _ in range(50))
        for _ in range(2)
    )
    trusted = [*good_rows, *[(None, "de"), ("", "de"), (outlier, "en")] * 10]
    docs = make_documents_df(
        spark,
        [
            (doc_id, *row)
            for doc_id, row in enumerate([*trusted, (junk, "en"), (junk, "de")])
        ],
    )
    result = classify_quality(docs, spark.range(len(trusted)).toDF("doc_id"))
    assert sorted(
        doc_id for doc_id, kept in collect_rows(result, "doc_id", "kept") if kept
    ) == [*range(120)]


def test_handles_edge_case_rows_with_capped_training_sample(spark):
    rng = random.Random(0)
    good_rows = [
        (doc_id, generate_text(rng, 8), None if doc_id % 2 else "en")
        for doc_id in range(80)
    ]
    edge_case_rows = [
        (doc_id, text, "en") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 100)
    ]
    rows = [
        *good_rows,
        good_rows[0],
        *edge_case_rows,
        (None, "no id", "en"),
        (200, "### $$$ %%%", None),
        (201, "Sole text.", "xx"),
    ]
    trusted = table(
        spark, "doc_id long", [(doc_id,) for doc_id in (*range(80), 0, None, 999)]
    )
    result = classify_quality(
        with_clashing_columns(make_documents_df(spark, rows)),
        trusted,
        max_training_docs=40,
    )
    actual = sorted(collect_rows(result, "doc_id", "kept"))
    assert [doc_id for doc_id, _ in actual] == [*range(80), *range(100, 110), 200, 201]
    assert [doc_id for doc_id, kept in actual if kept] == [*range(80), 201]


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    result = classify_quality(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
        table(spark, "doc_id long", []),
    )
    assert collect_rows(result, "kept") == [(True,)] * len(EDGE_CASE_TEXTS)


def test_cleans_up_ngram_shuffle_files(spark, medium_dir):
    docs = jobs.read_documents(spark, medium_dir)
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    max_bytes = (
        sum(
            len(text or "")
            for (text,) in read_stored_rows(medium_dir, "documents", "text")
        )
        / 10
    )
    get_shuffle_bytes = track_shuffle_bytes(spark)
    classify_quality(docs, jobs.read_trusted_ids(spark, medium_dir))
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while get_shuffle_bytes() >= max_bytes and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_shuffle_bytes() < max_bytes
    assert spark.conf.get(config_key, None) is None
