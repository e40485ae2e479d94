import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import jobs, suffix_tree
from tallyhouse.llm.suffix_tree import SuffixTreeModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.compare import collect_rows


def extract_context_symbol_pairs(
    text: str | None, depth: int
) -> list[tuple[tuple, bytes | str]]:
    symbols = ["start", *(text or "").encode().lower().split(), "end"]
    return [
        (tuple(symbols[max(index - depth, 0) : index]), symbols[index])
        for index in range(1, len(symbols))
    ]


def kl_divergence(pairs) -> float:
    return sum(p * math.log(p / q) for p, q in pairs if p)


class ReferenceSuffixTree:
    """Dictionary-based reference model. Each retained state stores explicit word probabilities and a backoff weight."""

    def __init__(self, texts: list[str | None], depth: int, min_support: int = 3):
        self.depth = depth
        self.followers = defaultdict(Counter)
        self.states = {}
        for history, symbol in (
            event
            for text in texts
            for event in extract_context_symbol_pairs(text, depth)
        ):
            for start in range(len(history) + 1):
                self.followers[history[start:]][symbol] += 1
        self.totals = {
            context: symbol_counts.total()
            for context, symbol_counts in self.followers.items()
        }
        frequent_contexts = (
            context
            for context, total in self.totals.items()
            if context and total >= min_support
        )
        self.candidates = sorted(frequent_contexts, key=len)
        for context in self.candidates:
            self.test(context)

    def test(self, context: tuple) -> None:
        total, pairs = self.totals[context], {}
        for symbol, count in self.followers[context].items():
            observed_prob = count / total
            parent_prob = self.probability(context[1:], symbol)
            if total * kl_divergence(
                [(observed_prob, parent_prob), (1 - observed_prob, 1 - parent_prob)]
            ) >= math.log(self.totals[()]):
                pairs[symbol] = (count + parent_prob) / (total + 1), parent_prob
        remaining_mass = [
            1 - sum(pair[index] for pair in pairs.values()) for index in (0, 1)
        ]
        if kl_divergence([*pairs.values(), remaining_mass]) >= 0.1:
            self.states[context] = {
                symbol: prob for symbol, (prob, _) in pairs.items()
            }, remaining_mass[0] / remaining_mass[1]

    def probability(self, history: tuple, symbol) -> float:
        state = next(
            (
                history[start:]
                for start in range(len(history))
                if history[start:] in self.states
            ),
            (),
        )
        if not state:
            return (self.followers[()][symbol] + 0.5) / (
                self.totals[()] + 0.5 * (len(self.followers[()]) + 1)
            )
        explicit_probs, backoff_weight = self.states[state]
        return explicit_probs.get(symbol) or backoff_weight * self.probability(
            state[1:], symbol
        )

    def scores(self, text: str | None) -> tuple:
        events = extract_context_symbol_pairs(text, self.depth)
        known_tokens = sum(symbol in self.followers[()] for _, symbol in events)
        base_score = sum(
            math.log10(self.probability((), symbol)) for _, symbol in events
        )
        return (
            len(events),
            known_tokens,
            base_score,
            sum(math.log10(self.probability(*event)) for event in events),
        )


def test_scores_match_reference_model(spark):
    rng = random.Random(0)
    phrases = [
        "red cup of tea",
        "blue cup of milk",
        "a lot of noise",
        "cup final",
        "hot hot hot hot hot",
    ]
    train_texts = [
        f"{rng.choice(phrases)} {generate_text(rng, 4)} rare{rng.randrange(150)} {rng.choice(phrases)}"
        for _ in range(200)
    ]
    train_texts += [None, "", "", "one"]
    reference = ReferenceSuffixTree(train_texts, 3)
    model = SuffixTreeModel.train(make_documents_df(spark, enumerate(train_texts)))
    states_per_depth = Counter(map(len, reference.states))
    assert states_per_depth.keys() == {1, 2, 3} and len(reference.states) < len(
        reference.candidates
    )
    assert {
        depth: (level.escape != 0).sum()
        for depth, level in enumerate(model.levels[1:], 1)
    } == states_per_depth
    outcomes = [*reference.followers[()], "any unknown word"]
    assert sum(
        reference.probability((b"red", b"cup", b"of"), symbol) for symbol in outcomes
    ) == pytest.approx(1)

    texts = [
        *train_texts[:20],
        *(f"{generate_text(rng, 3)} RED cup of milk" for _ in range(20)),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["one unseen " * 20] * 300
    rows = [*enumerate(texts), (None, "no id"), (999, "twice"), (999, "twice")]
    actual = sorted(
        collect_rows(
            model.score(with_clashing_columns(make_documents_df(spark, rows)))
        ),
        key=str,
    )
    assert actual == [
        *map(
            pytest.approx,
            sorted(
                ((doc_id, *reference.scores(text)) for doc_id, text in rows), key=str
            ),
        )
    ]


def test_next_words_below_context_support_threshold_get_explicit_probabilities(spark):
    rng = random.Random(1)
    train_texts = [
        *(generate_text(rng, 4) for _ in range(300)),
        *["fork left", "fork right"] * 15,
    ]
    min_support = 20
    num_tokens = sum(len(extract_context_symbol_pairs(text, 0)) for text in train_texts)
    reference = ReferenceSuffixTree(train_texts, 3, min_support)
    assert reference.probability((b"fork",), b"left") == pytest.approx(0.5, abs=0.02)
    model = SuffixTreeModel.train(
        make_documents_df(spark, enumerate(train_texts)),
        min_probability=(min_support - 0.5) / num_tokens,
    )
    texts = ["fork left", "fork right", "fork unseen", *train_texts[:30]]
    # With more partitions than shards, the shards are replicated across tasks.
    actual = sorted(
        collect_rows(
            model.score(make_documents_df(spark, enumerate(texts), partitions=20))
        )
    )
    assert actual == [
        pytest.approx((doc_id, *reference.scores(text)))
        for doc_id, text in enumerate(texts)
    ]


def test_sharding_preserves_scores_without_row_fanout(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SHARD", 500)
    rng = random.Random(2)
    texts = [generate_text(rng, 4) for _ in range(300)]
    docs_df = make_documents_df(spark, enumerate(texts))
    reference = ReferenceSuffixTree(texts, 3)
    model = SuffixTreeModel.train(docs_df)
    assert (
        model.followers.shards == suffix_tree.MIN_SHARDS < model.training_tokens // 500
    )
    intermediate_dfs = []
    map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(*args):
        intermediate_dfs.append(map_in_arrow(*args))
        return intermediate_dfs[-1]

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    actual = sorted(collect_rows(model.score(docs_df)))
    assert actual == [
        pytest.approx((doc_id, *reference.scores(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert max(df.count() for df in intermediate_dfs) == len(texts)


def test_job_fits_on_training_split_only_and_beats_baseline_on_holdout(
    spark, medium_dir
):
    texts = dict(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    unigram_model = ReferenceSuffixTree(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], depth=0
    )
    actual = sorted(collect_rows(jobs.suffix_tree_scores(spark, medium_dir)))
    assert [row[:2] for row in actual] == sorted(held_out.items())
    for doc_id, _, num_tokens, known_tokens, train_tokens, base_score, _ in actual:
        assert (num_tokens, known_tokens, base_score, train_tokens) == pytest.approx(
            (*unigram_model.scores(texts[doc_id])[:3], unigram_model.totals[()])
        )
    assert (
        sum(
            score - base_score
            for _, is_held_out, *_, base_score, score in actual
            if is_held_out
        )
        > 0
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = SuffixTreeModel.train(make_documents_df(spark, []), max_depth=1)
    assert collect_rows(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
