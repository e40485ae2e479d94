"""Tests for the corpus pipeline. All texts, toxic phrases and credentials are synthetic."""

import random

import pytest

import corpus_pipeline
from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.jobs import read_documents
from tallyhouse.operators.reuse import materialize
from tests.llm.corpora import generate_text, with_clashing_columns, write_corpus
from tests.support.compare import collect_rows

CLEAN, TOXIC, JUNK, COPY, LEAK, BLANK = range(1000, 1006)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    """Return the pipeline input and each stage's output, keyed by stage name."""
    rng = random.Random(0)

    def make_text(toxic: bool = False) -> str:
        return generate_text(rng, 15) + " Snorfle gribbit wazzock." * toxic

    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(200)]
    rows = [(doc_id, make_text(toxic)) for doc_id, _, toxic in labels]
    clean_text = generate_text(rng, 400)
    rows += [
        (CLEAN, clean_text),
        (CLEAN, clean_text),
        (COPY, clean_text + " Baba."),
        (TOXIC, make_text(True)),
        (JUNK, "x$$$ | y### " * 50),
    ]
    rows += [
        (LEAK, f'{generate_text(rng, 200)} token = "0123456789abcdef0123"'),
        (BLANK, None),
        (None, make_text()),
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
    outputs = {"input": with_clashing_columns(read_documents(spark, data_dir))}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = materialize(stage(spark, [*outputs.values()][-1], data_dir))
    return outputs


def test_each_filter_drops_expected_documents_and_preserves_schema(outputs):
    filters = [*outputs][1:-1]
    ids_by_stage = {
        name: sorted(
            n for (n,) in collect_rows(outputs[name].filter("doc_id >= 1000"), "doc_id")
        )
        for name in filters
    }
    assert ids_by_stage == {
        "quality": [CLEAN, CLEAN, TOXIC, COPY, LEAK],
        "toxicity": [CLEAN, CLEAN, COPY, LEAK],
        "near_dedup": [CLEAN, LEAK],
        "secrets": [CLEAN, LEAK],
    }
    assert all(outputs[name].dtypes == outputs["input"].dtypes for name in ids_by_stage)
    assert outputs["secrets"].count() >= 0.95 * 160


def test_redacts_secrets_and_updates_n_chars(outputs):
    ((text, length),) = collect_rows(
        outputs["secrets"].filter(f"doc_id = {LEAK}"), "text", "n_chars"
    )
    assert text.endswith(' token = "[SECRET]"') and length == len(text)


def test_sequences_contain_exactly_the_retained_documents(spark, outputs):
    sequences = collect_rows(
        BytePairCodec.load(spark).decode(outputs["packing"]),
        "doc_ids",
        "n_tokens",
        "decoded",
    )
    assert {n for doc_ids, _, _ in sequences for n in doc_ids} == {
        n for (n,) in collect_rows(outputs["secrets"], "doc_id")
    }
    assert max(n_tokens for _, n_tokens, _ in sequences) == 2048
    assert sum(decoded.count("secret</w>") for *_, decoded in sequences) == 1


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
