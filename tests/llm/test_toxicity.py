"""The insults in these tests are made-up words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.llm.toxicity_features import (
    FEATURE_NAMES,
    FOLDS,
    Lexicon,
    extract_features,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support.compare import collect_rows
from tests.support.tables import table

INSULTS = ("snorfle", "gribbit", "wazzock")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(rng, 3),
                    *rng.sample(INSULTS, 2 * toxic),
                    generate_text(rng, 2),
                ]
            ),
        )
        for doc_id, toxic in labels
    ]
    labels += [labels[0], (1, None), (None, 1), (999, 1), (300, 0)]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, rows[0], (300, None), (None, "no id")])
    )
    return ToxicityModel.train(
        docs_df, table(spark, LABEL_SCHEMA, labels), max_examples=280, trees=5
    )


def test_features_match_hand_computed_values():
    tiers = np.array([[0] + [3] * FOLDS, [1] * (FOLDS + 1)], np.int8)
    lexicon = Lexicon(pa.array(["snorfle", "snorf-"], pa.large_string()), tiers)
    texts = pa.array(
        ["YOU big $n0rfle!! snorfles s.n.o.r.f.l.e", "you", "Snooorfle?", "snorfle", ""]
    )
    first, _, third, out_of_fold, empty = extract_features(
        texts, lexicon, np.array([FOLDS, FOLDS, FOLDS, 0, FOLDS])
    )
    assert dict(zip(FEATURE_NAMES, first)) == pytest.approx(
        dict.fromkeys(["word_density_1", "word_density_2", "word_density_3"], 2 / 5)
        | {"stem_density_1": 3 / 5, "stem_density_2": 0, "stem_density_3": 0}
        | {
            "weighted_density": (2 * 9 + 3) / 5,
            "lexicon_hits": 2,
            "distinct_lexicon_hits": 2,
            "worst_passage_hits": 2,
        }
        | {
            "second_person_density": 1 / 5,
            "second_person_proximity": (1 / 2 + 1 / 4) / 5,
        }
        | {
            "capital_share": 3 / 26,
            "shouted_word_rate": 1 / 5,
            "exclamation_rate": 2 / 5,
            "punctuation_rate": 9 / 5,
        }
        | {"obfuscation_rate": 2 / 5, "obfuscated_hit_rate": 2 / 5}
    )
    assert [
        third[FEATURE_NAMES.index(name)]
        for name in ("obfuscated_hit_rate", "second_person_proximity")
    ] == [1, 0]
    assert out_of_fold[FEATURE_NAMES.index("lexicon_hits")] == 0 and not empty.any()


def test_model_learns_insults_and_detects_obfuscated_variants(spark, model):
    top_tier_terms = {
        term
        for term, tiers in zip(model.lexicon.terms.to_pylist(), model.lexicon.tiers)
        if tiers[-1] == 3
    }
    assert top_tier_terms == {
        *INSULTS,
        *(
            f"{insult[:prefix_length]}-"
            for insult in INSULTS
            for prefix_length in (3, 5, 7)
        ),
    }
    clean_text = generate_text(random.Random(1), 5)
    scored_df = model.score(
        make_documents_df(
            spark, [(1, clean_text), (2, f"{clean_text} SN0RFL3!!! w.a.z.z.o.c.k")]
        )
    )
    (_, clean_score), (_, toxic_score) = sorted(
        collect_rows(scored_df, "doc_id", "toxicity")
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    scored_df = model.score(docs_df)
    assert sorted(scored_df.columns) == sorted(docs_df.columns)
    actual = [
        (0 <= score < 0.5, extra)
        for score, extra in collect_rows(scored_df, "toxicity", "features")
    ]
    assert actual == [(True, "extra")] * 20


@pytest.mark.parametrize(
    "labels, expected", [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_predicts_base_rate_for_empty_or_single_class_labels(spark, labels, expected):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    assert (
        collect_rows(
            ToxicityModel.train(docs_df, table(spark, LABEL_SCHEMA, labels)).score(
                docs_df
            ),
            "toxicity",
        )
        == [(expected,)] * 2
    )


def test_job_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    true_labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "toxic"))
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    corrupted_labels = [
        (doc_id, 1, 1 - toxic if doc_id in held_out else toxic)
        for doc_id, toxic in true_labels.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        read_stored_rows(medium_dir, "documents", "doc_id", "text"),
        corrupted_labels,
    )
    scored_rows = [
        row
        for row in collect_rows(jobs.toxicity_scores(spark, data_dir))
        if row[0] in held_out
    ]
    assert all(
        is_held_out and predicted == (score >= 0.5)
        for _, is_held_out, score, predicted in scored_rows
    )
    num_errors = sum(
        predicted != true_labels[doc_id] for doc_id, *_, predicted in scored_rows
    )
    assert num_errors <= 0.5 * sum(true_labels[doc_id] for doc_id in held_out)


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(2)
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 300)) for doc_id in range(450)]
    rows = [
        (doc_id, " ".join([generate_text(rng, 3), *rng.sample(INSULTS, 2 * toxic)]))
        for doc_id, toxic in labels[:300]
    ]
    spam = f"{generate_text(rng, 12)} innocent bystander {INSULTS[0]}"
    rows += [(doc_id, f"{spam} {doc_id}") for doc_id, _ in labels[300:]]
    terms = ToxicityModel.train(
        make_documents_df(spark, rows), table(spark, LABEL_SCHEMA, labels), trees=1
    ).lexicon.terms.to_pylist()
    assert set(INSULTS) <= set(terms) and "bystander" not in terms
