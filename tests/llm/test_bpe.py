import json
import os
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, jobs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support.compare import collect_rows
from tests.support.tables import table

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \t\n.,'aAs1é́ \u0085 　Σß",
    "the",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "\U0001f600",
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 5000)
    spec = Path(get_tokenizer_path(name)).read_text()
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = bpe.ChunkEncoder(bpe.MergeTable(spec).encode)
    decoder = bpe.Decoder(spec)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        data, offsets = encoder.encode(pa.array(texts, pa.string()))
        ids, offsets = data.view("<i4"), offsets // 4
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert decoder.decode(ids, offsets).to_pylist() == [
            reference.decode(row_ids, False) for row_ids in expected
        ]

    assert_matches_reference()


def test_merges_by_lowest_rank_then_leftmost_and_skips_stale_pairs():
    a, b, aa, ab = range(4)
    assert bpe.merge_symbols([a, a, a], {a << 32 | a: 0}, [aa]) == [aa, a]
    assert bpe.merge_symbols([a, a, b], {a << 32 | b: 0, a << 32 | a: 1}, [ab, aa]) == [
        a,
        ab,
    ]
    assert bpe.merge_symbols([], {}, []) == []


def test_job_hashes_match_tokenizers_library(spark, small_dir, tmp_path):
    reference = Tokenizer.from_file(get_tokenizer_path(bpe.DEFAULT_TOKENIZER))
    rows = [
        *read_stored_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(EDGE_CASE_TEXTS, -100),
        (-97, "one"),
    ]
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert sorted(
        collect_rows(jobs.bpe_encode_decode(spark, write_corpus(tmp_path, rows)))
    ) == sorted(expected)


def test_lossless_tokenizer_round_trips_text_and_preserves_other_columns(spark):
    codec = bpe.BytePairCodec.load(spark, get_tokenizer_path("byte_bpe_50k.json"))
    docs = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    )
    for result in [
        *(codec.decode(codec.encode(docs, packed)) for packed in (False, True)),
        codec.round_trip(docs),
    ]:
        actual = collect_rows(result, "text", "decoded", "row")
        assert sorted(actual, key=str) == sorted(
            [(text, text or "", "extra") for text in EDGE_CASE_TEXTS], key=str
        )


def test_unknown_and_null_ids_are_skipped(spark):
    encoded = table(
        spark, "token_ids array<int>", [([0, None, 999_999, -5, 1],), (None,)]
    )
    assert collect_rows(bpe.BytePairCodec.load(spark).decode(encoded), "decoded") == [
        ('! "',),
        ("",),
    ]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    spec = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    (tmp_path / "tokenizer.json").write_text(
        json.dumps({**spec, "pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.BytePairCodec.load(spark, str(tmp_path / "tokenizer.json"))
