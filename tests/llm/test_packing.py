import math
import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tallyhouse.llm import jobs, packing
from tallyhouse.llm.bpe import DEFAULT_TOKENIZER, BytePairCodec
from tallyhouse.llm.packing import (
    best_fit_decreasing,
    explode_pieces,
    pack_encoded,
    pack_texts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support.compare import collect_rows
from tests.support.tables import table


def validate_and_get_sequence_lengths(packed, capacity: int) -> list[int]:
    """Assert that each sequence's pieces are contiguous and within capacity, then return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_best_fit_decreasing_matches_naive_implementation():
    rng = random.Random(1)
    for _ in range(50):
        sizes, bin_loads = [rng.randint(0, 20) for _ in range(40)], []
        for size in sorted(sizes, reverse=True):
            if candidates := [load for load in bin_loads if load + size <= 20]:
                bin_loads[bin_loads.index(max(candidates))] += size
            else:
                bin_loads.append(size)
        bins, _ = best_fit_decreasing(np.array(sizes), 20)
        assert sorted(np.bincount(bins, sizes)[np.unique(bins)]) == sorted(bin_loads)


def test_job_splits_only_long_documents_and_packs_near_optimally(
    spark, small_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    rows = [
        *read_stored_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(EDGE_CASE_TEXTS, -100),
    ]
    rows += [(-1, "a " * 2047), (-2, "a " * 2048), (-97, "one")]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    packed = jobs.pack_documents(spark, write_corpus(tmp_path, rows)).toArrow()
    assert sorted(
        collect_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == sorted(expected)
    sequence_lengths = validate_and_get_sequence_lengths(packed, 2048)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1


def test_merges_underfilled_bins_across_partitions(spark):
    token_ids_expr = "IF(id < 160, sequence(1, 59), NULL) AS token_ids"
    encoded = spark.range(0, 320, numPartitions=8).selectExpr(
        "id AS doc_id", token_ids_expr
    )
    assert (
        validate_and_get_sequence_lengths(
            explode_pieces(pack_encoded(encoded, capacity=100)), 100
        ).count(100)
        == 4
    )


def test_tree_merge_combines_small_bins_into_one_sequence(spark):
    encoded = spark.range(0, 8, numPartitions=8).selectExpr(
        "id AS doc_id", "sequence(1, 9) AS token_ids"
    )
    assert validate_and_get_sequence_lengths(
        explode_pieces(pack_encoded(encoded, capacity=100, fan_in=2)), 100
    ) == [80]


def test_unmergeable_bins_are_not_shuffled_to_one_partition(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_BYTES", 12_000)
    encoded = spark.range(0, 300, numPartitions=3).selectExpr(
        "id AS doc_id", "sequence(1, 59) AS token_ids"
    )
    sequences = pack_encoded(encoded, capacity=100)
    assert (
        validate_and_get_sequence_lengths(explode_pieces(sequences), 100) == [60] * 300
    )
    assert max(
        collect_rows(sequences.groupBy(spark_partition_id()).count(), "count")
    ) <= (200,)


def test_sequences_preserve_token_order(spark):
    rows = [
        (1, [1, 2, 3, 4, 5, 6]),
        (None, [7]),
        (3, None),
        (3, None),
        (4, [8, None, 8, 8]),
    ]
    encoded = with_clashing_columns(
        table(spark, "doc_id long, ids array<int>", rows)
    ).drop("token_ids")
    sequences = pack_encoded(
        encoded.withColumnRenamed("ids", "token_ids"), capacity=4, end_id=9
    )
    pieces = collect_rows(
        explode_pieces(sequences), "doc_id", "piece", "start", "token_ids"
    )
    assert sorted(
        (
            (*piece_info, np.frombuffer(ids, "<u4").tolist())
            for *piece_info, ids in pieces
        ),
        key=str,
    ) == [
        (1, 0, 0, [1, 2, 3, 4]),
        (1, 1, 4, [5, 6, 9]),
        (3, 0, 0, [9]),
        (3, 0, 0, [9]),
        (4, 0, 0, [8, 8, 8, 9]),
        (None, 0, 0, [7, 9]),
    ]
    sizes = sorted(
        (n_tokens, len(ids))
        for n_tokens, ids in collect_rows(sequences, "n_tokens", "token_ids")
    )
    assert sizes == [(3, 12), *[(4, 16)] * 3]


def test_pack_texts_handles_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(
        make_documents_df(
            spark, [(1, "a b c d e f"), (None, "g"), (3, None), (3, None)]
        )
    )
    pieces = explode_pieces(pack_texts(docs, BytePairCodec.load(spark), capacity=4))
    assert sorted(collect_rows(pieces, "doc_id", "length"), key=str) == [
        (1, 3),
        (1, 4),
        (3, 1),
        (3, 1),
        (None, 2),
    ]


def test_rejects_items_exceeding_capacity():
    with pytest.raises(ValueError, match="between 0 and 3"):
        best_fit_decreasing(np.array([4]), capacity=3)
