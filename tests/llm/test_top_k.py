import duckdb
import numpy as np
import pytest

from tallyhouse.llm import jobs, top_k
from tests.llm.corpora import with_clashing_columns, write_corpus
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import table

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def reference_top_k(
    queries, candidates, k: int, exclude_own: bool = True
) -> list[tuple]:
    results = []
    for query_id, query_vector in queries:
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_own
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in eligible
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "reach, width, k", [(2, 3, 5), (40, 16, 20), (10**6, 4, 1), (10**9, 4, 400)]
)
def test_block_search_matches_brute_force_across_magnitudes_with_ties_and_skew(
    spark, reach, width, k
):
    matrix = np.random.default_rng(width).integers(-reach, reach + 1, (300, width))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -20))
    queries = [*rows[::10], (999, [0] * width)]
    result_df = top_k.top_k_search(
        table(spark, VECTOR_SCHEMA, queries),
        table(spark, VECTOR_SCHEMA, rows),
        k,
        True,
        16,
        160,
    )
    assert sorted(collect_rows(result_df)) == reference_top_k(queries, rows, k)


def test_scan_terminates_early_when_bounds_determine_top_k(monkeypatch):
    depths, read_to = [], top_k.SortedLists.read_to
    monkeypatch.setattr(
        top_k.SortedLists,
        "read_to",
        lambda lists, depth: (depths.append(depth), read_to(lists, depth)),
    )
    candidates = np.column_stack([np.arange(1000), -np.arange(1000)])
    ((_, rows, scores),) = top_k.search_block(np.array([[2, -1]]), candidates, k=2)
    assert (rows.tolist(), scores.tolist(), depths) == ([998, 999], [2994, 2997], [500])


def test_handles_nulls_duplicates_and_ragged_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, [])]
    vectors_df = with_clashing_columns(
        table(
            spark,
            VECTOR_SCHEMA,
            [*valid_rows, (None, [9, 9]), (4, None), (5, [9, None])],
        )
    )
    result_df = top_k.top_k_search(vectors_df, vectors_df, k=3, exclude_own=False)
    assert sorted(collect_rows(result_df)) == reference_top_k(
        dict(valid_rows).items(), valid_rows, 3, exclude_own=False
    )


def test_job_floors_components_drops_invalid_vectors_and_clamps_scores(spark, tmp_path):
    vectors = [(0, [1.0, -0.001]), (1, [0.5, 0.03]), (2, [3e38, 0.0])]
    vectors += [
        (20, [float("nan"), 1.0]),
        (40, [float("-inf"), 1.0]),
        (60, [None, 1.0]),
        (80, None),
    ]
    result_df = jobs.nearest_neighbours(spark, write_corpus(tmp_path, vectors=vectors))
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 64 * 32 - 1),
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{medium_dir}/embeddings.parquet'"
        )
        expected = connection.sql(jobs.NEAREST_NEIGHBOURS_SQL).to_arrow_table()
    assert_same_rows(jobs.nearest_neighbours(spark, medium_dir), expected)
