import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.vectors import normalize_rows
from tests.llm.corpora import compute_connected_components, with_clashing_columns
from tests.support.compare import collect_rows
from tests.support.tables import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_adjacency_matrix(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


def test_skewed_clusters_across_blocks_and_shared_cells_match_brute_force(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(400, 6))
    matrix[::3] = matrix[0] + 0.3 * rng.normal(size=matrix[::3].shape)
    matrix[1::7] = matrix[3]
    adjacency = reference_adjacency_matrix(matrix)
    components = compute_connected_components(
        range(400), np.argwhere(adjacency).tolist()
    )
    vectors = table(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    # Each vector probes three of the five cells, so every pair shares between one and three cells.
    result = find_near_duplicate_vectors(vectors, cells=5, probes=3, block_size=64)
    assert sorted(collect_rows(result)) == [
        (row, adjacency[row].sum(), components[row], components[row] == row)
        for row in range(400)
    ]


def test_high_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    cosine = np.where(np.arange(3000) % 3, 0.9 + 1e-9, 0.9 - 1e-9)[:, None]
    matrix = np.vstack(
        [base, 7 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal)]
    )
    expected = reference_adjacency_matrix(matrix).sum(axis=1)
    result = find_near_duplicate_vectors(
        table(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    )
    actual = np.array(
        [n_links for _, n_links in sorted(collect_rows(result, "vec_id", "n_links"))]
    )
    assert expected.sum() == 4000 and (actual <= expected).all()
    assert actual.sum() >= 0.9 * expected.sum()


@pytest.mark.parametrize("noise", [0.05, 0.33], ids=["all linked", "about half linked"])
def test_high_recall_in_large_near_duplicate_cluster(spark, noise):
    rng = np.random.default_rng(2)
    matrix = normalize_rows(rng.normal(size=(6000, 64)))
    matrix[::3] = matrix[0] + noise * matrix[::3]
    result = find_near_duplicate_vectors(
        table(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    )
    actual = np.array([n_links for _, n_links, *_ in sorted(collect_rows(result))])
    expected = reference_adjacency_matrix(matrix).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() / expected.sum() >= 0.99


def test_handles_edge_case_vectors_and_ids(spark):
    isolated = [
        (1, None),
        (2, None),
        (3, [0.0, -0.0]),
        (4, [0.0, 0.0]),
        (5, [1.0, None]),
        (6, [1.0, None]),
        (7, []),
    ]
    isolated += [(8, [float("nan"), 1.0]), (9, [float("inf"), 0.0]), (None, [1.0, 0.0])]
    linked = [(10, [1e-200, 0.0]), (11, [1e200]), (12, [2.0, 0.1]), (12, [2.0, 0.1])]
    actual = collect_rows(
        find_near_duplicate_vectors(
            with_clashing_columns(table(spark, VECTOR_SCHEMA, isolated + linked))
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in isolated] + [
        (n, 3, 10, n == 10) for n, _ in linked
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
