import random
from itertools import combinations, product

import pytest

from tallyhouse.operators.graph import add_components, connected_components
from tallyhouse.operators.spelling import build_single_edit_edges
from tests.support.compare import collect_rows
from tests.support.tables import table


def compute_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its component, running label propagation until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain_edges = [(node + 1, node) for node in range(200)]
    star_edges = [(1200, node) for node in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(90)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges[:10], (5000, 5000)]
    actual = collect_rows(connected_components(table(spark, "a long, b long", edges)))
    assert sorted(actual) == sorted(
        compute_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_isolated_nodes_form_singleton_components(spark):
    nodes_df = table(spark, "name string", [("x",), ("y",)])
    result_df = add_components(
        nodes_df, "name", table(spark, "a string, b string", []), "group"
    )
    assert sorted(collect_rows(result_df)) == [("x", "x"), ("y", "y")]


@pytest.mark.parametrize("piece_length", [1, 2, 256])
def test_single_edit_edges_yield_same_components_as_brute_force(spark, piece_length):
    all_words = [
        "".join(letters)
        for size in range(7)
        for letters in product("aб\U0001f600", repeat=size)
    ]
    words = {"", *random.Random(7).sample(all_words, 110)}
    words_df = table(spark, "word string", [(word,) for word in words])
    edges = collect_rows(
        build_single_edit_edges(words_df, "word", "word", piece_length)
    )
    reference_edges = [
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert compute_connected_components(words, edges) == compute_connected_components(
        words, reference_edges
    )
