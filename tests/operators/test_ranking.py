"""Ranking tests. A small block size exercises the large-table code path on small inputs."""

import math
import random

import pytest
from pyspark.sql.functions import desc

from tallyhouse.operators.ranking import add_rank, quantile, compute_value_positions
from tests.support.compare import collect_rows
from tests.support.tables import table

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(["hot", "hot", "b", None, f"g{_rng.randrange(20)}"]),
        _rng.randrange(-30, 30),
    )
    for _ in range(400)
]
GROUPS = {
    group: sorted(value for row_group, value in ROWS if row_group == group)
    for group, _ in ROWS
}

pytestmark = pytest.mark.parametrize("rows_per_block", [30, 10_000])


@pytest.fixture
def rows(spark):
    return table(spark, "team string, value int", ROWS)


def test_partitioned_rank_gives_ties_equal_rank_and_leaves_gaps(rows, rows_per_block):
    ranked = collect_rows(
        add_rank(rows, [desc("value")], "rank", ["team"], rows_per_block)
    )
    assert len(ranked) == len(ROWS)
    assert all(
        rank == 1 + sum(other > value for other in GROUPS[group])
        for group, value, rank in ranked
    )


def test_global_rank_matches_brute_force(rows, rows_per_block):
    ranked = collect_rows(
        add_rank(rows, ["value"], "rank", rows_per_block=rows_per_block),
        "value",
        "rank",
    )
    assert sorted(ranked) == sorted(
        (value, 1 + sum(other < value for _, other in ROWS)) for _, value in ROWS
    )


def test_quantiles_are_exact(rows, rows_per_block):
    positions_df = compute_value_positions(
        rows, "value", ["team"], rows_per_block=rows_per_block
    )
    quantiles_df = positions_df.groupBy("team").agg(
        quantile("value", 1, 4), quantile("value", 9, 10)
    )
    assert set(collect_rows(quantiles_df)) == {
        (
            group,
            values[math.ceil(len(values) / 4) - 1],
            values[math.ceil(9 * len(values) / 10) - 1],
        )
        for group, values in GROUPS.items()
    }
