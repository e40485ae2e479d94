import random
from collections import defaultdict
from itertools import combinations

import pytest

from tallyhouse.operators.cooccurrence import aggregate_pairs, find_recurring_pairs
from tests.support.compare import collect_rows
from tests.support.tables import table

_rng = random.Random(11)
GROUPS = [
    _rng.sample(range(60), size)
    for size in [45, 20, 20, *_rng.choices([1, 2, 2, 3], k=80)]
]
GROUPS += GROUPS[1:10]


def get_shared_groups_by_pair() -> dict[tuple, list[int]]:
    groups_by_pair = defaultdict(list)
    for group_id, members in enumerate(GROUPS):
        for pair in combinations(sorted(members), 2):
            groups_by_pair[pair].append(group_id)
    return groups_by_pair


@pytest.fixture
def seats(spark):
    rows = [
        (group_id, member, 10 * group_id)
        for group_id, members in enumerate(GROUPS)
        for member in members
    ]
    return table(spark, "sale int, agent int, revenue int", rows)


@pytest.mark.parametrize("members_per_block", [2, 7, 256])
def test_aggregate_pairs_counts_each_cooccurrence_once_for_any_block_size(
    seats, members_per_block
):
    actual = collect_rows(
        aggregate_pairs(seats, "sale", "agent", ["revenue"], members_per_block)
    )
    assert sorted(actual) == sorted(
        (*pair, len(groups), 10 * sum(groups))
        for pair, groups in get_shared_groups_by_pair().items()
    )


def test_recurring_pairs_match_brute_force_with_skewed_group_sizes(seats):
    actual = collect_rows(find_recurring_pairs(seats, "sale", "agent"))
    assert sorted(actual) == sorted(
        pair for pair, groups in get_shared_groups_by_pair().items() if len(groups) > 1
    )
