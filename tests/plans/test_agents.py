from statistics import fmean

import pytest

from tallyhouse.plans.agents import jobs
from tallyhouse.schema import AGENT, KEY
from tests.support.compare import collect_rows, run_reference_query
from tests.support.ridge import solve_dense_ridge
from tests.support.tables import sale, write_data_folder


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_discount_effects_match_dense_ridge_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fact = run_reference_query("build_sales_fact", data_dir)
    rates = {
        key: (product, float(discount / price))
        for key, product, discount, price in collect_rows(
            fact, KEY, "product_code", "discount_amount", "original_amount"
        )
        if discount is not None and price and 0 <= discount <= price
    }
    bridge = collect_rows(run_reference_query("sale_agent_bridge", data_dir))
    observations = [(agent, *rates[key]) for key, agent in bridge if key in rates]
    adjusted_means = solve_dense_ridge(observations, penalty=10)

    effects = collect_rows(jobs.agent_discount_effects(spark, data_dir))
    assert sorted(row[:2] for row in effects) == sorted(adjusted_means)
    for factor, label, *metrics in effects:
        group_rates = [
            rate
            for agent, product, rate in observations
            if label == (agent if factor == "agent" else product)
        ]
        assert metrics == pytest.approx(
            [len(group_rates), fmean(group_rates), adjusted_means[factor, label]],
            abs=1e-9,
        )


def test_name_variants_resolve_transitively_to_most_frequent_and_shared_sale_counts_once(
    spark, tmp_path
):
    names_by_sale = {
        "R1": ["Hanna Lee", " hanna  lee"],
        "R2": ["Hanna Lee"],
        "R3": ["Anna Lee"],
        "R4": ["Ana Lee", "Bob"],
    }
    rows = [
        sale(key, sales_agent_name=name, total_amount="10")
        for key, names in names_by_sale.items()
        for name in names
    ]
    leaderboard_df = jobs.resolved_agent_kpis(
        spark, write_data_folder(tmp_path, sales_export=rows)
    )
    assert collect_rows(leaderboard_df, AGENT, "sales_count", "total_revenue") == [
        ("Hanna Lee", 4, 40),
        ("Bob", 1, 10),
    ]


def test_single_sale_with_many_agents_does_not_form_team(spark, tmp_path):
    large_sale_rows = [
        sale("R1", sales_agent_name=f"agent {number}") for number in range(50_000)
    ]
    recurring_pair_rows = [
        sale("R2", sales_agent_name=f"agent {number}") for number in (7, 8)
    ]
    teams_df = jobs.agent_teams(
        spark,
        write_data_folder(tmp_path, sales_export=large_sale_rows + recurring_pair_rows),
    )
    assert sorted(collect_rows(teams_df.filter("team_size > 1"))) == [
        ("agent 7", "agent 7", 2, 1),
        ("agent 8", "agent 7", 2, 1),
    ]


def test_long_names_are_compared_without_truncation(spark, tmp_path):
    name = "".join(map(str, range(20_000)))
    names = [name, name[:70_000] + name[70_001:], f"x{name[1:-1]}x"]
    data_dir = write_data_folder(
        tmp_path, sales_export=[sale("R1", sales_agent_name=name) for name in names]
    )
    variant_counts = dict(
        collect_rows(jobs.resolve_agent_names(spark, data_dir), AGENT, "spellings")
    )
    assert [variant_counts[name] for name in names] == [2, 2, 1]
