import random

import pytest

from tallyhouse.operators.effects import fit_two_way_effects
from tests.support.compare import collect_rows
from tests.support.ridge import solve_dense_ridge
from tests.support.tables import table

SCHEMA = "agent string, product string, rate double"


def test_effects_match_exact_ridge_solution_with_correlated_factors(spark):
    rng = random.Random(2)
    agents = [
        rng.choice([0, rng.randrange(30), rng.randrange(30)]) for _ in range(6000)
    ]
    products = [
        agent % 5 if rng.random() < 0.98 else rng.randrange(5) for agent in agents
    ]
    rows = [
        (f"a{a}", f"p{p}", a / 100 + p / 10 + rng.random() / 10)
        for a, p in zip(agents, products)
    ]
    rows.append(("a loner", "a one-off", 1.0))
    effects_df = fit_two_way_effects(
        table(spark, SCHEMA, rows), "agent", "product", "rate", penalty=10
    )
    actual = {
        (factor, label): mean
        for factor, label, mean in collect_rows(
            effects_df, "factor", "label", "adjusted_mean"
        )
    }
    assert actual == pytest.approx(solve_dense_ridge(rows, penalty=10), abs=1e-9)


def test_constant_or_empty_input_yields_no_effects(spark):
    effects_df = fit_two_way_effects(
        table(spark, SCHEMA, [("a", "p", 0.5)] * 2),
        "agent",
        "product",
        "rate",
        penalty=10,
    )
    assert sorted(collect_rows(effects_df)) == [
        ("agent", "a", 2, 0.5, 0.5),
        ("product", "p", 2, 0.5, 0.5),
    ]
    assert fit_two_way_effects(
        table(spark, SCHEMA, []), "agent", "product", "rate", penalty=10
    ).isEmpty()
