"""Reference implementation of two-factor ridge regression using dense linear algebra."""

import numpy as np


def solve_dense_ridge(observations: list[tuple], penalty: float) -> dict[tuple, float]:
    """Solve the normal equations and return the adjusted mean for each (factor, label) pair."""
    labels = sorted(
        {
            (factor, row[index])
            for row in observations
            for index, factor in enumerate(["agent", "product"])
        }
    )
    design = np.zeros((len(observations), len(labels)))
    for row, (agent, product, _) in zip(design, observations):
        row[[labels.index(("agent", agent)), labels.index(("product", product))]] = 1
    rates = np.array([rate for *_, rate in observations])
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(labels)),
        design.T @ (rates - rates.mean()),
    )
    return dict(zip(labels, rates.mean() + effects))
