"""Estimate the effects of two crossed factors on a value using ridge regression.

The model is `value = mean + effect[first] + effect[second]`, fitted by minimizing the sum of squared
errors plus `penalty` times the sum of squared effects. Given the second factor's effects, the first
factor's have a closed-form solution, which leaves a linear system in the second factor alone. The
conjugate gradient method solves it in a few iterations, whereas alternating least squares needs
hundreds. Observations are pre-aggregated to one row per label pair, and all vectors remain DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.reuse import cached, materialize

TOLERANCE = 1e-10
MAX_ITERATIONS = 500


def fit_two_way_effects(
    df: DataFrame,
    first_col: str,
    second_col: str,
    value_col: str,
    penalty: float,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return `observations`, `raw_mean` and `adjusted_mean` for each `factor` (column name) and `label`.

    Labels and values must be non-null. `second_col` should be the lower-cardinality factor. Each
    adjusted mean is within `tolerance` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive for the effects to be unique")
    cells_df = materialize(
        df.groupBy(col(first_col).alias("first"), col(second_col).alias("second")).agg(
            count("*").alias("n"), F.sum(value_col).alias("total")
        )
    )
    mean = lit(cells_df.select(F.sum("total") / F.sum("n")).first()[0]).cast("double")
    # Every iteration groups the cells by the first factor, so repartition on it once up front.
    with cached(cells_df.repartition("first")) as partitioned_df:
        second_effects_df = _solve_effects(partitioned_df, mean, penalty, tolerance)
    fitted_df = cells_df.join(second_effects_df, "second")
    first_effect = F.sum(col("total") - col("n") * (mean + col("effect"))) / (
        F.sum("n") + penalty
    )

    def summarize_factor(factor: str, label_col: str, effect: Column) -> DataFrame:
        return fitted_df.groupBy(
            lit(factor).alias("factor"), col(label_col).alias("label")
        ).agg(
            F.sum("n").alias("observations"),
            (F.sum("total") / F.sum("n")).alias("raw_mean"),
            (mean + effect).alias("adjusted_mean"),
        )

    return summarize_factor(first_col, "first", first_effect).unionByName(
        summarize_factor(second_col, "second", F.max("effect"))
    )


def _solve_effects(
    cells_df: DataFrame, mean: Column, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each `second` label's `effect` by conjugate gradients, preconditioned with the label counts."""
    effect, residual, direction, matvec, preconditioner = map(
        col, ("effect", "residual", "direction", "image", "scale")
    )
    rhs_df = _partial_out_first_factor(
        cells_df.withColumn("load", col("total") - col("n") * mean), penalty
    )
    state_df = materialize(
        rhs_df.groupBy("second")
        .agg((F.sum("n") + penalty).alias("scale"), F.sum("load").alias("residual"))
        .withColumns({"effect": lit(0.0), "direction": residual / preconditioner})
    )
    for _ in range(MAX_ITERATIONS):
        contributions_df = _partial_out_first_factor(
            cells_df.join(state_df, "second").withColumn("load", col("n") * direction),
            penalty,
        )
        matvec_df = materialize(
            contributions_df.groupBy(*state_df.columns).agg(
                (F.sum("load") + penalty * direction).alias("image")
            )
        )
        products = (residual * residual, residual * matvec, matvec * matvec)
        curvature, *dot_products = matvec_df.select(
            F.sum(direction * matvec),
            *[F.sum(term / preconditioner) for term in products],
            *map(F.sum, products),
        ).first()
        if not curvature:
            return state_df.select("second", "effect")
        step_size = dot_products[0] / curvature
        scaled_norm_sq, norm_sq = (
            rr - 2 * step_size * rm + step_size**2 * mm
            for rr, rm, mm in (dot_products[:3], dot_products[3:])
        )
        next_residual = residual - step_size * matvec
        state_df = matvec_df.select(
            "second",
            "scale",
            next_residual.alias("residual"),
            (effect + step_size * direction).alias("effect"),
            (
                next_residual / preconditioner
                + scaled_norm_sq / dot_products[0] * direction
            ).alias("direction"),
        )
        # Every eigenvalue of the system is at least `penalty`, so the residual norm bounds the error.
        if norm_sq <= (tolerance * penalty) ** 2:
            return state_df.select("second", "effect")
    raise RuntimeError(f"The effects did not settle within {MAX_ITERATIONS} steps")


def _partial_out_first_factor(cells_df: DataFrame, penalty: float) -> DataFrame:
    """Subtract the part of each cell's `load` that the first factor's effect would absorb.

    Each window partition has at most one row per label of the second factor.
    """
    window = Window.partitionBy("first")
    absorbed = F.sum("load").over(window) / (F.sum("n").over(window) + penalty)
    return cells_df.withColumn("load", col("load") - col("n") * absorbed)
