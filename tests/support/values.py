"""Evaluate column expressions on lists of values, and mutate strings for fuzz testing."""

import random

from pyspark.sql import Column, SparkSession

from tests.support.compare import collect_rows
from tests.support.tables import table


def evaluate_expressions(
    spark: SparkSession, data_type: str, values, *expressions: Column
) -> dict:
    """Evaluate the expressions on a column named `value` and map each input to its result or tuple of results."""
    input_df = table(
        spark, f"value {data_type}", [(value,) for value in values]
    ).repartition(2)
    result_df = input_df.select(
        "value",
        *[column.alias(f"result_{index}") for index, column in enumerate(expressions)],
    )
    return {
        value: result[0] if len(result) == 1 else tuple(result)
        for value, *result in collect_rows(result_df)
    }


def generate_mutations(corpus, alphabet: str, count: int, seed: int = 0) -> set[str]:
    """Generate synthetic strings by applying up to three insertions, deletions or replacements to corpus samples."""
    rng = random.Random(seed)
    corpus = list(corpus)
    mutations = set()
    for _ in range(count):
        text = rng.choice(corpus)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice([*alphabet, ""])
                + text[position + rng.randrange(2) :]
            )
        mutations.add(text)
    return mutations
