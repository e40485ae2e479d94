"""Resolve spelling variants of agent names to canonical names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lower,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from tallyhouse.functions.expressions import weighted_mode
from tallyhouse.functions.text import MISSING_LABEL
from tallyhouse.operators.graph import add_components
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.operators.spelling import build_single_edit_edges
from tallyhouse.schema import AGENT, KEY

# Placeholder values that indicate a missing agent name.
NON_NAMES = (MISSING_LABEL, "null")


def has_agent_name() -> Column:
    """Return a predicate for staged rows whose agent name is neither blank nor a placeholder."""
    return ~col(AGENT).isin(*NON_NAMES) & (trim(AGENT) != "")


def resolve_agent_names(staged: DataFrame) -> DataFrame:
    """Map each name to the most frequent spelling in its connected component.

    Names are linked if their edit distance is at most one after normalizing case and spacing.
    Matching is transitive. Frequency ties go to the first spelling in code point order.
    """
    names = materialize(
        staged.groupBy(AGENT)
        .agg(count("*").alias("staged_rows"))
        .filter(has_agent_name())
        .select(
            AGENT,
            regexp_replace(trim(lower(AGENT)), " +", " ").alias("plain_name"),
            "staged_rows",
        )
        .withColumn("digest", unhex(sha2("plain_name", 256)))
    )
    clustered = add_components(
        names, "digest", build_single_edit_edges(names, "digest", "plain_name"), "group"
    )
    canonical_name = weighted_mode(col(AGENT), col("staged_rows"))
    clusters = clustered.groupBy("group").agg(
        canonical_name.alias("canonical_name"), count("*").alias("spellings")
    )
    return clustered.join(clusters, "group").drop("group", "digest")


def with_resolved_names(staged: DataFrame) -> DataFrame:
    """Replace agent names in the staged rows with the canonical names from `resolve_agent_names`.

    Only non-canonical spellings are joined. They are materialized first so that their size is known.
    """
    corrections = resolve_agent_names(staged).filter(
        col(AGENT) != col("canonical_name")
    )
    joined = salted_join(
        staged,
        materialize(corrections.select(AGENT, "canonical_name")),
        [AGENT],
        [KEY],
        "left",
    )
    return joined.withColumn(AGENT, coalesce("canonical_name", AGENT)).select(
        staged.columns
    )
