"""Build the master sales table, with ids and agent names resolved to their canonical values.

The fact table uses ids and names as is, so it double-counts padded ids, drops rows without an id and
merges all placeholder rows into one sale. The master table corrects this, and is stored separately
from the fact table so that published figures do not change.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.functions.text import is_null_or_empty, is_placeholder_id
from tallyhouse.operators.aggregates import aggregate_by_key
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.agents.names import resolve_agent_names
from tallyhouse.plans.audits.identity import add_match_candidates, find_id_variants
from tallyhouse.plans.mart.fact import (
    AGENTS,
    FACT_COLUMNS,
    SALE_VALUE_COLUMNS,
    build_fact_from_state,
)
from tallyhouse.plans.mart.staging import parse_raw_rows
from tallyhouse.schema import AGENT, KEY, RAW_COLUMNS
from tallyhouse.sources.storage import (
    latest_build,
    new_build,
    publish_views,
    refresh_table,
)
from tallyhouse.sources.workspace import scratch_scope

BUILDS = "master_builds"


class MasterTables(NamedTuple):
    """The repaired sales, the mapping of changed ids and names to canonical values, and the rows to review."""

    master_sales: DataFrame
    master_values: DataFrame
    rows_to_review: DataFrame


def repair_sales(raw: DataFrame) -> MasterTables:
    """Resolve ids and agent names, then consolidate the raw rows into sales.

    A row without an id inherits the id of its only matching sale, or goes to `rows_to_review` if it
    matches several. Padded ids map to their canonical id, and agent names to their most common spelling.
    Rows still without a valid id become one sale per distinct raw row, with a null id and an `id_kind` of
    `missing` or `placeholder`. The sum of `raw_rows` plus the rows to review equals the export's row count.
    """
    is_missing_id = is_null_or_empty(col(KEY))
    sale_id = col(KEY)
    is_unknown_id = is_missing_id | is_placeholder_id(sale_id)
    with_raw_struct = raw.select(
        *RAW_COLUMNS, when(is_unknown_id, struct(*RAW_COLUMNS)).alias("written")
    )
    parsed = materialize(
        parse_raw_rows(with_raw_struct).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    staged = parsed.filter(~is_missing_id)
    missing_id_rows = materialize(
        add_match_candidates(parsed.filter(is_missing_id), staged)
    )
    is_ambiguous = col("candidate_count") > 1
    unambiguous_rows = missing_id_rows.filter(~is_ambiguous).withColumn(
        KEY, col("matched_reference_id")
    )
    rows = staged.unionByName(unambiguous_rows.select(staged.columns))

    id_mapping = _build_change_mapping(find_id_variants(raw), KEY, "main_reference_id")
    name_mapping = _build_change_mapping(
        resolve_agent_names(staged), AGENT, "canonical_name"
    )
    known_id_rows = (
        _replace(rows.filter(~is_unknown_id), KEY, id_mapping)
        .withColumn("id_kind", lit("known"))
        .drop("written")
    )
    unknown_id_rows = (
        rows.filter(is_unknown_id)
        .withColumn("id_kind", when(is_missing_id, "missing").otherwise("placeholder"))
        .drop(KEY)
    )
    repaired = _replace(
        known_id_rows.unionByName(unknown_id_rows, allowMissingColumns=True),
        AGENT,
        name_mapping,
    )
    sales = aggregate_by_key(
        repaired,
        [KEY, "id_kind", "written"],
        SALE_VALUE_COLUMNS,
        (),
        {AGENT: AGENTS},
        "raw_rows",
    )
    return MasterTables(
        build_fact_from_state(sales).select(*FACT_COLUMNS, "id_kind", "raw_rows"),
        id_mapping.unionByName(name_mapping),
        missing_id_rows.filter(is_ambiguous).select("written.*", "candidate_count"),
    )


def store_master(raw: DataFrame, out_dir: str) -> MasterTables:
    """Atomically replace all three tables in `out_dir`, register them as views, and return the stored tables."""
    with scratch_scope(), new_build(
        raw.sparkSession, f"{out_dir}/{BUILDS}"
    ) as build_dir:
        for name, table in repair_sales(raw)._asdict().items():
            refresh_table(table, f"{build_dir}/{name}")
    return open_master(raw.sparkSession, out_dir)


def open_master(spark: SparkSession, out_dir: str) -> MasterTables:
    """Read the tables from the latest completed `store_master` run and register them as views."""
    build_dir = latest_build(spark, f"{out_dir}/{BUILDS}")
    tables = MasterTables(
        *(spark.read.parquet(f"{build_dir}/{name}") for name in MasterTables._fields)
    )
    publish_views(tables._asdict())
    return tables


def _build_change_mapping(
    resolved: DataFrame, column: str, master_column: str
) -> DataFrame:
    changed = resolved.filter(col(column) != col(master_column)).select(
        lit(column), column, master_column
    )
    return materialize(changed.toDF("column_name", "written_value", "master_value"))


def _replace(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(col("written_value").alias(column), "master_value")
    joined = salted_join(df, lookup, [column], ["row_no"], "left")
    return joined.withColumn(column, coalesce("master_value", column)).drop(
        "master_value"
    )
