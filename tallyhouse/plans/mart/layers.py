"""Lazy DataFrames for each mart layer of a data directory's export. Spark prunes columns a job does not use.

Set `for_dating` in jobs that use the subscription start only as a fallback for the sale timestamp; see
`stage_for_dating`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.mart.fact import (
    consolidate_sales,
    build_credited_sales,
    build_fact_with_agents,
    sales_fact,
)
from tallyhouse.plans.mart.staging import stage_for_dating, stage_sales
from tallyhouse.sources.tables import read_export_updates, read_sales_export

# Table and SQL view names for each layer.
RAW = "raw_sales"
STAGED = "staged_sales"
SALES = "consolidated_sales"
FACT = "sales_fact"


def load_staged(
    spark: SparkSession, data_dir: str, for_dating: bool = False
) -> DataFrame:
    """Read and stage the sales export."""
    raw = read_sales_export(spark, data_dir)
    return stage_for_dating(raw) if for_dating else stage_sales(raw)


def load_staged_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the export updates, preserving their delivery columns."""
    return stage_sales(read_export_updates(spark, data_dir))


def load_fact(
    spark: SparkSession, data_dir: str, for_dating: bool = False
) -> DataFrame:
    """Build the fact table from the sales export."""
    return sales_fact(consolidate_sales(load_staged(spark, data_dir, for_dating)))


def load_fact_with_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the sales export, including each sale's agents as an array."""
    return build_fact_with_agents(load_staged(spark, data_dir))


def load_credited(
    spark: SparkSession, data_dir: str, for_dating: bool = False
) -> DataFrame:
    """Build the credited sales from the sales export, with one row per (sale, agent) pair."""
    return build_credited_sales(load_staged(spark, data_dir, for_dating))
