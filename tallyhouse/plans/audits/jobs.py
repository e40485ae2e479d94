"""Job entry points for auditing the sales export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.audits import (
    consolidation,
    identity,
    profiles,
    sampling,
    sketches,
)
from tallyhouse.plans.mart.layers import load_fact, load_staged
from tallyhouse.sources.tables import read_sales_export


def profile_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, padding, cardinality and most frequent value."""
    return profiles.profile_columns(read_sales_export(spark, data_dir))


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and parseable values per date column and format."""
    return profiles.date_format_census(read_sales_export(spark, data_dir))


def unparsed_date_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable dates by pattern to help choose which format to support next."""
    return profiles.unparsed_date_patterns(read_sales_export(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts, ids and amounts across the layers from raw export to monthly report."""
    return consolidation.reconcile_layers(read_sales_export(spark, data_dir))


def conflicting_sale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each sale in which consolidation had to resolve conflicting values."""
    return consolidation.find_conflicting_values(read_sales_export(spark, data_dir))


def audit_sale_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with inconsistent amounts, dates or refund flags."""
    return consolidation.find_inconsistent_sales(load_fact(spark, data_dir))


def parsing_choice_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that would change if parsing honored UTC `Z`, month names in all date columns and decimal commas."""
    return consolidation.parsing_choice_impact(read_sales_export(spark, data_dir))


def reference_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales split across multiple ids by inconsistent padding."""
    return identity.find_id_variants(read_sales_export(spark, data_dir))


def unattributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue that the fact table cannot attribute to a valid sale id."""
    return identity.unattributed_revenue(read_sales_export(spark, data_dir))


def match_unkeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each row without an id to its likely sale."""
    return identity.match_unkeyed_rows(read_sales_export(spark, data_dir))


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sale and agent counts by month and source, without consolidation."""
    return sketches.approx_distinct_sales(load_staged(spark, data_dir, for_dating=True))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of revenue and discount per product."""
    return sketches.approx_amount_quantiles(load_fact(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent ids, agents, products and campaigns in the raw export."""
    return sketches.approx_frequent_values(read_sales_export(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to twenty sales per source and month for audit, with weights that sum to the total sales count."""
    return sampling.stratified_sample(load_fact(spark, data_dir, for_dating=True))
