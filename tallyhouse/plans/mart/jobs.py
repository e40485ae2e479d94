"""Jobs that build and validate the mart from the tables in a data directory.

Jobs that persist tables write them to `out_dir`, by default a new directory under `spark.checkpoint.dir`,
and register each as a SQL view named after its directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.mart import (
    build,
    cells,
    checks,
    export,
    fact,
    layers,
    lineage,
    master,
    products,
    recovery,
    staging,
)
from tallyhouse.plans.mart.layers import load_fact, load_staged
from tallyhouse.schema import ORDER_DATE
from tallyhouse.sources.export_files import read_sales_csv, write_sales_csv
from tallyhouse.sources.report_files import export_csv
from tallyhouse.sources.storage import publish_views, store_layer
from tallyhouse.sources.tables import (
    read_accepted_labels,
    read_export_files,
    read_sales_export,
)
from tallyhouse.sources.workspace import output_folder

_log = logging.getLogger(__name__)


def load_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table with the records from the landed files, and return the rejected files."""
    return build.load_files(
        read_export_files(spark, data_dir), output_folder(spark, out_dir)
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's validation status, its errors and the file it duplicates, if any."""
    return recovery.audit_files(read_export_files(spark, data_dir))


def recover_refused_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover valid records from rejected files; write malformed records and unreadable files separately."""
    out_dir = output_folder(spark, out_dir)
    result = recovery.recover_files(read_export_files(spark, data_dir))
    store_layer(result.damaged_records, out_dir, "damaged_records")
    store_layer(result.unreadable_files, out_dir, "unreadable_files")
    return store_layer(result.recovered_records, out_dir, "recovered_records")


def stage_sales(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse the export and register it as the `staged_sales` view; `strict` fails on malformed values."""
    staged = staging.stage_sales(read_sales_export(spark, data_dir), strict)
    publish_views({layers.STAGED: staged})
    return staged


def quarantine_malformed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the rows with malformed values, and write the valid rows to the staged table."""
    out_dir = output_folder(spark, out_dir)
    malformed, staged = staging.split_malformed(read_sales_export(spark, data_dir))
    store_layer(staged, out_dir, layers.STAGED)
    return store_layer(malformed, out_dir, "quarantined_rows")


def export_rows_to_correct(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rows with malformed values as export files for manual correction, and read them back.

    The malformed cells are listed in the accompanying `cells_to_correct` CSV and in the result's `bad_columns`.
    """
    out_dir = output_folder(spark, out_dir)
    malformed, _ = staging.split_malformed(read_sales_export(spark, data_dir))
    write_sales_csv(malformed, f"{out_dir}/rows_to_correct")
    exported = read_sales_csv(spark, f"{out_dir}/rows_to_correct").withColumn(
        "bad_columns", staging.malformed_columns()
    )
    export_csv(staging.explode_malformed_cells(exported), f"{out_dir}/cells_to_correct")
    return exported


def consolidate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the staged rows to one per sale and register them as the `consolidated_sales` view."""
    sales = fact.consolidate_sales(load_staged(spark, data_dir))
    publish_views({layers.SALES: sales})
    return sales


def sale_agent_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the distinct (sale, agent) pairs as the `sale_agents` view, for joining to the fact table."""
    bridge = fact.sale_agent_bridge(load_staged(spark, data_dir))
    publish_views({"sale_agents": bridge})
    return bridge


def build_sales_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the fact table from the export, and register it as the `sales_fact` view."""
    return store_layer(
        load_fact(spark, data_dir), output_folder(spark, out_dir), layers.FACT
    )


def build_master_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales with canonical ids and agent names, plus the change mapping and the rows to review."""
    tables = master.store_master(
        read_sales_export(spark, data_dir), output_folder(spark, out_dir)
    )
    return tables.master_sales


def trace_sale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each consolidated sale value to its source file, record and raw text."""
    return lineage.trace_value_lineage(read_export_files(spark, data_dir))


def build_product_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `product_catalog` dimension table with each product code's most common name and list price."""
    catalog = products.product_catalog(load_fact(spark, data_dir))
    return store_layer(catalog, output_folder(spark, out_dir), "product_catalog")


def check_sales_fact(
    spark: SparkSession, data_dir: str, must_pass: bool = False
) -> DataFrame:
    """Run the fact table's quality checks; with `must_pass`, raise `QualityCheckError` if any fail."""
    report = quality.run_checks(load_fact(spark, data_dir), checks.FACT_CHECKS)
    return quality.require_passed(materialize(report)) if must_pass else report


def build_sales_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Build every layer from the landed files and run the fact table's quality checks.

    Failed checks are logged and included in the report. With `must_pass`, they raise `QualityCheckError`
    after all layers have been written.
    """
    out_dir = output_folder(spark, out_dir)
    report = build.build_from_files(read_export_files(spark, data_dir), out_dir)
    try:
        quality.require_passed(report)
    except quality.QualityCheckError as error:
        if must_pass:
            raise
        _log.warning("The fact in %s fails checks: %s", out_dir, error)
    return report


def export_reports_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three standard reports as CSV, and return a summary of each exported record."""
    out_dir = output_folder(spark, out_dir)
    export.export_reports(load_staged(spark, data_dir, for_dating=True), out_dir)
    return export.summarize_exported_records(spark, out_dir)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the fact table that are not among the accepted values."""
    return checks.find_unaccepted_labels(
        load_fact(spark, data_dir), read_accepted_labels(spark, data_dir)
    )


def list_rows_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows with a blank id, country, product name or source."""
    return checks.find_rows_missing_required(read_sales_export(spark, data_dir))


def list_repeated_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that appear on multiple raw rows, with the number of exact duplicates."""
    return checks.find_duplicate_references(read_sales_export(spark, data_dir))


def list_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales that fail a range check, with the out-of-range value."""
    return checks.find_range_violations(load_fact(spark, data_dir))


def order_parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all staged rows and those whose order date parsed successfully."""
    return quality.compute_parse_coverage(
        load_staged(spark, data_dir), "order_ts_kyiv", "nonnull_order_ts"
    )


def peek_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 distinct raw order date strings."""
    return quality.sample_distinct(read_sales_export(spark, data_dir), ORDER_DATE)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected format and Kyiv timestamp of each date cell."""
    return cells.parse_date_cells(read_sales_export(spark, data_dir))


def parse_month_name_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the translated text and parsed timestamp of each order date with a Russian month name."""
    return cells.parse_month_name_cells(read_sales_export(spark, data_dir))


def clean_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount cell parsed as an exact decimal."""
    return cells.parse_money_cells(read_sales_export(spark, data_dir))


def clean_counts_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's counts as integers and its flags as booleans."""
    return cells.parse_counts_and_flags(read_sales_export(spark, data_dir))


def clean_label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's labels with blanks filled and `source` uppercased."""
    return cells.normalize_label_columns(read_sales_export(spark, data_dir))


def cast_plain_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's dates parsed as plain ISO timestamps; other formats become null."""
    return cells.parse_iso_timestamps(read_sales_export(spark, data_dir))
