"""Build and persist the data mart.

Each build writes all its tables to its own directory and is then published atomically.
Readers never see a mix of layers from two builds, and a failed build leaves the last successful one in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.money import total
from tallyhouse.operators.quality import run_checks
from tallyhouse.plans.mart import layers
from tallyhouse.plans.mart.checks import FACT_CHECKS
from tallyhouse.plans.mart.fact import consolidate_sales, sales_fact
from tallyhouse.plans.mart.staging import stage_sales
from tallyhouse.schema import RAW_COLUMNS
from tallyhouse.sources.export_files import (
    FILE_STATUS_COLUMNS,
    OK,
    as_landed_files,
    validate_files,
    read_sales_csv,
    extract_records_and_rejected_files,
)
from tallyhouse.sources.landing_folder import list_exports, load_exports
from tallyhouse.sources.storage import (
    latest_build,
    new_build,
    publish_views,
    refresh_table,
)

# Records and rejected files are stored in one table; `raw_sales` and `refused_files` are views over it.
LOADED_FILES = "loaded_files"
REFUSED_FILES = "refused_files"
CHECK_REPORT = "check_report"
BUILDS = "builds"


def load_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the raw table with records from valid files and list rejected files with reasons, in one pass."""
    views = _split_loaded_views(
        refresh_table(
            extract_records_and_rejected_files(validate_files(files)),
            f"{out_dir}/{LOADED_FILES}",
        )
    )
    publish_views(views)
    return views[layers.RAW]


def build_from_files(files: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Build the mart in `out_dir` from a table of landed files, publish its layers and validate the fact table.

    Returns the persisted check report. Each row also includes the layer row counts and the fact
    table's total revenue. Failed checks do not stop the build; see `suite_passed` and `require_passed`.
    """
    return _build_layers(
        extract_records_and_rejected_files(validate_files(files)), out_dir, strict
    )


def build_mart(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    strict: bool = False,
    trusted: bool = False,
) -> DataFrame:
    """Build the mart from the CSV files under `csv_path`; see `build_from_files`.

    Each file is validated and rejected if invalid. With `trusted=True`, validation is skipped and
    the build fails fast on malformed input. A directory without exports is treated as an
    error and leaves the mart unchanged.
    """
    files = list_exports(spark, csv_path)
    if not trusted:
        return _build_layers(load_exports(files), out_dir, strict)
    empty_loaded = extract_records_and_rejected_files(
        validate_files(as_landed_files(files.limit(0)))
    )
    records = read_sales_csv(spark, csv_path).withColumn("verdict", lit(OK))
    return _build_layers(
        empty_loaded.unionByName(records, allowMissingColumns=True), out_dir, strict
    )


def open_mart(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Publish the layers and rejected files of the latest completed build as views, and return them by name."""
    build_dir = latest_build(spark, f"{out_dir}/{BUILDS}")
    table_names = LOADED_FILES, layers.STAGED, layers.FACT, CHECK_REPORT
    return _publish_layers(
        *(spark.read.parquet(f"{build_dir}/{name}") for name in table_names)
    )


def _build_layers(loaded: DataFrame, out_dir: str, strict: bool) -> DataFrame:
    with new_build(loaded.sparkSession, f"{out_dir}/{BUILDS}") as build_dir:
        loaded = refresh_table(loaded, f"{build_dir}/{LOADED_FILES}")
        raw = _split_loaded_views(loaded)[layers.RAW]
        staged = refresh_table(
            stage_sales(raw.select(*RAW_COLUMNS), strict),
            f"{build_dir}/{layers.STAGED}",
        )
        fact = refresh_table(
            sales_fact(consolidate_sales(staged)), f"{build_dir}/{layers.FACT}"
        )
        totals = {
            "raw_rows": raw.select(count("*")).scalar(),
            "staged_rows": staged.select(count("*")).scalar(),
            "fact_rows": fact.select(count("*")).scalar(),
            "revenue_total": fact.select(total("revenue_total")).scalar(),
        }
        report = refresh_table(
            run_checks(fact, FACT_CHECKS).withColumns(totals),
            f"{build_dir}/{CHECK_REPORT}",
        )
    return _publish_layers(loaded, staged, fact, report)[CHECK_REPORT]


def _split_loaded_views(loaded: DataFrame) -> dict[str, DataFrame]:
    is_valid = col("verdict") == OK
    raw = loaded.filter(is_valid).select("file_id", *RAW_COLUMNS)
    return {
        layers.RAW: raw,
        REFUSED_FILES: loaded.filter(~is_valid).select(*FILE_STATUS_COLUMNS),
    }


def _publish_layers(
    loaded: DataFrame, staged: DataFrame, fact: DataFrame, report: DataFrame
) -> dict[str, DataFrame]:
    tables = {
        layers.STAGED: staged,
        layers.SALES: consolidate_sales(staged),
        layers.FACT: fact,
        CHECK_REPORT: report,
    }
    tables |= _split_loaded_views(loaded)
    publish_views(tables)
    return tables
