"""Read input tables from a data directory. Each is a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SALES_EXPORT = "sales_export"
EXPORT_UPDATES = "export_updates"
EXPORT_FILES = "export_files"
ACCEPTED_LABELS = "accepted_labels"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` in `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full sales export: 21 string columns with no primary key."""
    return spark.read.parquet(table_path(data_dir, SALES_EXPORT))


def read_export_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records delivered after the export: the export columns plus `delivery_id`, `line_no` and `sent_at`."""
    return spark.read.parquet(table_path(data_dir, EXPORT_UPDATES))


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV files: `file_id`, `file_name`, `landed_at` and the raw bytes in `content`."""
    return spark.read.parquet(table_path(data_dir, EXPORT_FILES))


def read_accepted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted labels for fact columns: `column_name` and `accepted_label`."""
    return spark.read.parquet(table_path(data_dir, ACCEPTED_LABELS))
