"""Track a table's source files in a manifest to detect reruns on different input."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.filesystem import SUCCESS_MARKER_OPTIONS, Folder
from tallyhouse.sources.tables import SALES_EXPORT, table_path
from tallyhouse.sources.workspace import output_folder


class InputChanged(RuntimeError):
    """Raised when the input differs from that of a previous run with the same output directory."""


def record_file_manifest(
    spark: SparkSession, path: str, manifest_path: str, may_grow: bool = False
) -> None:
    """Record the path, size and modification time of each file under `path` in the table at `manifest_path`.

    Raises `InputChanged` if they differ from the existing manifest. With `may_grow`, files may be
    added or removed, but not modified.
    """
    files_df = spark.read.load(path, "binaryFile").select(
        "path", "length", "modificationTime"
    )
    if not files_df.inputFiles():
        raise FileNotFoundError(f"There are no files under {path}")
    if Folder(spark, manifest_path).is_complete():
        manifest_df = spark.read.schema(files_df.schema).parquet(manifest_path)
        missing_df = manifest_df.subtract(files_df)
        files_df = files_df.subtract(manifest_df)
        changed_df = (
            missing_df.join(files_df, "path", "left_semi")
            if may_grow
            else missing_df.union(files_df)
        )
        if changed_path := changed_df.agg(F.min("path")).first()[0]:
            raise InputChanged(
                f"{changed_path} is not as {manifest_path} lists it; start again in a new output folder"
            )
    files_df.write.mode("append").options(**SUCCESS_MARKER_OPTIONS).parquet(
        manifest_path
    )


def resolve_export_output_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    """Resolve the `output_folder` and record the sales export's manifest, which must not change between runs."""
    out_dir = output_folder(spark, out_dir)
    record_file_manifest(
        spark, table_path(data_dir, SALES_EXPORT), f"{out_dir}/export_taken"
    )
    return out_dir
