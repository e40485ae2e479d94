"""Streaming sources for updates and export files, from a watched folder or replayed from a stored table."""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schema import UPDATES_SCHEMA
from tallyhouse.sources.export_files import (
    BINARY_FILE_SCHEMA,
    CSV_LISTING_OPTIONS,
    as_landed_files,
)
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.provenance import record_file_manifest

# Spool one file per core for each micro-batch, unless the files would be smaller than this.
_MIN_SPOOL_FILE_BYTES = 256 * 1024


def watch_updates(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream updates from the Parquet files that arrive in a folder."""
    return _watch_parquet(spark, path, UPDATES_SCHEMA, files_per_batch)


def watch_landing_folder(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream export files from a landing folder, one row per file."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return as_landed_files(
        reader.load(path, "binaryFile", BINARY_FILE_SCHEMA, **CSV_LISTING_OPTIONS)
    )


def replay_table(
    spark: SparkSession, path: str, schema: StructType, spool_dir: str, num_batches: int
) -> DataFrame:
    """Replay a stored table as a stream of about `num_batches` micro-batches, to backfill a query's tables.

    A micro-batch reads whole files, so the table is first split into enough files under `spool_dir`.
    Spark's file sink does this exactly once: each call adds only the files that are new since the last call.
    Raises `InputChanged` if a previously ingested file has been rewritten.
    """
    record_file_manifest(spark, path, f"{spool_dir}/taken_files", may_grow=True)
    max_files_per_batch = math.ceil(
        Folder(spark, path).size() / num_batches / _MIN_SPOOL_FILE_BYTES
    )
    num_files = num_batches * max(
        1, min(max_files_per_batch, spark.sparkContext.defaultParallelism)
    )
    rows_per_file = max(
        1, math.ceil(spark.read.schema(schema).parquet(path).count() / num_files)
    )
    # The streaming file source rejects a single-file path, so use a glob that matches only that file or folder.
    source = spark.readStream.schema(schema).parquet(
        re.sub(r"([^/])/*$", r"[\1]", path)
    )
    writer = (
        source.writeStream.trigger(availableNow=True)
        .format("parquet")
        .option("maxRecordsPerFile", rows_per_file)
    )
    writer.start(
        f"{spool_dir}/rows", checkpointLocation=f"{spool_dir}/checkpoint"
    ).awaitTermination()
    spooled_files = spark.read.schema(schema).parquet(f"{spool_dir}/rows").inputFiles()
    return _watch_parquet(
        spark, f"{spool_dir}/rows", schema, math.ceil(len(spooled_files) / num_batches)
    )


def _watch_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
