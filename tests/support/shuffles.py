"""Measure the shuffle disk usage of a local Spark session."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def track_shuffle_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that sums the bytes in shuffle files written since this call and still on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_new_shuffle_bytes() -> int:
        total_bytes = 0
        for path in list_shuffle_files() - baseline_files:
            with suppress(FileNotFoundError):
                total_bytes += path.stat().st_size
        return total_bytes

    baseline_files = list_shuffle_files()
    return get_new_shuffle_bytes
