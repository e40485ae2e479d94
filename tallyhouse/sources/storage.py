"""Write full-refresh tables and register temporary views for Spark SQL."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import setting
from tallyhouse.sources.filesystem import SUCCESS_MARKER_OPTIONS, Folder

# A task falls back to sorting its rows only when it writes to more partitions than this.
OPEN_FILES_PER_TASK = 16


def require_replaceable(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise `FileExistsError` if `path` contains anything other than previous Spark output.

    An overwrite clears the directory, so this guards against data loss from a mistyped path.
    """
    allowed_prefixes = (
        "part-",
        ".part-",
        "_SUCCESS",
        "._SUCCESS",
        "_temporary",
        ".spark-staging",
    )
    allowed_prefixes += tuple(f"{name}=" for name in partition_by)
    unexpected_entries = [
        name
        for name in Folder(spark, path).names()
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"Refusing to replace {path}: {unexpected_entries[0]} is not part of a stored table"
        )


def refresh_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back.

    An interrupted run leaves no `_SUCCESS` marker, and the next run rebuilds the table from scratch.
    """
    require_replaceable(df.sparkSession, path, partition_by)
    _overwrite(repartition_for_write(df, partition_by), path, partition_by, "static")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_column: str,
    emptied: Iterable[str] = (),
    is_clustered: bool = False,
) -> None:
    """Overwrite the partitions present in `df`, truncate those in `emptied` and leave the rest unchanged.

    Set `is_clustered` to skip the shuffle when rows are already mostly clustered by the partition column.
    """
    require_replaceable(df.sparkSession, path, [partition_column])
    with setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES_PER_TASK
    ):
        _overwrite(
            df if is_clustered else repartition_for_write(df, [partition_column]),
            path,
            [partition_column],
            "dynamic",
        )
    for value in emptied:
        refresh_table(
            df.drop(partition_column).limit(0), f"{path}/{partition_column}={value}"
        )


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting skewed partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode=mode, **SUCCESS_MARKER_OPTIONS
    )
    writer.partitionBy(*partition_by).parquet(path)


def publish_views(layers: Mapping[str, DataFrame]) -> None:
    """Create or replace a temporary view for each named DataFrame."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)


def store_layer(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite the table `out_dir/name`, register it as the temporary view `name` and return the stored rows."""
    stored_df = refresh_table(df, f"{out_dir}/{name}")
    publish_views({name: stored_df})
    return stored_df


@contextmanager
def new_build(spark: SparkSession, builds: str) -> Iterator[str]:
    """Yield a new numbered directory path under `builds` for tables that are published atomically.

    When the block succeeds, a single `_SUCCESS` marker commits it as the `latest_build`. Until then, or
    after a failure, readers see the previous build. Old builds are not deleted automatically.
    """
    last_build_number = max(
        Folder(spark, builds).complete_children(), default="0"
    ).partition("-")[0]
    path = f"{builds}/{int(last_build_number) + 1:06}-{uuid.uuid4().hex[:8]}"
    yield path
    Folder(spark, path).mark_complete()


def latest_build(spark: SparkSession, builds: str) -> str:
    """Return the directory of the latest build committed by `new_build`."""
    completed_builds = Folder(spark, builds).complete_children()
    if not completed_builds:
        raise FileNotFoundError(f"The build under {builds} did not finish or never ran")
    return f"{builds}/{max(completed_builds)}"
