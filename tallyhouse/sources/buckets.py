"""Read and write Parquet data bucketed and sorted by key, so joins on that key do not shuffle it.

Spark only reads bucketing metadata from the catalog. Each directory is registered as an external
table just long enough to write or open it, so the data needs no permanent catalog entry.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import setting
from tallyhouse.sources.filesystem import Folder

INPUT_BYTES_PER_BUCKET = 32 << 20
UNKNOWN_SIZE = (1 << 63) - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the plan's sources. Return at least `UNKNOWN_SIZE` if Spark has no estimate."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return a task count for the input size (at least one per core), or the shuffle partition count if unknown."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(input_bytes // bytes_per_task, spark.sparkContext.defaultParallelism)


def bucket_count(df: DataFrame) -> int:
    """Return a bucket count for the input size (at least one per core), capped at the shuffle partition count."""
    return min(
        task_count(df, INPUT_BYTES_PER_BUCKET),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def write_buckets(
    df: DataFrame, path: str, key_columns: Sequence[str], num_buckets: int
) -> None:
    """Write one sorted file per bucket to a new or empty directory and mark it complete."""
    # Matching the shuffle partitions to the bucket count avoids a second shuffle after a groupBy on the key.
    with _temp_table_name(df.sparkSession) as table_name, setting(
        df.sparkSession, "spark.sql.shuffle.partitions", num_buckets
    ):
        writer = (
            df.repartition(num_buckets, *key_columns)
            .write.bucketBy(num_buckets, *key_columns)
            .sortBy(*key_columns)
        )
        writer.saveAsTable(table_name, "parquet", path=f"{path}/rows")
    # Write the schema separately, since an empty bucketed table has no files to infer it from.
    df.limit(0).write.parquet(f"{path}/schema")
    Folder(df.sparkSession, path).mark_complete()


def read_buckets(
    spark: SparkSession, path: str, key_columns: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read the output of `write_buckets`. The key columns and bucket count must match those used to write it."""
    schema_ddl = spark.read.parquet(f"{path}/schema").schema.toDDL()
    table_ddl = f"({schema_ddl}) USING parquet CLUSTERED BY (`{'`, `'.join(key_columns)}`) INTO {num_buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION {{path}}",
            path=Folder(spark, f"{path}/rows").uri(),
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
