"""Start streaming queries and append their micro-batches to tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.storage import refresh_table
from tallyhouse.sources.workspace import scratch_scope


def start_query(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    name: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `on_batch` for each micro-batch. It must be idempotent, since a batch can be replayed.

    With a `trigger_interval`, such as `"5 minutes"`, the query keeps running. Otherwise it processes
    the available data and stops. Scratch folders are removed after each micro-batch.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(scratch_scope()(on_batch))
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{out_dir}/checkpoints/{name}").start()


class BatchLog:
    """An append-only table partitioned by batch id, so that a replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the stored rows."""
        return refresh_table(df, f"{self.path}/batch_id={batch_id}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the completed batches, optionally only ids below `before`. Return `None` if there are none."""
        completed = Folder(self.spark, self.path).complete_children()
        selected = [
            name
            for name in completed
            if before is None or int(name.partition("=")[2]) < before
        ]
        return (
            self.spark.read.parquet(*[f"{self.path}/{name}" for name in selected])
            if selected
            else None
        )
