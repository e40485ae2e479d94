"""Streaming jobs that replay a data folder's tables in micro-batches and return the output table.

Tables and checkpoints are written to `out_dir`, by default a new folder under `spark.checkpoint.dir`.
Pass the same `out_dir` again to resume an interrupted run or to ingest newly arrived files.
A job raises `InputChanged` if an export or a file has changed since it was ingested.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.mart.layers import load_fact, load_staged
from tallyhouse.plans.updates.stores import (
    FactStore,
    LeaderboardStore,
    MonthlyRevenueStore,
)
from tallyhouse.schema import FILES_SCHEMA, UPDATES_SCHEMA
from tallyhouse.sources.provenance import resolve_export_output_folder
from tallyhouse.sources.tables import EXPORT_FILES, EXPORT_UPDATES, table_path
from tallyhouse.sources.workspace import output_folder
from tallyhouse.streaming import ingest, monitors
from tallyhouse.streaming.inputs import replay_table
from tallyhouse.streaming.runner import BatchLog
from tallyhouse.streaming.tables import Store, start_merging

BATCHES = 2


def stream_load_export_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Append the typed records of each incoming file, skipping rejected and re-sent files."""
    out_dir = output_folder(spark, out_dir)
    spool_dir = f"{out_dir}/arriving_files"
    files = replay_table(
        spark, table_path(data_dir, EXPORT_FILES), FILES_SCHEMA, spool_dir, batches
    )
    ingest.start_loading_files(files, out_dir).awaitTermination()
    return BatchLog(spark, f"{out_dir}/{ingest.STAGED_RECORDS}").read()


def stream_stage_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Append deduplicated, typed delivery lines and quarantine those without an id."""
    out_dir = output_folder(spark, out_dir)
    ingest.start_staging_updates(
        _replay_updates(spark, data_dir, out_dir, batches), out_dir
    ).awaitTermination()
    return BatchLog(spark, f"{out_dir}/{ingest.STAGED_UPDATES}").read()


def stream_upsert_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Seed the fact table from the export and upsert each micro-batch of updates into it."""
    out_dir = resolve_export_output_folder(spark, data_dir, out_dir)
    store = FactStore(spark, out_dir)
    store.seed(load_staged(spark, data_dir))
    return _merge_all(_replay_updates(spark, data_dir, out_dir, batches), store)


def stream_revenue_mom(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Seed the month-over-month report from the export and update it after each micro-batch."""
    out_dir = resolve_export_output_folder(spark, data_dir, out_dir)
    store = MonthlyRevenueStore(spark, out_dir)
    store.seed(load_staged(spark, data_dir, for_dating=True))
    return _merge_all(_replay_updates(spark, data_dir, out_dir, batches), store)


def stream_agent_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Rank the agents after each micro-batch, using only the sales in the update stream."""
    out_dir = output_folder(spark, out_dir)
    return _merge_all(
        _replay_updates(spark, data_dir, out_dir, batches),
        LeaderboardStore(spark, out_dir),
    )


def stream_quality_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Compute data quality metrics for the updates over 24-hour windows that slide every 6 hours."""
    out_dir = output_folder(spark, out_dir)
    monitors.start_quality_windows(
        _replay_updates(spark, data_dir, out_dir, batches), out_dir
    ).awaitTermination()
    return monitors.quality_window_table(spark, out_dir).read()


def stream_refund_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Raise one alert for each new refund or chargeback that the updates report on an exported sale."""
    out_dir = resolve_export_output_folder(spark, data_dir, out_dir)
    store = monitors.AlertStore(spark, out_dir)
    store.seed(load_fact(spark, data_dir))
    return _merge_all(_replay_updates(spark, data_dir, out_dir, batches), store)


def stream_quick_refunds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Find sales that the updates report as refunded within two weeks of reporting them as not refunded."""
    out_dir = output_folder(spark, out_dir)
    monitors.start_quick_refunds(
        _replay_updates(spark, data_dir, out_dir, batches), out_dir
    ).awaitTermination()
    return monitors.quick_refund_table(spark, out_dir).read()


def _replay_updates(
    spark: SparkSession, data_dir: str, out_dir: str, batches: int
) -> DataFrame:
    spool_dir = f"{out_dir}/arriving_updates"
    return replay_table(
        spark, table_path(data_dir, EXPORT_UPDATES), UPDATES_SCHEMA, spool_dir, batches
    )


def _merge_all(updates: DataFrame, store: Store) -> DataFrame:
    start_merging(updates, store).awaitTermination()
    return store.read()
