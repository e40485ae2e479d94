"""Jobs that apply the incremental updates in a data directory to its sales export.

Jobs that persist tables write to `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Reuse the same `out_dir` to resume an interrupted run or to merge further updates. If the export
has changed since the tables were initialized, the job raises `InputChanged`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.mart.layers import load_staged, load_staged_updates
from tallyhouse.plans.updates import changes, deliveries, restatement
from tallyhouse.plans.updates.retraction import RetractableFact
from tallyhouse.plans.updates.stores import (
    FactStore,
    LatestRecordStore,
    LeaderboardStore,
)
from tallyhouse.sources.provenance import resolve_export_output_folder
from tallyhouse.sources.storage import store_layer
from tallyhouse.sources.tables import read_export_updates, read_sales_export
from tallyhouse.sources.workspace import output_folder


def merge_updates_into_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed the fact table from the export, upsert the updates and return each sale with its merge action."""
    store = FactStore(spark, resolve_export_output_folder(spark, data_dir, out_dir))
    store.seed(load_staged(spark, data_dir))
    store.merge(load_staged_updates(spark, data_dir))
    return store.read_with_actions()


def refresh_agent_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed the leaderboard from the export, apply the updates and return it with each agent's rank change."""
    store = LeaderboardStore(
        spark, resolve_export_output_folder(spark, data_dir, out_dir)
    )
    store.seed(load_staged(spark, data_dir))
    store.merge(load_staged_updates(spark, data_dir))
    return store.read_with_moves()


def latest_record_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the deliveries in batches into a table holding the latest record for each sale."""
    store = LatestRecordStore(spark, output_folder(spark, out_dir))
    for batch in deliveries.split_into_batches(
        load_staged_updates(spark, data_dir), batches
    ):
        store.merge(batch)
    return store.read()


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table partitioned by month, rewrite the updated partitions and return the restated totals."""
    fact = restatement.MonthlyFact(
        load_staged(spark, data_dir),
        resolve_export_output_folder(spark, data_dir, out_dir),
    )
    fact.merge(load_staged_updates(spark, data_dir))
    return fact.restated_figures()


def retract_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write the fact table with all updates, then retract `delivery_ids` (by default, the incomplete deliveries)."""
    fact = RetractableFact(
        spark, resolve_export_output_folder(spark, data_dir, out_dir)
    )
    fact.seed(load_staged(spark, data_dir))
    fact.merge(load_staged_updates(spark, data_dir))
    if delivery_ids is None:
        fact.withdraw(
            deliveries.find_incomplete_deliveries(read_export_updates(spark, data_dir))
        )
    else:
        fact.withdraw(spark.createDataFrame(zip(delivery_ids), "delivery_id long"))
    return fact.read_with_actions()


def sale_history_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each sale's revenue, flags and subscription end date to `sale_history`."""
    history = changes.build_sale_history(
        load_staged(spark, data_dir), load_staged_updates(spark, data_dir)
    )
    return store_layer(history, output_folder(spark, out_dir), "sale_history")


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of inserts and updates to the fact table built from the export."""
    return changes.build_change_feed(
        read_sales_export(spark, data_dir), load_staged_updates(spark, data_dir)
    )


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue as of the end of each month with deliveries."""
    staged_export = load_staged(spark, data_dir, for_dating=True)
    return changes.revenue_as_reported(
        staged_export, read_export_updates(spark, data_dir)
    )


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivery for missing, duplicate and late-arriving lines, and for missing sale IDs."""
    return deliveries.audit_deliveries(read_export_updates(spark, data_dir))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in country, product, source and campaign between the export and the updates."""
    return deliveries.label_drift(
        load_staged(spark, data_dir), load_staged_updates(spark, data_dir)
    )
