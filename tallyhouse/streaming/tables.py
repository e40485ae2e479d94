"""Incrementally maintain the fact table and the standard reports from the update stream."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.mart.staging import stage_sales
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.streaming.runner import start_query


class Store(Protocol):
    """A stored table that merges staged updates idempotently."""

    table: KeyedTable

    def merge(self, staged_updates: DataFrame, /) -> None: ...

    def read(self) -> DataFrame: ...


def start_merging(
    updates: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stage each micro-batch and merge it into the store. Seed the store first if it needs historical data."""
    out_dir, name = store.table.path.rsplit("/", 1)
    return start_query(
        updates,
        lambda batch, _: store.merge(stage_sales(batch)),
        out_dir,
        name,
        trigger_interval,
    )
