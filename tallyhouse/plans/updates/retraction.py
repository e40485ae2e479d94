"""A fact table that supports retracting deliveries.

A max aggregation is not reversible, so each delivery's values for each sale are stored alongside the
fact table. A retraction recomputes only the affected sales, using the table's initial version (the
export) and the remaining deliveries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, struct, when

from tallyhouse.operators.aggregates import aggregate_by_key
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.mart.fact import (
    AGENTS,
    FACT_COLUMNS,
    FACT_STATE_COLUMNS,
    aggregate_by_sale,
    build_fact_with_agents,
)
from tallyhouse.plans.updates.stores import FactStore, merge_sales
from tallyhouse.schema import AGENT, KEY
from tallyhouse.sources.keyed_table import KeyedTable

DELIVERY_KEY = "delivery_id"
_VALUE_COLUMNS = tuple(name for name in FACT_STATE_COLUMNS if name != AGENTS)


class RetractableFact:
    """A fact table stored with its per-delivery values (`delivered`) and retracted delivery IDs (`withdrawn`).

    Every step is idempotent and fact table commits are atomic, so the next run resumes an interrupted
    one. A sale with no remaining rows is soft-deleted: it is stored with null agents and `read` skips it.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._fact = FactStore(spark, f"{out_dir}/retractable")
        self.table = self._fact.table
        self.delivered = KeyedTable(
            spark, f"{out_dir}/retractable/delivered_values", [DELIVERY_KEY, KEY, AGENT]
        )
        self.withdrawn = KeyedTable(
            spark, f"{out_dir}/retractable/withdrawn_deliveries", [DELIVERY_KEY]
        )

    def seed(self, staged_export: DataFrame) -> None:
        """Initialize from a full export unless already seeded. Must be called before any other method."""
        self._fact.seed(staged_export)

    def merge(self, staged_updates: DataFrame) -> None:
        """Merge deliveries into the fact table. Retracted deliveries stay excluded even if they are resent."""
        delivery_values = materialize(
            aggregate_by_key(staged_updates, self.delivered.key, _VALUE_COLUMNS)
        )
        self.delivered.upsert(
            delivery_values,
            lambda old, new: struct(*merge_sales(old, new, delivery_values.columns)),
        )
        self._fact.merge(
            delivery_values
            if self.withdrawn.version is None
            else self._of_withdrawn(delivery_values, "left_anti")
        )

    def withdraw(self, deliveries: DataFrame) -> None:
        """Mark each `delivery_id` as retracted and recompute the affected sales without any retracted delivery."""
        self.withdrawn.upsert(deliveries.select(DELIVERY_KEY).distinct())
        affected_keys = self._affected_sales()
        remaining_rows = self._rows_of(
            affected_keys, self._of_withdrawn(self.delivered.read(), "left_anti")
        )
        self.table.upsert(
            affected_keys.join(
                aggregate_by_sale(remaining_rows, FACT_STATE_COLUMNS), KEY, "left"
            ),
            keys=affected_keys,
        )

    def read(self) -> DataFrame:
        """Read the current fact table, excluding soft-deleted sales."""
        return self.table.read().filter(col(AGENTS).isNotNull()).select(*FACT_COLUMNS)

    def read_with_actions(self) -> DataFrame:
        """Read all sales, including soft-deleted ones, with `retract_action` and the `old_revenue` from all deliveries."""
        affected_keys = self._affected_sales()
        unretracted_fact = build_fact_with_agents(
            self._rows_of(affected_keys, self.delivered.read())
        )
        fact_row = struct(*FACT_COLUMNS)
        old_row = col("before")
        is_present = col(AGENTS).isNotNull()
        action = (
            when(~is_present, "deleted")
            .when(old_row != fact_row, "reverted")
            .otherwise("unchanged")
        )
        joined = self.table.lookup(affected_keys).join(
            unretracted_fact.select(KEY, fact_row.alias("before")), KEY, "left"
        )
        return joined.unionByName(
            self.table.without(affected_keys), allowMissingColumns=True
        ).select(
            KEY,
            *[
                when(is_present, col(name)).alias(name)
                for name in FACT_COLUMNS
                if name != KEY
            ],
            action.alias("retract_action"),
            coalesce(old_row["revenue_total"], "revenue_total").alias("old_revenue"),
        )

    def _of_withdrawn(self, delivery_values: DataFrame, join_type: str) -> DataFrame:
        return salted_join(
            delivery_values, self.withdrawn.read(), [DELIVERY_KEY], [KEY], join_type
        )

    def _affected_sales(self) -> DataFrame:
        return materialize(
            self._of_withdrawn(self.delivered.read(), "left_semi")
            .select(KEY)
            .distinct()
        )

    def _rows_of(self, sale_keys: DataFrame, delivery_values: DataFrame) -> DataFrame:
        """Union the export rows and `delivery_values` for `sale_keys`, ready for consolidation."""
        export_rows = self.table.lookup(sale_keys, version=0).select(
            KEY, *_VALUE_COLUMNS, explode(AGENTS).alias(AGENT)
        )
        return export_rows.unionByName(
            salted_join(
                delivery_values, sale_keys, [KEY], [DELIVERY_KEY, AGENT], "left_semi"
            ).drop(DELIVERY_KEY)
        )
