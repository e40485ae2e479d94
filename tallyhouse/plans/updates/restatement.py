"""A fact table partitioned by month, where updates rewrite only the affected partitions."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, inline, lit, when

from tallyhouse.functions.expressions import build_struct
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.reuse import materialize, bloom_semi_join, bloom_anti_join
from tallyhouse.plans.mart.fact import build_fact_with_agents, sale_month_label
from tallyhouse.plans.updates.changes import find_changed_sales
from tallyhouse.schema import KEY
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.storage import (
    repartition_for_write,
    refresh_table,
    replace_partitions,
)

MONTH = "month_label"
# A sale's original values in the export; null for sales that appear only in the updates.
EXPORTED_MONTH = "exported_month"
EXPORTED_REVENUE = "exported_revenue"
SMALL_FILES_PER_MONTH = 8
SMALL_FILE_BYTES = 8 << 20


class MonthlyFact:
    """The table `monthly_sales_fact`, partitioned by `month_label`. It starts from the export once, in the first run.

    Months are replaced one by one, so their new rows are first stored whole under
    `pending_months`, and a run that stops midway is finished by the next. Readers may see a mix
    meanwhile; `FactStore` is the table that switches at once.

    Sales that an update leaves alone are copied without a shuffle, and the others join them in files
    of their own. Once that has left many small files, a rewrite gathers its months' rows again.
    """

    def __init__(self, staged_export: DataFrame, out_dir: str):
        self.spark = staged_export.sparkSession
        self.path = f"{out_dir}/monthly_sales_fact"
        self._pending = f"{out_dir}/pending_months"
        baseline_columns = sale_month_label().alias(EXPORTED_MONTH), col(
            "revenue_total"
        ).alias(EXPORTED_REVENUE)
        initial_fact = build_fact_with_agents(staged_export).select(
            "*", *baseline_columns, sale_month_label()
        )
        self._schema = initial_fact.schema
        if not Folder(self.spark, self.path).is_complete():
            refresh_table(initial_fact, self.path, [MONTH])

    def read(self) -> DataFrame:
        """Read the stored fact table."""
        return self.spark.read.schema(self._schema).parquet(self.path)

    def merge(self, staged_updates: DataFrame) -> None:
        """Merge the updates, rewriting each month partition in which a sale is added, changed or moved out."""
        for name in Folder(self.spark, self._pending).complete_children():
            self._apply(f"{self._pending}/{name}")
        current_fact, old = self.read(), col("old")
        changes = find_changed_sales(
            bloom_semi_join(current_fact, staged_updates.select(KEY)), staged_updates
        )
        baseline_columns = old[EXPORTED_MONTH].alias(EXPORTED_MONTH), old[
            EXPORTED_REVENUE
        ].alias(EXPORTED_REVENUE)
        changes = materialize(
            changes.select(
                "*", *baseline_columns, sale_month_label(), old[MONTH].alias("left")
            ).drop("old")
        )
        # Safe to collect to the driver: there is at most one row per calendar month.
        affected_months = (
            changes.select(explode(array(MONTH, "left")).alias(MONTH))
            .dropna()
            .distinct()
        )
        if not (months := [month for (month,) in affected_months.collect()]):
            return

        pending_path = f"{self._pending}/{uuid.uuid4().hex}"
        pending_folder = Folder(self.spark, pending_path)
        pending_folder.create()
        partition_rows = current_fact.filter(col(MONTH).isin(months))
        changed_keys = changes.select(KEY)
        false_positives = bloom_semi_join(partition_rows, changed_keys).join(
            changed_keys, KEY, "left_anti"
        )
        repartitioned = repartition_for_write(
            false_positives.unionByName(changes.select(current_fact.columns)), [MONTH]
        )
        bloom_anti_join(partition_rows, changed_keys).unionByName(
            repartitioned
        ).write.parquet(f"{pending_path}/rows")
        affected_months.write.parquet(f"{pending_path}/months")
        pending_folder.mark_complete()
        self._apply(pending_path)
        pending_folder.discard()

    def restated_figures(self) -> DataFrame:
        """Return the months whose sales count or revenue differs from the original export."""

        def build_entry(
            month_column: str, revenue_column: str, is_old: bool, has_moved: Column
        ) -> Column:
            return build_struct(
                month_label=col(month_column),
                revenue=col(revenue_column),
                old=lit(is_old),
                moved=has_moved,
            )

        old_entry = build_entry(
            EXPORTED_MONTH, EXPORTED_REVENUE, True, col(EXPORTED_MONTH) != col(MONTH)
        )
        new_entry = build_entry(MONTH, "revenue_total", False, lit(False))
        is_old = col("old")
        old_revenue, new_revenue = (
            total(when(condition, col("revenue"))) for condition in (is_old, ~is_old)
        )
        monthly_totals = (
            self.read()
            .select(inline(array(old_entry, new_entry)))
            .filter(col(MONTH).isNotNull())
            .groupBy(MONTH)
            .agg(
                count_if(is_old).alias("old_sales"),
                count_if(~is_old).alias("new_sales"),
                old_revenue.alias("old_revenue"),
                new_revenue.alias("new_revenue"),
                (new_revenue - old_revenue).cast(TOTAL_TYPE).alias("revenue_change"),
                count_if("moved").alias("moved_out"),
            )
        )
        return monthly_totals.filter(
            (col("new_sales") != col("old_sales")) | (col("revenue_change") != 0)
        )

    def _apply(self, pending_path: str) -> None:
        applied_marker = Folder(self.spark, f"{pending_path}/applied")
        if not applied_marker.is_complete():
            pending_rows = self.spark.read.schema(self._schema).parquet(
                f"{pending_path}/rows"
            )
            affected_months = self.spark.read.parquet(f"{pending_path}/months")
            empty_months = affected_months.subtract(
                pending_rows.select(MONTH).distinct()
            )
            skip_compaction = not self._is_scattered(
                [month for (month,) in affected_months.collect()]
            )
            replace_partitions(
                pending_rows,
                self.path,
                MONTH,
                [month for (month,) in empty_months.collect()],
                skip_compaction,
            )
            applied_marker.mark_complete()

    def _is_scattered(self, months: list[str]) -> bool:
        folders = [
            Folder(self.spark, f"{self.path}/{MONTH}={month}") for month in months
        ]
        file_counts = [
            sum(name.startswith("part-") for name in folder.names())
            for folder in folders
        ]
        total_bytes = sum(
            folder.size() for folder, count in zip(folders, file_counts) if count
        )
        return (
            sum(file_counts)
            > SMALL_FILES_PER_MONTH * len(months) + total_bytes // SMALL_FILE_BYTES
        )
