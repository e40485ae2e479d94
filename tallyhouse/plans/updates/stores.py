"""Tables maintained incrementally from deliveries, shared by batch and streaming jobs.

Merges use max and set union, so they are idempotent. Each report records the sales table version
that it reflects and refreshes from that table's change sets. A run interrupted at any point can
therefore be resumed without double counting.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.plans.agents.performance import (
    format_kpi_report,
    kpi_sum_inputs,
    rank_agents,
)
from tallyhouse.plans.mart import layers
from tallyhouse.plans.mart.fact import (
    AGENTS,
    FACT_COLUMNS,
    FACT_STATE_COLUMNS,
    REVENUE_COMPONENTS,
    SALE_TIME_COLUMNS,
    add_revenue,
    aggregate_by_sale,
    filter_dated_sales,
    build_fact_from_state,
)
from tallyhouse.plans.revenue.growth import add_mom_growth, format_mom_report
from tallyhouse.schema import AGENT, DELIVERY_COLUMNS, KEY, LINE_KEY, STAGED_COLUMNS
from tallyhouse.sources.keyed_table import CHANGED, CREATED, PREVIOUS, KeyedTable


def merge_sales(old: Column, new: Column, columns: Sequence[str]) -> list[Column]:
    """Merge two consolidated structs for a sale, taking the union of agents and the max of other columns."""

    def merge_column(name: str) -> Column:
        if name == AGENTS:
            return coalesce(
                sort_array(array_union(old[name], new[name])), old[name], new[name]
            )
        return greatest(old[name], new[name])

    return [merge_column(name).alias(name) for name in columns]


class SaleStore:
    """A keyed table holding the given consolidated columns for every ingested sale."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.columns = columns
        self.table = KeyedTable(spark, path, [KEY], derive=self._derive)

    def seed(self, staged_export: DataFrame) -> None:
        """Initialize from a full export unless already seeded."""
        if self.table.version is None:
            self.merge(staged_export)

    def merge(self, staged: DataFrame) -> None:
        """Upsert staged rows. The result is equivalent to a full rebuild from all rows ingested so far."""
        self.table.upsert(
            aggregate_by_sale(staged, self.columns),
            combine=lambda old, new: struct(
                *merge_sales(old, new, [KEY, *self.columns])
            ),
            keys=staged,
        )

    def _derive(self, sales: DataFrame) -> DataFrame:
        return sales


class FactStore(SaleStore):
    """The sales fact table. Agents are also stored as an array, since names may contain the comma delimiter."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, f"{out_dir}/current_{layers.FACT}", FACT_STATE_COLUMNS)

    def read(self) -> DataFrame:
        """Read the current fact table."""
        return self.table.read().select(*FACT_COLUMNS)

    def read_with_actions(self, since_version: int = 0) -> DataFrame:
        """Read the current fact table with each sale's `merge_action` relative to `since_version`."""
        action = when(col(CREATED) > since_version, "inserted").when(
            col(CHANGED) > since_version, "updated"
        )
        return self.table.read(stamps=True).select(
            *FACT_COLUMNS, action.otherwise("unchanged").alias("merge_action")
        )

    def _derive(self, sales: DataFrame) -> DataFrame:
        return build_fact_from_state(sales)


class ReportStore(ABC):
    """A report of additive measures, refreshed by subtracting changed sales' old values and adding the new ones."""

    name: str
    group: str
    sale_columns: Sequence[str]

    def __init__(self, spark: SparkSession, out_dir: str):
        self.sales = SaleStore(spark, f"{out_dir}/{self.name}_sales", self.sale_columns)
        self.table = KeyedTable(spark, f"{out_dir}/{self.name}", [self.group])

    def seed(self, staged_export: DataFrame) -> None:
        """Initialize from a full export unless already seeded."""
        self.sales.seed(staged_export)
        self._catch_up()

    def merge(self, staged: DataFrame) -> None:
        """Upsert staged rows and incrementally refresh the report."""
        self.sales.merge(staged)
        self._catch_up()

    @abstractmethod
    def _credit(self, sales: DataFrame) -> DataFrame:
        """Return one row per sale and group that the sale is attributed to."""

    @abstractmethod
    def _parts(self) -> dict[str, Column]:
        """Return the per-row expression to sum for each measure. Must include `sales_count`."""

    @abstractmethod
    def _complete(self, totals: DataFrame) -> DataFrame:
        """Add the report's derived columns to the aggregated totals."""

    def _catch_up(self) -> None:
        report_version = self.table.version
        sales_version = self.sales.table.version
        if report_version == sales_version:
            return
        if report_version is None:
            signed_rows = self.sales.table.read().withColumn("sign", lit(1))
        else:
            addition = struct(*self.sale_columns, lit(1).alias("sign"))
            previous_values = [
                col(PREVIOUS)[name].alias(name) for name in self.sale_columns
            ]
            retraction = when(
                col(PREVIOUS).isNotNull(),
                struct(*previous_values, lit(-1).alias("sign")),
            )
            signed_rows = self.sales.table.changes(report_version).select(
                inline(array_compact(array(addition, retraction)))
            )
        measures = self._parts()
        contributions = self._credit(add_revenue(signed_rows)).select(
            self.group,
            *[
                (measure * col("sign")).alias(name)
                for name, measure in measures.items()
            ],
        )
        if report_version is not None:
            contributions = contributions.unionByName(
                self.table.read().select(contributions.columns)
            )
        totals = contributions.groupBy(self.group).agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        self.table.replace(
            self._complete(totals.filter(col("sales_count") > 0)), sales_version
        )


class MonthlyRevenueStore(ReportStore):
    """The month-over-month revenue report. Months with no remaining sales are dropped."""

    name, group, sale_columns = (
        "revenue_mom",
        "sale_month",
        (*SALE_TIME_COLUMNS, *REVENUE_COMPONENTS),
    )

    def read(self) -> DataFrame:
        """Read the current report."""
        return format_mom_report(self.table.read())

    def _credit(self, sales: DataFrame) -> DataFrame:
        return filter_dated_sales(sales)

    def _parts(self) -> dict[str, Column]:
        return {"sales_count": lit(1), "revenue_total": col("revenue_total")}

    def _complete(self, totals: DataFrame) -> DataFrame:
        return add_mom_growth(
            totals.withColumn("revenue_total", col("revenue_total").cast(TOTAL_TYPE))
        )


class LeaderboardStore(ReportStore):
    """The agent leaderboard. A change to a sale applies to all its agents, even those not listed in the update."""

    name, group, sale_columns = (
        "agent_kpis",
        AGENT,
        (*REVENUE_COMPONENTS, "discount_amount", AGENTS),
    )

    def read(self) -> DataFrame:
        """Read the current leaderboard."""
        return format_kpi_report(self.table.read())

    def read_with_moves(self, since_version: int = 0) -> DataFrame:
        """Read the current leaderboard with each agent's revenue and rank at `since_version`, and the rank change."""
        previous_ranks = self.table.read(since_version).select(
            AGENT,
            col("total_revenue").alias("old_revenue"),
            col("revenue_rank").alias("old_rank"),
        )
        return (
            self.read()
            .join(previous_ranks, AGENT, "left")
            .withColumn("rank_gain", col("old_rank") - col("revenue_rank"))
        )

    def _credit(self, sales: DataFrame) -> DataFrame:
        return sales.withColumn(AGENT, explode(AGENTS))

    def _parts(self) -> dict[str, Column]:
        return kpi_sum_inputs()

    def _complete(self, totals: DataFrame) -> DataFrame:
        return rank_agents(totals)


class LatestRecordStore:
    """The latest record for each sale by `sent_at`. Unlike a max-based merge, this reflects downward corrections.

    A second table holds the deduplicated delivery lines, and records are updated only from lines that
    are new to it. Duplicate lines and replayed batches therefore do not increase `records_seen`.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.lines = KeyedTable(spark, f"{out_dir}/delivered_lines", LINE_KEY)
        self.table = KeyedTable(spark, f"{out_dir}/latest_records", [KEY])

    def read(self) -> DataFrame:
        """Read the latest record for each sale."""
        return self.table.read()

    def merge(self, staged_updates: DataFrame) -> None:
        """Deduplicate a batch of staged updates and upsert the latest record for each sale."""
        self.lines.upsert(staged_updates.distinct(), keys=staged_updates)
        processed_version = self.table.version
        new_lines = (
            self.lines.read()
            if processed_version is None
            else self.lines.changes(after=processed_version)
        )
        record = struct(
            *[name for name in (*STAGED_COLUMNS, *DELIVERY_COLUMNS) if name != KEY]
        )
        latest_records = (
            new_lines.select(KEY, record.alias("record"))
            .groupBy(KEY)
            .agg(
                max_by("record", _record_sort_key(col("record"))).alias("record"),
                count("*").alias("records_seen"),
            )
        )
        self.table.upsert(
            latest_records.select(KEY, "record.*", "records_seen"),
            _keep_latest_record,
            new_lines,
            self.lines.version,
        )


def _record_sort_key(record: Column) -> Column:
    return struct(*[record[name].alias(name) for name in ("sent_at", *LINE_KEY)])


def _keep_latest_record(stored: Column, incoming: Column) -> Column:
    latest = when(
        _record_sort_key(incoming) > _record_sort_key(stored), incoming
    ).otherwise(stored)
    return latest.withField(
        "records_seen", stored["records_seen"] + incoming["records_seen"]
    )
