"""Export the three standard reports as CSV."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.ranking import add_rank
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.agents.discounts import high_discount_agents
from tallyhouse.plans.agents.performance import agent_kpis
from tallyhouse.plans.mart.fact import SALE_TIME_COLUMNS, build_credited_sales
from tallyhouse.plans.revenue.growth import revenue_mom
from tallyhouse.schema import AGENT
from tallyhouse.sources.report_files import export_csv, read_exported_csv


class ReportSpec(NamedTuple):
    """A report definition: its transformation of the credited sales, CSV schema and headline metric column."""

    compute: Callable[[DataFrame], DataFrame]
    schema: str
    headline: str


REPORTS = {
    "revenue_mom": ReportSpec(
        lambda credited: revenue_mom(credited.filter(col("agent_no") == 1)),
        "month_kyiv timestamp_ntz, revenue_total decimal(30,4), prev_rev decimal(30,4), mom_growth_pct double",
        "revenue_total",
    ),
    "agent_kpis": ReportSpec(
        agent_kpis,
        "sales_agent_name string, sales_count bigint, total_revenue decimal(30,4), "
        "avg_revenue_per_sale double, avg_discount_per_sale double, revenue_rank bigint",
        "total_revenue",
    ),
    "high_discount_agents": ReportSpec(
        high_discount_agents,
        "sales_agent_name string, avg_discount double, global_avg_discount double, diff_vs_global double",
        "diff_vs_global",
    ),
}


def export_reports(staged: DataFrame, out_dir: str) -> None:
    """Write each report to `out_dir/<report>`, preserving row order. Sales are consolidated once and reused."""
    input_columns = (
        AGENT,
        "agent_no",
        "staged_rows",
        *SALE_TIME_COLUMNS,
        "revenue_total",
        "discount_amount",
    )
    credited = materialize(build_credited_sales(staged).select(*input_columns))
    for name, report in REPORTS.items():
        export_csv(report.compute(credited), f"{out_dir}/{name}")


def summarize_exported_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per exported record with its position, first field, headline metric and null count."""

    def summarize(name: str, report: ReportSpec) -> DataFrame:
        records = read_exported_csv(spark, f"{out_dir}/{name}", report.schema)
        return records.select(
            lit(name).alias("report"),
            "file_order",
            col(records.columns[0]).cast("string").alias("label"),
            col(report.headline).cast("double").alias("headline"),
            sum(col(field).isNull().cast("int") for field in records.columns).alias(
                "empty_fields"
            ),
        )

    summaries = reduce(
        DataFrame.unionByName,
        [summarize(name, report) for name, report in REPORTS.items()],
    )
    numbered = add_rank(summaries, ["file_order"], "record_no", by=["report"])
    return numbered.select("report", "record_no", "label", "headline", "empty_fields")
