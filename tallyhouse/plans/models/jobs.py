"""Jobs that train each model on the export in a data directory and return its results.

The default cutoffs assume an export that runs through 2023. Sales before the cutoff are training
data; sales on or after it are scored and returned alongside their actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.mart.layers import load_credited, load_fact, load_fact_with_agents
from tallyhouse.plans.models import anomalies, forecast, rebills, risk, segments


def predict_refunds(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the refund probability of each sale on or after the cutoff."""
    return risk.predict_refunds(load_fact_with_agents(spark, data_dir), cutoff)


def predict_early_churn(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the 90-day churn probability of each subscription started on or after the cutoff."""
    return risk.predict_early_churn(load_fact_with_agents(spark, data_dir), cutoff)


def predict_rebill_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 7, 1)
) -> DataFrame:
    """Predict rebill revenue for sales too recent to have a complete rebill history."""
    return rebills.predict_rebills(load_fact(spark, data_dir), cutoff)


def forecast_daily_sales(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 12, 4)
) -> DataFrame:
    """Return forecast and actual sales and initial charges per source for the 28 days from the cutoff."""
    return forecast.forecast_daily_sales(
        load_fact(spark, data_dir, for_dating=True), cutoff
    )


def segment_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents with enough sales into four segments by sales behaviour."""
    return segments.segment_agents(load_credited(spark, data_dir))


def flag_unusual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sales by anomaly score and report the top contributing feature."""
    return anomalies.score_sale_anomalies(load_fact_with_agents(spark, data_dir))
