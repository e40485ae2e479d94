"""Refund and chargeback report jobs for the export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.mart.layers import load_fact
from tallyhouse.plans.refunds import rates, timing
from tallyhouse.sources.tables import read_sales_export


def refund_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, 90th percentile and maximum days from order to refund per product."""
    return timing.delay_distribution(
        timing.build_returned_sales_fact(read_sales_export(spark, data_dir))
    )


def refund_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative refund rate of each monthly order cohort for weeks 1 to 26."""
    return timing.cohort_curves(load_fact(spark, data_dir))


def chargeback_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's monthly chargeback rate and its consecutive months above one percent."""
    return rates.chargeback_monitor(load_fact(spark, data_dir, for_dating=True))


def discount_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, rebill and refund metrics by product and discount band."""
    return rates.discount_band_outcomes(load_fact(spark, data_dir))
