"""Subscription report jobs that run on the sales export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.mart.fact import consolidate_sales
from tallyhouse.plans.mart.layers import load_fact, load_staged
from tallyhouse.plans.subscriptions import billing, lifecycle


def subscription_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly subscription retention for each start-month cohort."""
    return lifecycle.cohort_retention(load_fact(spark, data_dir))


def active_subscriptions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of started, ended and active subscriptions by product."""
    return lifecycle.count_daily_active_subscriptions(load_fact(spark, data_dir))


def recurring_revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening, new, churned and closing monthly recurring revenue (MRR) by month."""
    return lifecycle.recurring_revenue_movement(load_fact(spark, data_dir))


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival probabilities by product and subscription age."""
    return lifecycle.compute_survival_curves(load_fact(spark, data_dir))


def overdue_rebills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active subscriptions with overdue rebills and their estimated unbilled amounts."""
    return billing.overdue_rebills(consolidate_sales(load_staged(spark, data_dir)))
