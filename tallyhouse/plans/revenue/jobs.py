"""Revenue report jobs that run on the sales export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.mart.layers import load_credited, load_fact
from tallyhouse.plans.revenue import bookings, breakdowns, growth


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and month-over-month growth for each month with sales."""
    return growth.revenue_mom(load_fact(spark, data_dir, for_dating=True))


def revenue_mom_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and growth for each product, country, source and campaign."""
    return growth.revenue_mom_by_segment(load_fact(spark, data_dir, for_dating=True))


def revenue_calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar month, with MoM and YoY growth and the year-to-date total."""
    return growth.calendar_growth(load_fact(spark, data_dir, for_dating=True))


def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's monthly revenue change into volume and value-per-sale effects."""
    return growth.explain_revenue_change(load_fact(spark, data_dir, for_dating=True))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by source, with rolling totals and an anomaly score."""
    return growth.daily_revenue_trend(load_fact(spark, data_dir, for_dating=True))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue totals and subtotals by country, source and product."""
    return breakdowns.revenue_cube(load_credited(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each country and year."""
    return breakdowns.top_products_by_country(
        load_fact(spark, data_dir, for_dating=True)
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, discounts and refunds by campaign and channel."""
    return breakdowns.campaign_performance(load_fact(spark, data_dir))


def revenue_by_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in the Kyiv, UTC and New York time zones."""
    return breakdowns.revenue_by_time_zone(load_fact(spark, data_dir))


def order_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue by hour of the week, in New York time."""
    return breakdowns.order_hour_profile(load_fact(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each percentile of sales, largest sales first."""
    return breakdowns.revenue_concentration(load_fact(spark, data_dir))


def gross_to_net_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break monthly revenue down into list prices, discounts, charges, rebills and refunds."""
    return bookings.gross_to_net_waterfall(load_fact(spark, data_dir, for_dating=True))


def revenue_by_event_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by the month in which each charge, rebill or refund occurred."""
    return bookings.revenue_by_event_month(load_fact(spark, data_dir, for_dating=True))
