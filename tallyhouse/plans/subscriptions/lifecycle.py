"""Subscription retention, activity, recurring revenue and survival metrics.

The reports never explode a subscription into daily or monthly rows. They aggregate starts and ends
by date and take cumulative sums, so window sizes are bounded by the number of calendar periods. The
horizon is the latest start date, and the export is assumed to be complete up to that date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    datediff,
    exp,
    inline,
    least,
    lit,
    log1p,
    when,
)

from tallyhouse.functions.calendar import month_index, month_start
from tallyhouse.functions.expressions import build_struct
from tallyhouse.functions.money import TOTAL_TYPE, ratio, rounded_share, sum_where
from tallyhouse.operators.aggregates import fill_calendar
from tallyhouse.operators.reuse import filter_without_pushdown, materialize


def filter_valid_subscriptions(fact: DataFrame) -> DataFrame:
    """Keep sales whose subscription has a start date and does not end before it, adding `start_date` and `end_date`."""
    start = col("subscription_start_ts_kyiv").cast("date")
    end = col("subscription_end_ts_kyiv").cast("date")
    is_valid = start.isNotNull() & (end.isNull() | (end >= start))
    return fact.filter(is_valid).withColumns({"start_date": start, "end_date": end})


def monthly_fee() -> Column:
    """Return the average rebill amount, or null unless both the rebill count and total are positive."""
    rebill_amount = col("total_rebill_amount")
    rebill_count = col("number_of_rebills")
    return when(
        (rebill_amount > 0) & (rebill_count > 0),
        rounded_share(rebill_amount, rebill_count),
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Return the share of each start-month cohort that is still active at each month end."""
    cohorts = filter_valid_subscriptions(fact).withColumn(
        "cohort_month", month_start(col("start_date"))
    )
    cohort_size = F.sum("started").over(
        Window.partitionBy("cohort_month").orderBy("period")
    )
    return _roll_forward(cohorts, "MONTH", lit(1), by=["cohort_month"]).select(
        "cohort_month",
        (month_index(col("period")) - month_index(col("cohort_month"))).alias(
            "age_months"
        ),
        cohort_size.alias("cohort_size"),
        col("running").alias("retained"),
        ratio("running", cohort_size).alias("retention_rate"),
    )


def count_daily_active_subscriptions(fact: DataFrame) -> DataFrame:
    """Count started, ended and active subscriptions per product and day, from the product's first start date."""
    daily_counts = _roll_forward(
        filter_valid_subscriptions(fact), "DAY", lit(1), by=["product_code"]
    )
    return daily_counts.withColumnsRenamed(
        {"period": "calendar_date", "running": "active"}
    )


def recurring_revenue_movement(fact: DataFrame) -> DataFrame:
    """Return each month's MRR movement from opening to closing, for subscriptions with a `monthly_fee`."""
    paid_subscriptions = filter_without_pushdown(
        filter_valid_subscriptions(fact).withColumn("fee", monthly_fee()),
        col("fee").isNotNull(),
    )
    opening_mrr = col("running") - col("started") + col("ended")
    return _roll_forward(paid_subscriptions, "MONTH", col("fee")).select(
        col("period").alias("report_month"),
        opening_mrr.cast(TOTAL_TYPE).alias("opening_mrr"),
        col("started").cast(TOTAL_TYPE).alias("new_mrr"),
        col("ended").cast(TOTAL_TYPE).alias("lost_mrr"),
        col("running").cast(TOTAL_TYPE).alias("closing_mrr"),
        ratio("ended", opening_mrr).alias("churn_rate"),
    )


def compute_survival_curves(fact: DataFrame) -> DataFrame:
    """Compute each product's Kaplan-Meier curve at every age, in days, that has a cancellation.

    Subscriptions still active at the horizon are right-censored at their age on that date.
    """
    interval_counts = materialize(
        filter_valid_subscriptions(fact)
        .groupBy("product_code", "start_date", "end_date")
        .count()
    )
    age_window = Window.partitionBy("product_code").orderBy("age_days")
    exits = col("leaving")
    cancelled = col("cancelled")
    at_risk = col("at_risk")
    product_total = F.sum(exits).over(
        age_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # If every at-risk subscription is cancelled, none remain, so a zero factor can only occur in the last row.
    survival = when(cancelled == at_risk, 0.0).otherwise(
        exp(F.sum(log1p(-cancelled / at_risk)).over(age_window))
    )
    return (
        interval_counts.withColumn(
            "horizon", interval_counts.select(F.max("start_date")).scalar()
        )
        .groupBy(
            "product_code",
            datediff(least("end_date", "horizon"), "start_date").alias("age_days"),
        )
        .agg(
            F.sum("count").alias("leaving"),
            F.sum(when(col("end_date") <= col("horizon"), col("count"))).alias(
                "cancelled"
            ),
        )
        .withColumn("at_risk", product_total - F.sum(exits).over(age_window) + exits)
        .filter(cancelled > 0)
        .select(
            "product_code", "age_days", at_risk, cancelled, survival.alias("survival")
        )
    )


def _roll_forward(
    subscriptions: DataFrame, unit: str, weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Sum `weight` into `started`, `ended` and a `running` balance per group and `period`, up to the horizon."""

    def build_event(date_column: str, is_start: bool) -> Column:
        period = month_start(col(date_column)) if unit == "MONTH" else col(date_column)
        return build_struct(period=period, is_start=lit(is_start))

    events = array(
        build_event("start_date", is_start=True),
        build_event("end_date", is_start=False),
    )
    period_totals = materialize(
        subscriptions.select(*by, weight.alias("weight"), inline(events))
        .filter(col("period").isNotNull())
        .groupBy(*by, "period")
        .agg(
            sum_where(col("is_start"), col("weight")).alias("started"),
            sum_where(~col("is_start"), col("weight")).alias("ended"),
            bool_or("is_start").alias("has_start"),
        )
    )
    horizon = period_totals.filter("has_start").select(F.max("period")).scalar()
    running_balance = F.sum(col("started") - col("ended")).over(
        Window.partitionBy(*by).orderBy("period")
    )
    return fill_calendar(
        period_totals.drop("has_start"), "period", unit, by, horizon
    ).withColumn("running", running_balance)
