"""Chargeback rates by source and month, and refund rates by discount band."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lag, lit, when

from tallyhouse.functions.calendar import month_index
from tallyhouse.functions.expressions import case_when
from tallyhouse.functions.money import or_zero, ratio, total
from tallyhouse.plans.mart.fact import filter_dated_sales
from tallyhouse.plans.revenue.growth import sales_and_revenue_aggs

CHARGEBACK_LIMIT_PCT = 1
# Inclusive upper bound of each discount band, as a percentage of the list price.
DISCOUNT_BANDS = {
    "none": 0,
    "up_to_10": 10,
    "up_to_25": 25,
    "up_to_50": 50,
    "over_50": 100,
}


def chargeback_monitor(
    fact: DataFrame, limit_pct: int = CHARGEBACK_LIMIT_PCT
) -> DataFrame:
    """Return each source's monthly and rolling 3-month chargeback rates and its streak of months above the limit.

    A month without sales resets the streak.
    """
    month = col("month_no")
    sales = col("sales_count")
    chargebacks = col("chargebacks")
    month_window = Window.partitionBy("source").orderBy(month)
    rolling_window = month_window.rangeBetween(-2, 0)
    over_limit = chargebacks * 100 > sales * limit_pct
    continues_streak = (
        lag(when(over_limit, month)).over(month_window).eqNullSafe(month - 1)
    )
    streak_start = F.max(when(~col("continues_run"), month)).over(month_window)
    return (
        filter_dated_sales(fact)
        .groupBy("source", "sale_month")
        .agg(
            count("*").alias("sales_count"),
            count_if("has_chargeback").alias("chargebacks"),
        )
        .withColumn("month_no", month_index(col("sale_month")))
        .withColumn("continues_run", continues_streak)
        .withColumns(
            {
                "chargeback_rate": ratio(chargebacks, sales),
                "rate_3m": ratio(
                    F.sum(chargebacks).over(rolling_window),
                    F.sum(sales).over(rolling_window),
                ),
                "months_over_limit": when(
                    over_limit, month - streak_start + 1
                ).otherwise(0),
            }
        )
        .drop("month_no", "continues_run")
    )


def discount_band() -> Column:
    """Return a sale's `DISCOUNT_BANDS` key, or `unknown` for an invalid list price or out-of-range discount."""
    discount = or_zero("discount_amount")
    list_price = col("original_amount")
    band = case_when(
        (discount * 100 <= list_price * pct, name)
        for name, pct in DISCOUNT_BANDS.items()
    )
    return coalesce(when((list_price > 0) & (discount >= 0), band), lit("unknown"))


def discount_band_outcomes(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, rebills and refunds by product and discount band."""
    return fact.groupBy("product_code", discount_band().alias("discount_band")).agg(
        *sales_and_revenue_aggs(),
        ratio(total("revenue_total"), count("*")).alias("avg_revenue"),
        avg("number_of_rebills").alias("avg_rebills"),
        ratio(count_if("has_refund"), count("*")).alias("refund_rate"),
    )
