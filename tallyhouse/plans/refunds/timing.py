"""Time-to-refund metrics. Refunds are identified by their dates, regardless of the refund flag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, sequence, when

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.money import ratio, sum_where, total
from tallyhouse.operators.ranking import quantile
from tallyhouse.operators.reuse import bloom_semi_join
from tallyhouse.plans.mart.fact import consolidate_sales, sales_fact
from tallyhouse.plans.mart.staging import stage_sales
from tallyhouse.schema import KEY, RETURN_DATE

QUICK_REFUND_DAYS = 14
CURVE_WEEKS = 26


def build_returned_sales_fact(raw: DataFrame) -> DataFrame:
    """Build fact rows for sales with a return timestamp. Returns are rare, so most rows are dropped before staging."""
    candidates = bloom_semi_join(raw, raw.filter(col(RETURN_DATE) != "").select(KEY))
    return sales_fact(consolidate_sales(stage_sales(candidates))).filter(
        col("return_ts_kyiv").isNotNull()
    )


def delay_distribution(fact: DataFrame) -> DataFrame:
    """Return the mean, exact median, 90th percentile and maximum refund delay per product.

    Refunds dated before their order are counted but excluded from the statistics. Sales are
    pre-aggregated by delay, so the window size is bounded by the number of distinct days.
    """
    days = col("days_to_refund")
    sales_count = col("count")
    valid_delay = when(days >= 0, days)
    refund_count = when(days >= 0, sales_count)
    window = Window.partitionBy("product_name")
    return (
        fact.filter(days.isNotNull())
        .groupBy("product_name", days)
        .count()
        .withColumns(
            {
                "rows_through": F.sum(refund_count).over(window.orderBy(days)),
                "group_rows": F.sum(refund_count).over(window),
            }
        )
        .groupBy("product_name")
        .agg(
            sum_where(days < 0, sales_count).alias("negative_delays"),
            sum_where(days >= 0, sales_count).alias("refunds"),
            sum_where(valid_delay <= QUICK_REFUND_DAYS, sales_count).alias(
                f"within_{QUICK_REFUND_DAYS}_days"
            ),
            (F.sum(valid_delay * sales_count) / F.sum(refund_count)).alias("avg_days"),
            quantile("days_to_refund", 1, 2).alias("median_days"),
            quantile("days_to_refund", 9, 10).alias("p90_days"),
            F.max(valid_delay).alias("max_days"),
        )
    )


def cohort_curves(fact: DataFrame, num_weeks: int = CURVE_WEEKS) -> DataFrame:
    """Return cumulative refunds per monthly order cohort for each of the first `num_weeks` weeks after ordering."""
    days = col("days_to_refund")
    refund_week = when((days >= 0) & (days < 7 * num_weeks), floor(days / 7) + 1)
    is_refunded = col("refund_week") <= col("week_no")
    return (
        fact.filter(col("order_ts_kyiv").isNotNull())
        .groupBy(
            month_start(col("order_ts_kyiv")).alias("order_month"),
            refund_week.alias("refund_week"),
        )
        .agg(count("*").alias("sales"), total("returned_amount").alias("returned"))
        .withColumn("week_no", explode(sequence(lit(1), lit(num_weeks))))
        .groupBy("order_month", "week_no")
        .agg(
            F.sum("sales").alias("cohort_sales"),
            sum_where(is_refunded, col("sales")).alias("refunded_sales"),
            total(when(is_refunded, col("returned"))).alias("returned_total"),
        )
        .withColumn("refunded_share", ratio("refunded_sales", "cohort_sales"))
    )
