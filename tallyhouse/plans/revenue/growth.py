"""Revenue growth and trends over time.

Sales are pre-aggregated by month or day, so window sizes are bounded by the number of periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lag,
    lead,
    lit,
    size,
    sqrt,
    try_divide,
    unix_date,
    when,
    year,
)

from tallyhouse.functions.money import (
    TOTAL_TYPE,
    growth_pct,
    or_zero,
    rounded_share,
    total,
)
from tallyhouse.operators.aggregates import add_period_growth, fill_calendar
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.mart.fact import filter_dated_sales

SEGMENT_DIMENSIONS = ("product_name", "country", "source", "campaign_name")
BASELINE_DAYS = 28


def sales_and_revenue_aggs() -> tuple[Column, Column]:
    """Return aggregate expressions for `sales_count` and the exact `revenue_total`."""
    return count("*").alias("sales_count"), total("revenue_total").alias(
        "revenue_total"
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate sales and revenue for each `sale_month` with at least one sale."""
    return filter_dated_sales(fact).groupBy("sale_month").agg(*sales_and_revenue_aggs())


def add_mom_growth(monthly: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add `prev_rev`, from the most recent earlier month with sales, and `mom_growth_pct`."""
    return add_period_growth(
        monthly, "sale_month", "revenue_total", "prev_rev", "mom_growth_pct", by
    )


def format_mom_report(growth: DataFrame) -> DataFrame:
    """Select the month-over-month report columns and sort by month."""
    month = col("sale_month").cast("timestamp_ntz").alias("month_kyiv")
    return growth.select(month, "revenue_total", "prev_rev", "mom_growth_pct").orderBy(
        "month_kyiv"
    )


def revenue_mom(fact: DataFrame) -> DataFrame:
    """Return monthly net revenue and its growth over the previous month with sales.

    Undated sales are excluded. Growth is null when the previous revenue is zero, and its sign is
    inverted when the previous revenue is negative.
    """
    return format_mom_report(add_mom_growth(monthly_revenue(fact)))


def revenue_mom_by_segment(fact: DataFrame) -> DataFrame:
    """Compute month-over-month growth for every value of each of the `SEGMENT_DIMENSIONS` in one pass."""
    unpivoted = filter_dated_sales(fact).unpivot(
        ["sale_month", "revenue_total"], SEGMENT_DIMENSIONS, "dimension", "segment"
    )
    monthly = unpivoted.groupBy("dimension", "segment", "sale_month").agg(
        total("revenue_total").alias("revenue_total")
    )
    return add_mom_growth(monthly, by=("dimension", "segment"))


def calendar_growth(fact: DataFrame) -> DataFrame:
    """Return MoM growth, YoY growth and YTD revenue for every calendar month from the first sale to the last."""
    revenue = col("revenue_total").cast(TOTAL_TYPE)
    month_window = Window.orderBy("sale_month")
    ytd_window = Window.partitionBy(year("sale_month")).orderBy("sale_month")
    return fill_calendar(monthly_revenue(fact), "sale_month", "MONTH").withColumns(
        {
            "revenue_total": revenue,
            "mom_growth_pct": growth_pct(revenue, lag(revenue, 1).over(month_window)),
            "yoy_growth_pct": growth_pct(revenue, lag(revenue, 12).over(month_window)),
            "ytd_revenue": F.sum(revenue).over(ytd_window).cast(TOTAL_TYPE),
        }
    )


def explain_revenue_change(fact: DataFrame) -> DataFrame:
    """Decompose each product's revenue change since the previous month with sales into volume and value effects.

    `volume_effect` is the change in sales count times the product's previous revenue per sale; a new
    product's revenue is attributed entirely to volume. `value_effect` is the residual.
    """
    monthly = materialize(
        filter_dated_sales(fact)
        .groupBy("sale_month", "product_code")
        .agg(*sales_and_revenue_aggs())
    )
    month_window = Window.orderBy("sale_month")
    adjacent_months = (
        monthly.select("sale_month")
        .distinct()
        .withColumns(
            {
                "earlier": lag("sale_month").over(month_window),
                "later": lead("sale_month").over(month_window),
            }
        )
    )
    with_adjacent_months = monthly.join(adjacent_months, "sale_month")
    current = with_adjacent_months.filter(col("earlier").isNotNull()).select(
        monthly.columns
    )
    previous = with_adjacent_months.filter(col("later").isNotNull()).select(
        col("later").alias("sale_month"),
        "product_code",
        col("sales_count").alias("prev_sales_count"),
        col("revenue_total").alias("prev_revenue"),
    )
    sales = or_zero("sales_count")
    prev_sales = or_zero("prev_sales_count")
    revenue_change = (or_zero("revenue_total") - or_zero("prev_revenue")).cast(
        TOTAL_TYPE
    )
    volume_effect = rounded_share(
        (sales - prev_sales) * col("prev_revenue"), prev_sales
    )
    return (
        current.join(previous, ["sale_month", "product_code"], "full")
        .select(
            "sale_month",
            "product_code",
            sales.alias("sales_count"),
            prev_sales.alias("prev_sales_count"),
            revenue_change.alias("revenue_change"),
            when(prev_sales > 0, volume_effect)
            .otherwise(revenue_change)
            .alias("volume_effect"),
        )
        .withColumn(
            "value_effect",
            (col("revenue_change") - col("volume_effect")).cast(TOTAL_TYPE),
        )
    )


def daily_revenue_trend(fact: DataFrame) -> DataFrame:
    """Return trailing 7- and 28-day revenue and a `z_score` for each source and day with sales.

    The z-score compares each day with the preceding 28 calendar days, treating days without sales as zero.
    It is null if that baseline has zero variance.
    """
    day_window = Window.partitionBy("source").orderBy("day_no")

    def rolling_revenue(start: int, end: int) -> Column:
        return or_zero(
            F.sum("revenue_total").over(day_window.rangeBetween(start, end))
        ).cast(TOTAL_TYPE)

    def scaled_deviation(revenue: Column) -> Column:
        # Scaling by the number of days keeps the deviation from the mean exact, so constant revenue gives 0.
        return (revenue * BASELINE_DAYS - col("baseline_total")).cast("double")

    missing_day_squares = (BASELINE_DAYS - size("baseline")) * scaled_deviation(
        lit(0)
    ) ** 2
    sum_squares = aggregate(
        "baseline", missing_day_squares, lambda acc, x: acc + scaled_deviation(x) ** 2
    )
    return (
        filter_dated_sales(fact)
        .groupBy("source", "sale_date")
        .agg(*sales_and_revenue_aggs())
        .withColumn("day_no", unix_date("sale_date"))
        .withColumns(
            {
                "revenue_7d": rolling_revenue(-6, 0),
                "revenue_28d": rolling_revenue(-27, 0),
                "baseline_total": rolling_revenue(-BASELINE_DAYS, -1),
                "baseline": collect_list("revenue_total").over(
                    day_window.rangeBetween(-BASELINE_DAYS, -1)
                ),
            }
        )
        .withColumn(
            "z_score",
            try_divide(
                scaled_deviation(col("revenue_total")),
                sqrt(sum_squares / (BASELINE_DAYS - 1)),
            ),
        )
        .drop("day_no", "baseline_total", "baseline")
    )
