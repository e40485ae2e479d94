"""Forecast each source's daily sales and initial charges.

A source's baseline level is its average over the last eight weeks. The weekday pattern and seasonal
lift are pooled across all sources, because small sources are too noisy on their own. The forecast
targets the daily median, which minimises absolute error and, for a small source, lies below
the mean.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    try_divide,
)

from tallyhouse.functions.money import TOTAL_TYPE, or_zero, sum_where, total
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.mart.fact import filter_dated_sales

LEVEL_WEEKS = 8
# Exactly 52 weeks, so weekdays align year over year.
YEAR_DAYS = 364
# Pseudo-count of sales used to smooth each estimate towards its prior.
PRIOR_SALES = 100
# Daily mean charges are capped (winsorised) at this quantile.
CHARGE_CAP_QUANTILE = 0.99


def forecast_daily_sales(
    fact: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily forecasts and actuals over the horizon for each source with a sale before `start`."""
    daily = materialize(
        filter_dated_sales(fact)
        .groupBy("source", "sale_date", datediff("sale_date", lit(start)).alias("day"))
        .agg(count("*").alias("sales"), total("total_amount").alias("charged"))
    )
    day, sales = col("day"), col("sales")
    history = daily.filter(day < 0)
    last_year = _with_capped_charges(history.filter(day >= -YEAR_DAYS))

    levels = history.groupBy("source").agg(
        _sum_sales_where(day >= -7 * LEVEL_WEEKS).alias("recent_sales")
    )
    charges = last_year.groupBy("source").agg(
        F.sum(sales).alias("year_sales"), F.sum("capped").alias("year_charged")
    )
    company = col("company")
    weekday_share = company["weekday_shares"][(day % 7).cast("int")]
    expected_sales = col("recent_sales") / LEVEL_WEEKS * weekday_share * col("lift")
    smoothed_charge = (or_zero("year_charged") + PRIOR_SALES * company["charge"]) / (
        or_zero("year_sales") + PRIOR_SALES
    )
    return (
        levels.join(charges, "source", "left")
        .withColumns(
            {
                "company": _compute_company_profile(last_year).scalar(),
                "lift": _seasonal_lift(history, horizon_days).scalar(),
            }
        )
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(daily, ["source", "day"], "left")
        .select(
            "source",
            date_add(lit(start), day).alias("forecast_date"),
            or_zero(sales).alias("actual_sales"),
            or_zero("charged").cast(TOTAL_TYPE).alias("actual_charged"),
            _approx_gamma_median(expected_sales, expected_sales).alias(
                "forecast_sales"
            ),
            _approx_gamma_median(
                expected_sales * smoothed_charge, expected_sales / company["dispersion"]
            ).alias("forecast_charged"),
        )
    )


def _sum_sales_where(condition: Column) -> Column:
    return sum_where(condition, col("sales"))


def _with_capped_charges(daily: DataFrame) -> DataFrame:
    charged = greatest(col("charged").cast("double"), lit(0.0))
    charge_cap = daily.select(
        percentile_approx(charged / col("sales"), CHARGE_CAP_QUANTILE)
    ).scalar()
    return daily.withColumn("capped", least(charged, charge_cap * col("sales")))


def _compute_company_profile(daily: DataFrame) -> DataFrame:
    """Return a single struct of weekday sales shares, mean `charge` and charge `dispersion` (E[X^2] / E[X]^2)."""
    sales = col("sales")
    capped = col("capped")
    total_sales = or_zero(F.sum("sales"))
    shares = [
        (_sum_sales_where(pmod("day", 7) == weekday) + 1) / (total_sales + 7)
        for weekday in range(7)
    ]
    mean_charge = try_divide(F.sum(capped), total_sales)
    variance = try_divide(
        F.sum(capped * capped / sales) - total_sales * mean_charge * mean_charge,
        count("*"),
    )
    dispersion = 1 + greatest(try_divide(variance, mean_charge * mean_charge), lit(0.0))
    return daily.select(
        struct(
            array(*shares).alias("weekday_shares"),
            mean_charge.alias("charge"),
            dispersion.alias("dispersion"),
        )
    )


def _seasonal_lift(history: DataFrame, horizon_days: int) -> DataFrame:
    """Return the scalar ratio of horizon to baseline sales rates, over past years that cover the baseline weeks."""
    level_days = 7 * LEVEL_WEEKS
    shifted_day = col("day") + level_days
    day_of_year = pmod(shifted_day, YEAR_DAYS) - level_days
    years = (
        history.filter(shifted_day < 0)
        .groupBy(floor(shifted_day / YEAR_DAYS))
        .agg(
            _sum_sales_where(day_of_year < 0).alias("before"),
            _sum_sales_where(day_of_year.between(0, horizon_days - 1)).alias("during"),
            F.min(day_of_year).alias("first_day"),
        )
        .filter(col("first_day") < 7 - level_days)
    )
    baseline_sales = or_zero(F.sum("before")) * horizon_days / level_days
    return years.select(
        (or_zero(F.sum("during")) + PRIOR_SALES) / (baseline_sales + PRIOR_SALES)
    )


def _approx_gamma_median(mean: Column, shape: Column) -> Column:
    """Return the Wilson-Hilferty approximation of a gamma distribution's median, or zero for a zero mean."""
    return greatest(mean * (1 - try_divide(lit(1.0), 9 * shape)) ** 3, lit(0.0))
