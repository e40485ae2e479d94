"""Evaluate the models on held-out sales and check that they handle degenerate training data."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, weekday, when

from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.mart.fact import (
    build_credited_sales,
    build_fact_with_agents,
    sale_time,
)
from tallyhouse.plans.mart.layers import load_fact_with_agents
from tallyhouse.plans.mart.staging import stage_sales
from tallyhouse.plans.models import anomalies, forecast, jobs, rebills, risk, segments
from tallyhouse.schema import KEY
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_df, sale

NEW_YEAR = date(2023, 1, 1)
MIDYEAR = date(2022, 7, 1)
LAST_FOUR_WEEKS = date(2023, 12, 4)


@pytest.fixture(scope="module")
def fact(spark, medium_dir) -> DataFrame:
    return materialize(load_fact_with_agents(spark, medium_dir))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def nullify_columns_where(fact: DataFrame, condition, *columns: str) -> DataFrame:
    return fact.withColumns(
        {name: when(condition, None).otherwise(col(name)) for name in columns}
    )


def test_refund_model_auc_and_calibration_on_holdout(fact):
    scored = to_pandas(risk.predict_refunds(fact, NEW_YEAR).dropna())
    assert len(scored) >= 3000
    assert compute_roc_auc(scored.has_refund, scored.refund_probability) >= 0.70
    assert scored.refund_probability.mean() == pytest.approx(
        scored.has_refund.mean(), abs=0.02
    )


def test_churn_model_auc_and_calibration_on_mature_subscriptions(fact):
    mature_subscriptions = fact.where(
        col("subscription_start_ts_kyiv").cast("date") < date(2023, 10, 1)
    )
    scored = to_pandas(
        risk.predict_early_churn(fact, NEW_YEAR).join(
            mature_subscriptions, KEY, "left_semi"
        )
    )
    assert len(scored) >= 1500
    assert compute_roc_auc(scored.ended_early, scored.churn_probability) >= 0.68
    assert scored.churn_probability.mean() == pytest.approx(
        scored.ended_early.mean(), abs=0.03
    )


def test_rebill_predictions_beat_median_baseline(fact):
    order_date = col("order_ts_kyiv").cast("date")
    median = (
        fact.where(order_date < MIDYEAR)
        .select(F.median("revenue_rebills_only"))
        .first()[0]
    )
    scored = to_pandas(
        rebills.predict_rebills(fact, MIDYEAR).join(
            fact.where(order_date < NEW_YEAR), KEY, "left_semi"
        )
    )
    actual = scored.revenue_rebills_only.astype(float)
    assert (actual - scored.predicted_rebills).abs().mean() <= 0.85 * (
        actual - median
    ).abs().mean()


def test_forecast_beats_seasonal_naive_baseline(fact):
    days_before = datediff(lit(LAST_FOUR_WEEKS), sale_time())
    last_week = fact.where(days_before.between(1, 7)).groupBy(
        "source", weekday(sale_time()).alias("weekday")
    )
    baseline = last_week.agg(
        count("*").alias("repeated_sales"),
        F.sum("total_amount").alias("repeated_charged"),
    )
    daily_forecast = forecast.forecast_daily_sales(fact, LAST_FOUR_WEEKS).withColumn(
        "weekday", weekday("forecast_date")
    )
    scored = to_pandas(
        daily_forecast.join(baseline, ["source", "weekday"], "left").fillna(0)
    )
    assert set(scored.groupby("source").size()) == {28}
    for measure in ("sales", "charged"):
        actual, predicted, naive = (
            scored[f"{kind}_{measure}"].astype(float)
            for kind in ("actual", "forecast", "repeated")
        )
        assert (actual - predicted).abs().sum() < 0.8 * (actual - naive).abs().sum()


@pytest.mark.parametrize("predict", [risk.predict_refunds, rebills.predict_rebills])
def test_predictions_have_no_target_leakage(fact, predict):
    outcome_columns = (
        "has_refund",
        "has_chargeback",
        "returned_amount",
        "number_of_rebills",
        "total_rebill_amount",
    )
    is_holdout = col("order_ts_kyiv").cast("date") >= NEW_YEAR
    masked = nullify_columns_where(
        fact,
        is_holdout,
        *outcome_columns,
        "revenue_total",
        "revenue_rebills_only",
        "subscription_end_ts_kyiv",
    )
    assert_same_rows(
        *[
            predict(sales, NEW_YEAR).drop("has_refund", "revenue_rebills_only")
            for sales in (fact, masked)
        ]
    )


def test_forecast_has_no_lookahead_leakage(fact):
    history = fact.where(sale_time().cast("date") < LAST_FOUR_WEEKS)
    results = [
        forecast.forecast_daily_sales(sales, LAST_FOUR_WEEKS)
        for sales in (fact, history)
    ]
    assert_same_rows(
        *[result.drop("actual_sales", "actual_charged") for result in results]
    )


@pytest.mark.parametrize(
    "job, columns, highest",
    [
        (jobs.predict_refunds, ["refund_probability"], 1),
        (jobs.predict_early_churn, ["churn_probability"], 1),
        (jobs.predict_rebill_revenue, ["predicted_rebills"], 1e300),
        (jobs.forecast_daily_sales, ["forecast_sales", "forecast_charged"], 1e300),
    ],
)
@pytest.mark.parametrize(
    "cutoff", [date(2022, 1, 2), NEW_YEAR], ids=["hardly any history", "wild history"]
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, awkward_dir, job, columns, highest, cutoff
):
    predictions = collect_rows(job(spark, awkward_dir, cutoff), *columns)
    assert predictions and all(
        0 <= value <= highest for row in predictions for value in row
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_refunds,
        jobs.predict_rebill_revenue,
        jobs.forecast_daily_sales,
        jobs.segment_agents,
        jobs.flag_unusual_sales,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_segments_are_compact_and_numbered_by_discount(spark, medium_dir):
    agents = to_pandas(jobs.segment_agents(spark, medium_dir))
    points = agents[list(segments.FEATURE_COLUMNS)] / agents[
        list(segments.FEATURE_COLUMNS)
    ].std(ddof=0)
    centroids = points.groupby(agents.segment_no).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.avg_discount.is_monotonic_increasing
    )
    assert np.mean(distances.argmin(axis=1) + 1 == agents.segment_no) >= 0.99
    assert (
        distances.min(axis=1).sum()
        <= 0.45 * ((points - points.mean()) ** 2).values.sum()
    )


@pytest.mark.parametrize(
    "discounts, numbers",
    [
        ([5, 5], [1, 1]),
        ([9, 5, 5], [2, 1, 1]),
        ([1] * 20 + [2, 1000, 10**9], [1] * 20 + [2, 3, 4]),
    ],
    ids=["all alike", "two styles", "an outlier beside a crowd"],
)
def test_segment_count_matches_distinct_agent_profiles(spark, discounts, numbers):
    rows = [
        sale(
            f"{agent}-{number}",
            sales_agent_name=f"{agent:02}",
            discount_amount=str(discount),
        )
        for agent, discount in enumerate(discounts)
        for number in range(segments.MIN_SALES)
    ]
    agents = segments.segment_agents(
        build_credited_sales(stage_sales(make_df(spark, "sales_export", rows)))
    )
    assert [
        row.segment_no for row in agents.orderBy("sales_agent_name").collect()
    ] == numbers


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    rng = random.Random(4)

    def make_sale(
        reference_id: str,
        product: str = "basic",
        price: int = 100,
        discount: int = 0,
        **overrides: str,
    ) -> dict:
        defaults = {
            "product_code": product,
            "sales_agent_name": f"{product} desk",
            "order_date_kyiv": str(NEW_YEAR + timedelta(rng.randrange(365))),
            "original_amount": str(price),
            "discount_amount": str(discount),
            "total_amount": str(price - discount),
        }
        return sale(reference_id, **(defaults | overrides))

    offers = [("basic", 100), ("premium", 5000)]
    normal_sales = [
        make_sale(f"R{number}", *rng.choice(offers), discount=rng.choice([0, 5]))
        for number in range(600)
    ]
    anomalous_sales = [
        make_sale("price_for_product", price=5000),
        make_sale("charge_for_price", total_amount="10000"),
        make_sale("discount_for_agent", discount=90),
        make_sale("product_for_agent", sales_agent_name="premium desk"),
        make_sale("year_for_product", order_date_kyiv="2012-01-01"),
    ]
    sales = build_fact_with_agents(
        stage_sales(make_df(spark, "sales_export", [*normal_sales, *anomalous_sales]))
    )
    ranked = collect_rows(
        anomalies.score_sale_anomalies(sales).orderBy("unusual_rank"),
        KEY,
        "main_reason",
    )
    assert set(ranked[: len(anomalous_sales)]) == {
        (row[KEY], row[KEY]) for row in anomalous_sales
    }
    assert [reason for _, reason in ranked[len(anomalous_sales) :]] == [None] * len(
        normal_sales
    )
