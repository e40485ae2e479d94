"""Predict refund and early churn probabilities with logistic regression.

Features use only what is known at the time of sale: categorical attributes, agents, price and discount.
Feature hashing keeps the model size fixed regardless of the number of agents and campaigns,
and unseen categories need no special handling.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log2,
    lower,
    rint,
    transform,
    trim,
    when,
)

from tallyhouse.functions.money import approx_ratio
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.mart.fact import AGENTS, product_label
from tallyhouse.plans.subscriptions.lifecycle import filter_valid_subscriptions
from tallyhouse.schema import KEY

EARLY_CHURN_DAYS = 90

HASHED_FEATURES = 1 << 16
# Inverse variance of the prior on each weight (L2 penalty); shrinks rare categories towards the average.
PRIOR_PRECISION = 8.0
# Each iteration scans the training data, so stop once the relative loss improvement falls below this.
LOSS_TOLERANCE = 1e-3


def predict_refunds(sales: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before the cutoff and return `refund_probability` for orders on or after it."""
    dated_orders = sales.filter(col("order_ts_kyiv").isNotNull())
    return _fit_and_predict(
        dated_orders,
        col("order_ts_kyiv").cast("date") < cutoff,
        "has_refund",
        "refund_probability",
    )


def predict_early_churn(sales: DataFrame, cutoff: date) -> DataFrame:
    """Train on subscriptions started before the cutoff and return the 90-day `churn_probability` for the rest."""
    ended_early = (datediff("end_date", "start_date") <= EARLY_CHURN_DAYS).eqNullSafe(
        True
    )
    subscriptions = filter_valid_subscriptions(sales).withColumn(
        "ended_early", ended_early
    )
    return _fit_and_predict(
        subscriptions, col("start_date") < cutoff, "ended_early", "churn_probability"
    )


def hashed_sale_terms() -> Column:
    """Encode a sale as a bag of hashed terms, representing numeric features by term frequency."""
    list_price = when(col("original_amount") > 0, col("original_amount"))
    discount = coalesce("discount_amount", list_price - col("total_amount"))
    categoricals = {
        "product": product_label(),
        **{name: col(name) for name in ("country", "source", "campaign_name")},
    }

    def encode_categorical(feature: str, value: Column) -> Column:
        return F.hash(lit(feature), lower(trim(value)))

    def encode_numeric(feature: str, value: Column, max_count: int) -> Column:
        count = when(value.isNull(), 1).otherwise(
            least(greatest(rint(value), lit(0)), lit(max_count))
        )
        return array_repeat(F.hash(lit(feature), value.isNull()), count.cast("int"))

    return concat(
        array(
            *[
                encode_categorical(feature, value)
                for feature, value in categoricals.items()
            ]
        ),
        transform(AGENTS, lambda name: encode_categorical("agent", name)),
        encode_numeric(
            "discount", approx_ratio(discount, list_price) * 25, max_count=25
        ),
        encode_numeric("price", log2(list_price), max_count=16),
    )


def _fit_and_predict(
    sales: DataFrame, is_train: Column, label_col: str, output_col: str
) -> DataFrame:
    """Fit on training rows with a non-null `label_col` and return probabilities for the holdout rows."""
    encoded = materialize(
        sales.select(
            KEY,
            label_col,
            is_train.alias("is_past"),
            hashed_sale_terms().alias("terms"),
        )
    )
    hashed = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES
    ).transform(encoded)
    train = hashed.filter(col("is_past") & col(label_col).isNotNull())
    holdout = hashed.filter(~col("is_past"))

    num_examples, num_positives = train.select(
        F.count("*"), count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        # The training set is empty or has a single class, so fall back to Laplace's rule of succession.
        return holdout.select(
            KEY,
            label_col,
            lit((num_positives + 1) / (num_examples + 2)).alias(output_col),
        )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / num_examples,
        standardization=False,
        tol=LOSS_TOLERANCE,
        family="binomial",
    )
    model = regression.fit(
        train.select("features", col(label_col).cast("double").alias("label"))
    )
    return model.transform(holdout).select(
        KEY, label_col, vector_to_array("probability")[1].alias(output_col)
    )
