"""Predict the typical rebill revenue of a sale.

Rebills scale with order size, so the model is multiplicative: list price, times the product's median
rebill-to-price ratio, times a median factor for the source. Medians are robust to outliers
in the export and minimise absolute error.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    log2,
    rint,
    try_divide,
    when,
)

from tallyhouse.functions.money import or_zero
from tallyhouse.operators.ranking import quantile
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.mart.fact import product_label
from tallyhouse.schema import KEY

# Groups with fewer mature sales than this fall back to the global median.
MIN_SALES = 5
# A price above this multiple of the product's median price is treated as a data entry error.
MAX_ORDER_SIZE = 50
_STEPS_PER_DOUBLING = 64


def predict_rebills(fact: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before the cutoff and return `predicted_rebills` for orders on or after it."""
    # The price can be derived two ways. Entry errors such as a decimal comma inflate it, so use the lower value.
    candidate_prices = col("original_amount"), col("total_amount") + or_zero(
        "discount_amount"
    )
    resolved_price = least(*[when(price > 0, price) for price in candidate_prices])
    sales = materialize(
        fact.filter(col("order_ts_kyiv").isNotNull()).select(
            KEY,
            "revenue_rebills_only",
            "source",
            product_label().alias("product"),
            resolved_price.cast("double").alias("price"),
            (col("order_ts_kyiv").cast("date") < cutoff).alias("mature"),
        )
    )
    rebills = col("revenue_rebills_only").cast("double")
    price = col("price")
    product_measures = {
        "usual_rebills": rebills,
        "usual_price": price,
        "usual_multiple": rebills / price,
    }
    sales = _add_mature_medians(sales, "product", product_measures)
    valid_price = when(price <= col("usual_price") * MAX_ORDER_SIZE, price)
    base_estimate = coalesce(
        valid_price * col("usual_multiple"), "usual_rebills", lit(0.0)
    )
    sales = _add_mature_medians(
        sales, "source", {"source_factor": try_divide(rebills, base_estimate)}
    )
    predicted = base_estimate * coalesce("source_factor", lit(1.0))
    return sales.filter(~col("mature")).select(
        KEY, "revenue_rebills_only", predicted.alias("predicted_rebills")
    )


def _add_mature_medians(
    sales: DataFrame, group_col: str, measures: dict[str, Column]
) -> DataFrame:
    """Add each measure's median over mature sales per `group_col`, clipping negative values to zero.

    Values are counted in log-scale buckets about one percent wide. This bounds the window size and,
    unlike a quantile sketch, is deterministic regardless of partitioning.
    """
    value = col("value")
    bucket = rint(log2(value) * _STEPS_PER_DOUBLING)
    bucketed_value = when(value > 0, 2 ** (bucket / _STEPS_PER_DOUBLING)).otherwise(0.0)
    window = Window.partitionBy(group_col, "measure")
    row_count = F.sum("count")
    medians = materialize(
        sales.filter("mature")
        .unpivot(
            group_col,
            [measure.alias(name) for name, measure in measures.items()],
            "measure",
            "value",
        )
        .filter(value.isNotNull())
        .withColumn("value", bucketed_value)
        .groupingSets(
            [[group_col, "measure", "value"], ["measure", "value"]],
            group_col,
            "measure",
            "value",
        )
        .count()
        .withColumns(
            {
                "rows_through": row_count.over(window.orderBy(value)),
                "group_rows": row_count.over(window),
            }
        )
        .filter(col(group_col).isNull() | (col("group_rows") >= MIN_SALES))
        .groupBy(group_col)
        .pivot("measure", list(measures))
        .agg(quantile("value", 1, 2))
    )
    global_medians = medians.filter(col(group_col).isNull())
    return salted_join(sales, medians, [group_col], [KEY], "left").withColumns(
        {
            name: coalesce(name, global_medians.select(F.max(name)).scalar())
            for name in measures
        }
    )
