"""Rank sales by an unsupervised, frequency-based anomaly score.

Each anomaly feature is a bucketed value within a context, such as price given product. A value's
score is its surprisal in bits within that context, minus the context's entropy. A value therefore
scores high only if it is rare in a low-entropy context, so an agent with just three sales is not
flagged. Only frequency counts are required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    lit,
    log2,
    posexplode,
    rint,
    signum,
    when,
    xxhash64,
    year,
)

from tallyhouse.functions.calendar import whole_days_between
from tallyhouse.functions.expressions import build_struct
from tallyhouse.functions.money import or_zero, approx_ratio
from tallyhouse.operators.ranking import add_rank
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.mart.fact import AGENT_LIST, AGENTS, product_label, sale_time
from tallyhouse.schema import KEY

# Maps each anomaly feature to its value column and the optional context column it is conditioned on.
ANOMALY_FEATURES = {
    "price_for_product": ("price", "product"),
    "rebill_fee_for_product": ("rebill_share", "product"),
    "year_for_product": ("year", "product"),
    "discount_for_agent": ("discount_share", "agent"),
    "product_for_agent": ("product", "agent"),
    "refund_for_flag": ("refund_share", "has_refund"),
    "charge_for_price": ("charged_share", None),
    "refund_delay": ("refund_delay", None),
    "subscription_lag": ("subscription_lag", None),
}
# Excess surprisal up to this many bits is treated as normal variation and scores zero.
BASELINE_SURPRISAL_BITS = 3.0
MAX_FREQUENT_VALUES = 10_000
_VALUE_KEY = ["aspect", "context", "value"]
DISPLAY_COLUMNS = (
    "product_code",
    AGENT_LIST,
    "order_ts_kyiv",
    "original_amount",
    "discount_amount",
    "revenue_total",
)


def score_sale_anomalies(fact: DataFrame) -> DataFrame:
    """Return every sale with its `unusual_rank`, `surprise_bits` and top contributing feature.

    `fact` must include `sales_agents`. For sales with multiple agents, the highest score is used.
    """
    features = _bucketed_features()
    sales = materialize(
        fact.withColumns(features).select(
            KEY, *DISPLAY_COLUMNS, AGENTS, "has_refund", *features
        )
    )
    observations = _explode_observations(sales)
    max_scores = [
        F.max(when(col("aspect") == index, col("millibits")))
        for index in range(len(ANOMALY_FEATURES))
    ]
    top_feature = greatest(
        *[
            build_struct(bits=bits, name=lit(name))
            for name, bits in zip(ANOMALY_FEATURES, max_scores)
        ]
    )
    surprisal = _compute_surprisal(observations)
    # Most observations have one of a few frequent values; a broadcast anti join drops them before the shuffle.
    frequent_values = (
        surprisal.filter(col("millibits") <= 0)
        .orderBy(desc("count"), *_VALUE_KEY)
        .limit(MAX_FREQUENT_VALUES)
    )
    candidates = observations.join(broadcast(frequent_values), _VALUE_KEY, "left_anti")
    scores = (
        salted_join(
            candidates, surprisal.filter(col("millibits") > 0), _VALUE_KEY, [KEY]
        )
        .groupBy(KEY)
        .agg(
            (sum(map(or_zero, max_scores)) / 1000).alias("surprise_bits"),
            top_feature["name"].alias("main_reason"),
        )
    )
    # Most sales score zero and tie for last, so only sales with a positive score are ranked.
    ranked = add_rank(scores, [desc("surprise_bits")], "unusual_rank")
    last_rank = ranked.select(F.count("*") + 1).scalar()
    return sales.join(ranked, KEY, "left").select(
        KEY,
        coalesce("unusual_rank", last_rank).alias("unusual_rank"),
        or_zero("surprise_bits").alias("surprise_bits"),
        "main_reason",
        *DISPLAY_COLUMNS,
    )


def _bucketed_features() -> dict[str, Column]:
    """Return the bucketed feature expressions for a sale, keyed by column name."""
    price = col("original_amount")
    charged = col("total_amount")
    rebilled = col("total_rebill_amount")
    return {
        "product": product_label(),
        "year": year(sale_time()),
        "price": _magnitude_bucket(price.cast("double")),
        "discount_share": _ratio_bucket(col("discount_amount"), price),
        "charged_share": _ratio_bucket(charged + or_zero("discount_amount"), price),
        "rebill_share": _ratio_bucket(
            rebilled, price * col("number_of_rebills").cast("double")
        ),
        "refund_share": _ratio_bucket(
            col("returned_amount"), charged + or_zero(rebilled)
        ),
        "refund_delay": _magnitude_bucket(col("days_to_refund")),
        "subscription_lag": _magnitude_bucket(
            whole_days_between(col("order_ts_kyiv"), col("subscription_start_ts_kyiv"))
        ),
    }


def _magnitude_bucket(value: Column) -> Column:
    """Bucket a value on a signed log2 scale."""
    return signum(value) * ceil(log2(1 + F.abs(value)))


def _ratio_bucket(numerator: Column, denominator: Column) -> Column:
    """Bucket a ratio in steps of 0.2 within [-2, 2], and on a log scale outside that range."""
    ratio = approx_ratio(numerator, denominator)
    return when(ratio.between(-2, 2), rint(ratio * 5)).otherwise(
        _magnitude_bucket(ratio) * 10
    )


def _explode_observations(sales: DataFrame) -> DataFrame:
    """Explode to one hashed row per sale and non-null feature, and per agent when the context is the agent."""

    def build_observation(
        index: int, value_col: str, context_col: str | None
    ) -> Column:
        should_emit = lit(True) if context_col == "agent" else col("agent_place") == 0
        value = when(should_emit & col(value_col).isNotNull(), xxhash64(value_col))
        return build_struct(
            aspect=lit(index), context=xxhash64(context_col or lit(0)), value=value
        )

    observations = array(
        *[
            build_observation(index, *feature)
            for index, feature in enumerate(ANOMALY_FEATURES.values())
        ]
    )
    return (
        sales.select("*", posexplode(AGENTS).alias("agent_place", "agent"))
        .select(KEY, inline(observations))
        .filter(col("value").isNotNull())
    )


def _compute_surprisal(observations: DataFrame) -> DataFrame:
    """Return each value's `count` within its context and its surprisal above the baseline in `millibits`."""
    count = col("count")
    context_keys = ["aspect", "context"]
    counts = materialize(observations.groupBy(*context_keys, "value").count())
    context_stats = counts.groupBy(*context_keys).agg(
        (F.sum(count * log2(count)) / F.sum(count)).alias("usual_log_count")
    )
    # Integer millibits sum exactly, so identical sales get the same rank regardless of summation order.
    millibits = F.round(
        (col("usual_log_count") - log2(count) - BASELINE_SURPRISAL_BITS) * 1000
    ).cast("long")
    return materialize(
        counts.join(context_stats, context_keys).select(
            *_VALUE_KEY, count, millibits.alias("millibits")
        )
    )
