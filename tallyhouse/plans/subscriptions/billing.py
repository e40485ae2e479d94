"""Detect active subscriptions with overdue rebills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, floor, when

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.subscriptions.lifecycle import (
    monthly_fee,
    filter_valid_subscriptions,
)
from tallyhouse.schema import KEY

BILLING_DAYS = 30
GRACE_DAYS = 15


def overdue_rebills(sales: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Return subscriptions active at the horizon (latest start date) with `missed_rebills` past the grace period.

    `sales` must be consolidated sales, because the fact table lacks the last rebill timestamp.
    Subscriptions rebilled at an unknown time cannot be evaluated and are excluded. `unbilled_amount`
    values the missed rebills at the average of the previous rebills, and is null if there were none.
    """
    never_rebilled = col("number_of_rebills") == 0
    last_charge_date = coalesce(
        col("last_rebill_ts_kyiv").cast("date"), when(never_rebilled, col("start_date"))
    )
    subscriptions = materialize(
        filter_valid_subscriptions(sales)
        .withColumns({"last_charge_date": last_charge_date, "fee": monthly_fee()})
        .select(
            KEY, "product_code", "start_date", "end_date", "last_charge_date", "fee"
        )
    )
    horizon = col("horizon")
    missed_rebills = col("missed_rebills")
    return (
        subscriptions.withColumn(
            "horizon", subscriptions.select(F.max("start_date")).scalar()
        )
        .withColumn(
            "missed_rebills",
            floor((datediff(horizon, "last_charge_date") - grace_days) / BILLING_DAYS),
        )
        .filter(
            (missed_rebills > 0)
            & (col("end_date").isNull() | (col("end_date") > horizon))
        )
        .withColumn("unbilled_amount", (col("fee") * missed_rebills).cast(TOTAL_TYPE))
        .select(
            KEY, "product_code", "last_charge_date", missed_rebills, "unbilled_amount"
        )
    )
