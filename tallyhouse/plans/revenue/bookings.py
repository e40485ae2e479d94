"""Accounting views of revenue: the gross-to-net waterfall and monthly cash-basis revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.expressions import build_struct
from tallyhouse.functions.money import TOTAL_TYPE, share_remainder, total
from tallyhouse.plans.mart.fact import filter_dated_sales, sale_month_label

MAX_INSTALMENTS = 120


def gross_to_net_waterfall(fact: DataFrame) -> DataFrame:
    """Reconcile list price to net revenue for each month.

    `unexplained` is the amount charged beyond list price minus discounts. `disputed_revenue` is
    revenue from sales with a chargeback; it is reported but not subtracted.
    """
    list_total, discounts, charged = map(
        total, ("original_amount", "discount_amount", "total_amount")
    )
    return fact.groupBy(sale_month_label()).agg(
        list_total.alias("list_total"),
        discounts.alias("discount_total"),
        (charged - (list_total - discounts)).cast(TOTAL_TYPE).alias("unexplained"),
        charged.alias("charged_total"),
        total("total_rebill_amount").alias("rebill_total"),
        total("returned_amount").alias("returned_total"),
        total("revenue_total").alias("revenue_total"),
        total(when(col("has_chargeback"), col("revenue_total"))).alias(
            "disputed_revenue"
        ),
    )


def revenue_by_event_month(fact: DataFrame) -> DataFrame:
    """Book charges in the sale month, refunds in the refund month, and rebills over the months after the sale.

    Rebills are split into equal instalments, with the remainder added to the last; a missing or invalid
    count defaults to one. Each amount has a schedule defined by a first month and a length. Matching
    schedules are aggregated before being exploded into months, to avoid exploding individual sales.
    """
    sale_month = col("sale_month")
    rebill_count = col("number_of_rebills")

    def build_schedule(
        kind: str, amount_col: str, first_month: Column, length: Column
    ) -> Column:
        return build_struct(
            kind=lit(kind),
            amount=col(amount_col),
            first_month=first_month,
            length=length,
        )

    refund_month = coalesce(month_start(col("return_ts_kyiv")), sale_month)
    instalments = when(
        rebill_count.between(1, MAX_INSTALMENTS), rebill_count
    ).otherwise(1)
    schedules = array(
        build_schedule("charged", "total_amount", sale_month, lit(1)),
        build_schedule(
            "rebill", "total_rebill_amount", add_months(sale_month, 1), instalments
        ),
        build_schedule("returned", "returned_amount", refund_month, lit(1)),
    )
    kind, amount, remainder, length, step = map(
        col, ("kind", "amount", "remainder", "length", "step")
    )
    booked_amount = ((amount - remainder) / length).cast(TOTAL_TYPE) + when(
        step == length, remainder
    ).otherwise(0)
    charged, rebilled, returned = (
        total(when(kind == name, booked_amount))
        for name in ("charged", "rebill", "returned")
    )
    return (
        filter_dated_sales(fact)
        .select(inline(schedules))
        .filter(amount != 0)
        .groupBy("kind", "first_month", "length")
        .agg(
            total(amount).alias("amount"),
            total(share_remainder(amount, length)).alias("remainder"),
        )
        .withColumn("step", explode(sequence(lit(1), length)))
        .groupBy(add_months("first_month", step - 1).alias("event_month"))
        .agg(
            charged.alias("charged_total"),
            rebilled.alias("rebill_total"),
            returned.alias("returned_total"),
            (charged + rebilled - returned).cast(TOTAL_TYPE).alias("revenue_total"),
        )
    )
