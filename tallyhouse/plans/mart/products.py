"""Derive the product catalog from sales, since the export does not include one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.expressions import weighted_mode
from tallyhouse.functions.money import or_zero, sum_where
from tallyhouse.functions.text import MISSING_LABEL


def product_catalog(fact: DataFrame) -> DataFrame:
    """Return one row per product code, with its most common name and most common positive list price.

    `unnamed_sales` counts sales with no product name; `misnamed_sales` counts those with a different name.
    """
    name = col("product_name")
    price = col("original_amount")
    sales_count = col("count")
    has_name = name != MISSING_LABEL
    return (
        fact.filter(col("product_code") != MISSING_LABEL)
        .groupingSets(
            [["product_code", name], ["product_code", price]],
            "product_code",
            name,
            price,
        )
        .count()
        .groupBy("product_code")
        .agg(
            weighted_mode(when(has_name, name), sales_count).alias("product_name"),
            weighted_mode(when(price > 0, price), sales_count).alias("list_price"),
            sum_where(name.isNotNull(), sales_count).alias("sales_count"),
            sum_where(~has_name, sales_count).alias("unnamed_sales"),
            (
                sum_where(has_name, sales_count)
                - or_zero(F.max(when(has_name, sales_count)))
            ).alias("misnamed_sales"),
        )
    )
