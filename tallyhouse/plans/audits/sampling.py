"""Reproducible stratified sampling of sales for manual audit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, sha2

from tallyhouse.operators.reuse import materialize
from tallyhouse.plans.mart.fact import AGENT_LIST, sale_month_label
from tallyhouse.schema import KEY

STRATUM_COLUMNS = ["source", "month_label"]


def stratified_sample(fact: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Sample the sales whose ids have the smallest SHA-256 digests in each source and month.

    `weight` is the number of sales each sampled row represents. Spark applies the limit in every
    task before the shuffle, so each task shuffles at most `per_stratum` rows even for a large stratum.
    """
    sales = materialize(
        fact.select(KEY, "source", sale_month_label(), AGENT_LIST, "revenue_total")
    )
    sample_rank = row_number().over(
        Window.partitionBy(*STRATUM_COLUMNS).orderBy(sha2(KEY, 256))
    )
    sampled = sales.withColumn("draw", sample_rank).filter(col("draw") <= per_stratum)
    stratum_sizes = sales.groupBy(*STRATUM_COLUMNS).agg(
        count("*").alias("stratum_sales")
    )
    weight = col("stratum_sales") / least("stratum_sales", lit(per_stratum))
    return sampled.join(stratum_sizes, STRATUM_COLUMNS).select(
        *sales.columns, "stratum_sales", weight.alias("weight")
    )
