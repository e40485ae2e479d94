"""Audits for missing, placeholder and inconsistently formatted sale ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    make_dt_interval,
    second,
    struct,
    when,
)

from tallyhouse.functions.expressions import weighted_mode
from tallyhouse.functions.money import total
from tallyhouse.functions.text import is_null_or_empty, is_placeholder_id
from tallyhouse.operators.aggregates import aggregate_by_key
from tallyhouse.operators.reuse import (
    filter_without_pushdown,
    materialize,
    bloom_semi_join,
)
from tallyhouse.plans.mart.fact import REVENUE_COMPONENTS, net_revenue, sale_month_label
from tallyhouse.plans.mart.staging import stage_sales, parse_raw_rows
from tallyhouse.schema import AGENT, KEY, RAW_COLUMNS

_MATCH_COLUMNS = ("product_code", "country", "total_amount")


def find_id_variants(raw: DataFrame) -> DataFrame:
    """Return sales whose ids differ only in surrounding spaces or leading zeros, with their canonical id.

    The canonical id is the variant with the most staged rows. Every variant group includes a padded id,
    so the small set of padded ids is used to filter the sales before consolidation.
    """
    normalized_id = expr(f"trim(LEADING '0' FROM trim({KEY}))")
    rows = raw.withColumn("plain_id", normalized_id)
    padded = rows.filter((normalized_id != col(KEY)) & (normalized_id != "")).select(
        "plain_id"
    )
    sales = materialize(
        aggregate_by_key(
            stage_sales(bloom_semi_join(rows, padded)),
            KEY,
            REVENUE_COMPONENTS,
            count_col="staged_rows",
        )
        .select(
            KEY,
            normalized_id.alias("plain_id"),
            "staged_rows",
            net_revenue().alias("revenue_total"),
        )
        .filter(col("plain_id") != "")
    )
    canonical_id = weighted_mode(col(KEY), col("staged_rows"))
    id_groups = sales.groupBy("plain_id").agg(
        count("*").alias("variants"), canonical_id.alias("main_reference_id")
    )
    return sales.join(id_groups.filter(col("variants") > 1), "plain_id").select(
        KEY, "plain_id", "variants", "main_reference_id", "staged_rows", "revenue_total"
    )


def unattributed_revenue(raw: DataFrame) -> DataFrame:
    """Sum monthly revenue for rows with a missing or placeholder id, after removing exact duplicates."""
    id_kind = when(is_null_or_empty(col(KEY)), "missing").otherwise("placeholder")
    unattributed = (
        raw.filter(col(KEY).isNull() | is_placeholder_id(col(KEY)))
        .select(*RAW_COLUMNS)
        .distinct()
    )
    return (
        parse_raw_rows(unattributed)
        .groupBy(id_kind.alias("id_kind"), sale_month_label())
        .agg(count("*").alias("row_count"), total(net_revenue()).alias("revenue_total"))
    )


def match_unkeyed_rows(raw: DataFrame) -> DataFrame:
    """Match rows without an id to candidate sales; see `add_match_candidates`."""
    unkeyed = parse_raw_rows(raw.filter(is_null_or_empty(col(KEY)))).select(
        "order_ts_kyiv", *_MATCH_COLUMNS, AGENT
    )
    return add_match_candidates(materialize(unkeyed), stage_sales(raw))


def add_match_candidates(unkeyed: DataFrame, staged: DataFrame) -> DataFrame:
    """Add `candidate_count`, the number of sales matching a parsed row on product, country, amount and order minute.

    `matched_reference_id` is set if there is exactly one candidate. Candidates are aggregated before
    the join to avoid fan-out when many sales match in the same minute.
    """
    order_time = col("order_ts_kyiv")
    minute = (order_time - make_dt_interval(secs=second(order_time))).alias("minute")
    keyed = staged.filter(~is_placeholder_id(col(KEY))).select(
        KEY, minute, *_MATCH_COLUMNS
    )
    matchable = filter_without_pushdown(
        keyed, col("minute").isNotNull() & col("total_amount").isNotNull()
    )
    candidates = (
        bloom_semi_join(matchable, unkeyed.select(minute, *_MATCH_COLUMNS))
        .groupBy(struct("minute", *_MATCH_COLUMNS).alias("match"))
        .agg(count_distinct(KEY).alias("candidates"), F.min(KEY).alias("candidate"))
    )
    # A single struct join key prevents Spark from inferring filters that would reparse the dates.
    return unkeyed.join(
        candidates, struct(minute, *_MATCH_COLUMNS).eqNullSafe(col("match")), "left"
    ).select(
        *unkeyed.columns,
        coalesce("candidates", lit(0)).alias("candidate_count"),
        when(col("candidates") == 1, col("candidate")).alias("matched_reference_id"),
    )
