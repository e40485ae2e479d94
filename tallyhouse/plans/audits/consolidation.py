"""Consolidation audits: layer reconciliation, value conflicts, consistency rules and parsing impact."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.calendar import to_local_micros, whole_days_between
from tallyhouse.functions.expressions import build_struct
from tallyhouse.functions.money import to_scaled_units, or_zero, sum_where, total
from tallyhouse.operators.cleaning import drop_blank_keys
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.mart.fact import (
    AGENT_LIST,
    REVENUE_COMPONENTS,
    SALE_TIME_COLUMNS,
    SALE_VALUE_COLUMNS,
    net_revenue,
)
from tallyhouse.plans.mart.staging import (
    may_parse_differently,
    stage_sales,
    parse_rows_for_sale_time,
    parse_raw_rows,
)
from tallyhouse.schema import FLAG_COLUMNS, KEY, RAW_COLUMNS

AMOUNT_TOLERANCE = Decimal("0.01")


def reconcile_layers(raw: DataFrame) -> DataFrame:
    """Count rows and ids and sum initial charges per layer, from raw export to dated sales, in one pass.

    `raw` is `no_id` plus `staged`, and `fact` is `dated` plus `undated`.
    """
    totals_by_id = (
        parse_rows_for_sale_time(raw)
        .groupBy(KEY)
        .agg(
            count("*").alias("rows"),
            F.sum("total_amount").alias("charged_on_rows"),
            F.max("total_amount").alias("charged_on_sale"),
            bool_or(greatest(*SALE_TIME_COLUMNS).isNotNull()).alias("dated"),
        )
    )
    has_key = (col(KEY) != "").eqNullSafe(True)
    has_date = col("dated")

    def summarize_layer(name: str, in_layer: Column, consolidated: bool) -> Column:
        row_count, amount_col = (
            (lit(1), "charged_on_sale")
            if consolidated
            else (col("rows"), "charged_on_rows")
        )
        return struct(
            lit(name).alias("layer"),
            sum_where(in_layer, row_count).alias("row_count"),
            count_if(in_layer & has_key).alias("distinct_ids"),
            total(when(in_layer, col(amount_col))).alias("total_amount"),
        )

    layers = array(
        summarize_layer("raw", lit(True), consolidated=False),
        summarize_layer("no_id", ~has_key, consolidated=False),
        summarize_layer("staged", has_key, consolidated=False),
        summarize_layer("fact", has_key, consolidated=True),
        summarize_layer("dated", has_key & has_date, consolidated=True),
        summarize_layer("undated", has_key & ~has_date, consolidated=True),
    )
    return totals_by_id.agg(layers.alias("layers")).select(inline("layers"))


def find_conflicting_values(raw: DataFrame) -> DataFrame:
    """Return each sale and column with conflicting staged values, and the row count of the maximum value.

    Only ids with multiple rows are staged. Counts are pre-aggregated by value, which spreads a hot key
    across partitions and drops values shared by all of a sale's rows before the final aggregation.
    """
    duplicate_ids = (
        drop_blank_keys(raw, KEY)
        .groupBy(KEY)
        .agg(count("*").alias("sale_rows"))
        .filter("sale_rows > 1")
    )
    staged = parse_raw_rows(
        salted_join(
            drop_blank_keys(raw, KEY), materialize(duplicate_ids), [KEY], RAW_COLUMNS
        )
    )
    value_cols = [name for name in SALE_VALUE_COLUMNS if name not in FLAG_COLUMNS]
    dtypes = dict(staged.dtypes)
    # Nest the id in the struct so the count cannot reuse the join's partitioning, where a hot key is in one partition.
    cells = [
        struct(KEY, *_to_sortable_pair(col(name), dtypes[name])) for name in value_cols
    ]
    return (
        staged.select("sale_rows", posexplode(array(*cells)).alias("column_no", "cell"))
        .select("sale_rows", "column_no", "cell.*")
        .filter(col("text").isNotNull() | col("number").isNotNull())
        .groupBy(KEY, "sale_rows", "column_no", "text", "number")
        .count()
        .filter(col("count") < col("sale_rows"))
        .groupBy(KEY, "column_no")
        .agg(
            count("*").alias("distinct_values"),
            F.sum("count").alias("filled_rows"),
            max_by("count", struct("text", "number")).alias("winning_rows"),
        )
        .filter(col("distinct_values") > 1)
        .withColumn("column_no", lit(value_cols)[col("column_no")])
        .withColumnRenamed("column_no", "column_name")
    )


def _to_sortable_pair(value: Column, data_type: str) -> tuple[Column, Column]:
    """Encode a value as either a string `text` or a long `number`, preserving sort order. The other is null."""
    text = lit(None).cast("string")
    number = lit(None).cast("long")
    if data_type == "string":
        text = value
    elif data_type == "timestamp_ntz":
        number = to_local_micros(value)
    else:
        number = to_scaled_units(value).cast("long")
    return text.alias("text"), number.alias("number")


def consistency_rules() -> dict[str, Column]:
    """Return the violation condition for each consistency rule, keyed by rule name."""
    returned = col("returned_amount")
    has_refund = col("has_refund").eqNullSafe(True)
    expected_charge = col("original_amount") - or_zero("discount_amount")

    def to_date(column: str) -> Column:
        return col(column).cast("date")

    return {
        "amount_mismatch": F.abs(expected_charge - col("total_amount"))
        > AMOUNT_TOLERANCE,
        "over_refund": (returned > 0)
        & (returned > or_zero("total_amount") + or_zero("total_rebill_amount")),
        "return_before_order": to_date("return_ts_kyiv") < to_date("order_ts_kyiv"),
        "end_before_start": to_date("subscription_end_ts_kyiv")
        < to_date("subscription_start_ts_kyiv"),
        "flag_without_refund": has_refund & (or_zero(returned) <= 0),
        "refund_without_flag": (returned > 0) & ~has_refund,
    }


def find_inconsistent_sales(fact: DataFrame) -> DataFrame:
    """Return one row per sale and violated rule from `consistency_rules`."""
    violated_rules = array(
        *[when(condition, name) for name, condition in consistency_rules().items()]
    )
    violations = fact.select(
        KEY, explode(violated_rules).alias("rule_name"), AGENT_LIST, "revenue_total"
    )
    return violations.filter(col("rule_name").isNotNull())


def parsing_choice_impact(raw: DataFrame) -> DataFrame:
    """Return sales whose order time, refund delay or revenue would change if parsed with `as_meant=True`.

    Both parsing modes run in one pass, and only values that could change are reparsed.
    """
    value_cols = ("order_ts_kyiv", "return_ts_kyiv", *REVENUE_COMPONENTS)
    ambiguous = struct(
        *[
            when(may_parse_differently(name), col(name)).alias(name)
            for name in RAW_COLUMNS[1:]
        ]
    )
    staged = stage_sales(raw.withColumn("doubtful", ambiguous))
    reparsed = parse_raw_rows(
        staged.select(KEY, "doubtful.*", struct(*value_cols).alias("usual")),
        as_meant=True,
    )
    default, alt = col("usual"), col("alt")
    sales = reparsed.groupBy(KEY).agg(
        _aggregate_sale_metrics({name: default[name] for name in value_cols}).alias(
            "usual"
        ),
        _aggregate_sale_metrics(
            {name: coalesce(name, default[name]) for name in value_cols}
        ).alias("alt"),
    )
    metrics = sales.schema["usual"].dataType.names
    output_cols = [
        column
        for name in metrics
        for column in (default[name].alias(name), alt[name].alias(f"alt_{name}"))
    ]
    return sales.filter(default != alt).select(KEY, *output_cols)


def _aggregate_sale_metrics(values: dict[str, Column]) -> Column:
    """Aggregate a sale's parsed values into a struct of order time, refund delay and revenue."""
    order_ts = F.max(values["order_ts_kyiv"])
    return_ts = F.max(values["return_ts_kyiv"])
    revenue = net_revenue([F.max(values[name]) for name in REVENUE_COMPONENTS])
    return build_struct(
        order_ts_kyiv=order_ts,
        days_to_refund=whole_days_between(order_ts, return_ts),
        revenue_total=revenue,
    )
