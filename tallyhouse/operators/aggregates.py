"""Aggregate rows by key and compare aggregates over time or against a baseline."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    expr,
    grouping_id,
    lag,
    lead,
    least,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.money import growth_pct, or_zero, ratio


def aggregate_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    max_cols: Iterable[str],
    any_cols: Iterable[str] = (),
    list_cols: Mapping[str, str] | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Aggregate to one row per key in a single shuffle.

    The maximum of each column in `max_cols` is taken independently, so the result may not match any
    input row. `any_cols` are combined with a logical OR. `list_cols` maps an input column to an
    output column holding its distinct values in ascending order. `count_col` holds the row count
    per key. Map-side partial aggregation means that even a hot key shuffles only one row per task.
    """
    aggregates = [F.max(name).alias(name) for name in max_cols]
    aggregates += [bool_or(name).alias(name) for name in any_cols]
    aggregates += [
        sort_array(collect_set(name)).alias(output_col)
        for name, output_col in (list_cols or {}).items()
    ]
    if count_col:
        aggregates.append(count("*").alias(count_col))
    return df.groupBy(*([key] if isinstance(key, str) else key)).agg(*aggregates)


def add_period_growth(
    df: DataFrame,
    period_col: str,
    value_col: str,
    previous_col: str,
    growth_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the value from the previous available period and the percentage growth since then.

    `df` must have one row per period and `by` group, so the number of periods bounds the window size.
    """
    previous_value = lag(value_col).over(Window.partitionBy(*by).orderBy(period_col))
    return df.withColumn(previous_col, previous_value).withColumn(
        growth_col, growth_pct(col(value_col), col(previous_col))
    )


def fill_calendar(
    df: DataFrame,
    period_col: str,
    unit: str,
    by: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Add zero-filled rows for the missing days or months in each `by` group.

    `df` must have one row per group and date in `period_col`; `unit` is `DAY` or `MONTH`. Each group
    is filled from its first date to its last, or to `through` if given. Rows after `through` are dropped.
    """
    start = col(period_col)
    step = expr(f"INTERVAL 1 {unit}")
    gap_end = date_sub(
        lead(period_col).over(Window.partitionBy(*by).orderBy(period_col)), 1
    )
    end = (
        coalesce(gap_end, start) if through is None else least(gap_end, col("_through"))
    )
    if through is not None:
        df = df.withColumn("_through", through).filter(start <= col("_through"))
    metric_cols = [
        name for name in df.columns if name not in (*by, period_col, "_through")
    ]
    exploded_df = df.withColumn("_end", end).withColumn(
        "_date", explode(sequence(start, "_end", step))
    )
    return exploded_df.select(
        *by,
        col("_date").alias(period_col),
        *[
            or_zero(when(col("_date") == start, col(name))).alias(name)
            for name in metric_cols
        ],
    )


def filter_above_baseline(
    groups_df: DataFrame, baseline_df: DataFrame, total_col: str, count_col: str
) -> DataFrame:
    """Keep the groups whose mean is strictly above that of a single-row baseline.

    Both inputs express their mean as an exact `total_col` and a `count_col`. The fractions are compared
    by cross-multiplication, so rounding cannot make equal means differ. Adds `mean`,
    `baseline_mean` and their difference, `excess`.
    """
    baseline = col("_baseline")
    return (
        groups_df.withColumn(
            "_baseline", baseline_df.select(struct(total_col, count_col)).scalar()
        )
        .filter(
            col(total_col) * baseline[count_col] > baseline[total_col] * col(count_col)
        )
        .withColumns(
            {
                "mean": ratio(total_col, count_col),
                "baseline_mean": ratio(baseline[total_col], baseline[count_col]),
            }
        )
        .withColumn("excess", col("mean") - col("baseline_mean"))
        .drop("_baseline")
    )


def compute_cube_totals(
    df: DataFrame, dimensions: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by every subset of the dimensions, which must be non-null string columns.

    Rolled-up dimensions are labelled `ALL`. `rollup_level` is a bitmask of the rolled-up
    dimensions, with the last dimension as the least significant bit.
    """
    cube_df = df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"), *aggregates
    )
    other_cols = [name for name in cube_df.columns if name != "rollup_level"]
    return cube_df.select("rollup_level", *other_cols).fillna("ALL", list(dimensions))
