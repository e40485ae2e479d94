from datetime import date
from decimal import Decimal

from pyspark.sql.functions import count, lit

from tallyhouse.operators.aggregates import (
    filter_above_baseline,
    aggregate_by_key,
    compute_cube_totals,
    fill_calendar,
)
from tests.support.compare import collect_rows
from tests.support.tables import table


def test_aggregate_by_key_aggregates_columns_independently(spark):
    df = table(
        spark,
        "id int, label string, amount int, flag boolean, name string",
        [
            (1, "CA", 9, False, "b"),
            (1, "N/A", 2, True, "a"),
            (1, None, None, None, "b"),
            (2, None, None, None, None),
        ],
    )
    aggregated_df = aggregate_by_key(
        df, "id", ["label", "amount"], ["flag"], {"name": "names"}, "rows"
    )
    assert sorted(collect_rows(aggregated_df)) == [
        (1, "N/A", 9, True, ["a", "b"], 3),
        (2, None, None, None, [], 1),
    ]


def test_fill_calendar_zero_fills_gaps_through_end_date(spark):
    days = [date(2022, 1, day) for day in range(1, 6)]
    df = table(
        spark,
        "shop string, day date, sales int",
        [("a", days[0], 5), ("a", days[4], 7), ("b", days[1], 1)],
    )
    filled_df = fill_calendar(df, "day", "DAY", ["shop"], through=lit(days[2]))
    assert sorted(collect_rows(filled_df)) == [
        ("a", days[0], 5),
        ("a", days[1], 0),
        ("a", days[2], 0),
        ("b", days[1], 1),
        ("b", days[2], 0),
    ]


def test_filter_above_baseline_compares_means_without_precision_loss(spark):
    schema = "name string, total decimal(30,4), votes long"
    groups = [
        ("equal", Decimal("0.3"), 9),
        ("a hair above", Decimal("10000000000000.0001"), 3 * 10**14),
    ]
    baseline_df = table(spark, schema, [("all", Decimal("0.1"), 3)])
    result_df = filter_above_baseline(
        table(spark, schema, [*groups, ("no votes", None, 0)]),
        baseline_df,
        "total",
        "votes",
    )
    assert collect_rows(result_df, "name") == [("a hair above",)]


def test_cube_distinguishes_literal_all_label_from_grand_total(spark):
    totals_df = compute_cube_totals(
        table(spark, "shop string", [("ALL",), ("b",)]),
        ["shop"],
        count("*").alias("rows"),
    )
    assert sorted(collect_rows(totals_df)) == [
        (0, "ALL", 1),
        (0, "b", 1),
        (1, "ALL", 2),
    ]
