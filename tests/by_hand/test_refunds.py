from tests.by_hand.rows import row

# Sales refunded after -1, 6, 7, 14 and 15 days, plus one that is never refunded.
REFUNDS = [
    row(day, order="2022-01-10", back=f"2022-01-{day:02}", returned=day)
    for day in (9, 16, 17, 24, 25)
]
REFUNDS += [row("kept", order="2022-01-10")]


def test_delay_percentiles_use_nearest_rank_and_exclude_negative_delays(run):
    export = [
        *REFUNDS,
        row("early", name="other", order="2022-01-10", back="2022-01-01"),
    ]
    columns = "product_name negative_delays refunds within_14_days avg_days median_days p90_days max_days"
    assert run("refund_delay_distribution", columns, export) == [
        ("N/A", 1, 4, 3, 10.5, 7, 15, 15),
        ("other", 1, 0, 0, None, None, None, None),
    ]


def test_refund_after_seven_days_counts_in_second_week(run):
    actual = run(
        "refund_cohort_curves",
        "week_no cohort_sales refunded_sales returned_total",
        REFUNDS,
    )
    assert actual == [
        (1, 6, 1, 16),
        (2, 6, 2, 33),
        *((week, 6, 4, 82) for week in range(3, 27)),
    ]


def test_chargeback_streak_resets_at_one_percent_or_after_empty_month(run):
    export = [
        row(f"disputed {month}", order=f"2022-0{month}-01", chargeback="y")
        for month in (1, 2, 4, 5)
    ]
    export += [row(reference_id, order="2022-05-01") for reference_id in range(1, 100)]
    assert run(
        "chargeback_rate_monitor",
        "sale_month chargeback_rate rate_3m months_over_limit",
        export,
    ) == [
        ("2022-01-01", 1, 1, 1),
        ("2022-02-01", 1, 1, 2),
        ("2022-04-01", 1, 1, 1),
        ("2022-05-01", 0.01, 0.0198, 0),
    ]


def test_discount_bands_include_their_upper_bounds(run):
    export = [
        row(discount, price=100, discount=discount)
        for discount in (-1, 10, 10.0001, 25, 50, 100, 101)
    ]
    export += [
        row("plain", price=100, rebills=-1, refund="t"),
        row("zero", price=100, discount=0),
    ]
    export += [row("free", price=0)]
    assert run(
        "discount_band_outcomes",
        "discount_band sales_count avg_rebills refund_rate",
        export,
    ) == [
        ("none", 2, -1, 0.5),
        ("over_50", 1, None, 0),
        ("unknown", 3, None, 0),
        ("up_to_10", 1, None, 0),
        ("up_to_25", 2, None, 0),
        ("up_to_50", 1, None, 0),
    ]
