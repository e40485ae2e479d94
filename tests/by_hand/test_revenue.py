from tests.by_hand.rows import row


def test_segment_growth_compares_to_its_previous_month_with_sales(run):
    export = [
        row(1, country="US", order="2022-01-31", total=-100),
        row(2, country="DE", order="2022-02-01", total=0),
        row(3, country="US", start="2022-04-01", total=50),
        row(4, country="DE", order="2022-04-01", total=7),
        row(5, country="US", total=999),
    ]
    actual = run(
        "revenue_mom_by_segment",
        "dimension segment sale_month revenue_total prev_rev mom_growth_pct",
        export,
    )
    assert [record[1:] for record in actual if record[0] == "country"] == [
        ("DE", "2022-02-01", 0, None, None),
        ("DE", "2022-04-01", 7, 0, None),
        ("US", "2022-01-01", -100, None, None),
        ("US", "2022-04-01", 50, -100, -150),
    ]
    assert len(actual) == 4 + 3 * 3


def test_calendar_growth_includes_empty_months_and_resets_ytd(run):
    totals = {"2021-11-05": 40, "2022-10-01": 20, "2022-11-30": 50}
    export = [row(day, order=day, total=total) for day, total in totals.items()]
    actual = run(
        "revenue_calendar_growth",
        "sale_month sales_count mom_growth_pct yoy_growth_pct ytd_revenue",
        export,
    )
    assert actual[:3] == [
        ("2021-11-01", 1, None, None, 40),
        ("2021-12-01", 0, -100, None, 40),
        ("2022-01-01", 0, None, None, 0),
    ]
    assert actual[11:] == [
        ("2022-10-01", 1, None, None, 20),
        ("2022-11-01", 1, 150, 25, 70),
    ]


def test_revenue_change_decomposes_into_volume_and_value_effects(run):
    export = [
        row(n, code="A", order="2022-01-10", total=total)
        for n, total in enumerate([1, 4, 5])
    ]
    export += [row(3, code="gone", order="2022-01-10", total=6)]
    export += [
        row(4, code="A", order="2022-03-10", total=8),
        row(5, code="new", order="2022-03-10", total=2),
    ]
    columns = "sale_month product_code sales_count prev_sales_count revenue_change volume_effect value_effect"
    assert run("explain_revenue_change", columns, export) == [
        ("2022-03-01", "A", 1, 3, -2, -6.6667, 4.6667),
        ("2022-03-01", "gone", 0, 1, -6, -6, 0),
        ("2022-03-01", "new", 1, 0, 2, 2, 0),
    ]


def test_rolling_windows_span_exactly_7_and_28_days(run):
    export = [
        row(day, order=f"2022-01-{day:02}", total=total)
        for day, total in [(1, 28), (7, 0), (8, 0), (29, 8)]
    ]
    # For every sale after the first, daily revenue over the preceding 28 days has mean 1 and variance 28.
    assert run(
        "daily_revenue_trend", "sale_date revenue_7d revenue_28d z_score", export
    ) == [
        ("2022-01-01", 28, 28, None),
        ("2022-01-07", 28, 28, -0.189),
        ("2022-01-08", 0, 28, -0.189),
        ("2022-01-29", 8, 8, 1.3229),
    ]


def test_cube_counts_distinct_sales_and_agents(run):
    export = [
        row(1, country="US", agent=agent, total=10, discount=1)
        for agent in ("Ann", "Bob")
    ]
    export += [row(2, country="DE", agent="Ann", total=5)]
    actual = run(
        "revenue_cube",
        "rollup_level country sales_count revenue_total discount_total agent_count",
        export,
    )
    by_country = [("DE", 1, 5, 0, 1), ("US", 1, 10, 1, 2)]
    assert actual[:8] == [
        (level, *record) for level in range(4) for record in by_country
    ]
    assert actual[8:] == [(level, "ALL", 2, 15, 1, 2) for level in range(4, 8)]


def test_top_products_include_ties_for_third(run):
    export = [
        row(name, name=name, order="2022-05-01", total=total)
        for name, total in zip("abcde", [8, 5, 3, 3, 1])
    ]
    export += [row("f", name="f", order="2023-01-01", total=0)]
    assert run(
        "top_products_by_country",
        "sale_year product_name revenue_rank revenue_share",
        export,
    ) == [
        (2022, "a", 1, 0.4),
        (2022, "b", 2, 0.25),
        (2022, "c", 3, 0.15),
        (2022, "d", 3, 0.15),
        (2023, "f", 1, None),
    ]


def test_campaign_discount_rate_excludes_sales_without_price(run):
    export = [
        row(
            1,
            price=100,
            discount=30,
            total=70,
            rebilled=5,
            refund="yes",
            order="2022-02-01",
        ),
        row(2, price=50, total=50, order="2022-01-01"),
        row(3, price=0, discount=9, refund="no"),
    ]
    columns = "sales_count revenue_total rebill_revenue discount_rate refund_rate first_order_ts last_order_ts"
    assert run("campaign_performance", columns, export) == [
        (3, 125, 5, 0.2, 0.3333, "2022-01-01", "2022-02-01")
    ]


def test_orders_at_kyiv_month_start_fall_in_previous_month_in_other_time_zones(run):
    export = [
        row(1, order="2022-02-01 01:59", total=1),
        row(2, order="2022-02-01 02:00", total=2),
    ]
    export += [
        row(3, order="2022-02-01 07:00", total=4),
        row(4, start="2022-02-01", total=8),
    ]
    assert run(
        "revenue_by_time_zone",
        "time_zone order_month revenue_total shifted_sales",
        export,
    ) == [
        ("America/New_York", "2022-01-01", 3, 2),
        ("America/New_York", "2022-02-01", 4, 0),
        ("Europe/Kyiv", "2022-02-01", 7, 0),
        ("UTC", "2022-01-01", 1, 1),
        ("UTC", "2022-02-01", 6, 0),
    ]


def test_kyiv_midnight_on_monday_is_sunday_afternoon_in_new_york(run):
    export = [
        row(1, order="2022-01-03", total=1),
        row(2, order="2022-01-03 07:00", total=2),
        row(3, total=4),
    ]
    actual = run(
        "order_hour_profile", "weekday_no hour_no revenue_total sales_share", export
    )
    assert len(actual) == 168 and [slot for slot in actual if slot[3]] == [
        (1, 0, 2, 0.5),
        (7, 17, 1, 0.5),
    ]


def test_concentration_splits_ties_and_excludes_negative_revenue_from_share(run):
    export = [row(n, total=total) for n, total in enumerate([2, 6, -3, 2])]
    actual = run(
        "revenue_concentration",
        "percentile_no sales_count revenue_total cumulative_share",
        export,
    )
    assert actual == [(1, 1, 6, 0.6), (26, 1, 2, 0.8), (51, 1, 2, 1), (76, 1, -3, 1)]


def test_waterfall_reports_residual_not_explained_by_discounts(run):
    disputed = row(
        1,
        order="2022-01-01",
        price=100,
        discount=10,
        total=85,
        rebilled=20,
        returned=5,
        chargeback=1,
    )
    columns = "month_label list_total unexplained revenue_total disputed_revenue"
    assert run("gross_to_net_waterfall", columns, [disputed, row(2, total=3)]) == [
        ("2022-01", 100, -5, 100, 100),
        ("undated", 0, 3, 3, 0),
    ]


def test_rounding_remainder_is_assigned_to_last_instalment(run):
    export = [
        row(
            1,
            order="2022-01-31",
            total=5,
            rebilled=10,
            rebills=3,
            returned=2,
            back="2022-03-01",
        ),
        row(2, order="2022-06-01", total=0, rebilled=7, rebills=121),
    ]
    columns = "event_month charged_total rebill_total returned_total revenue_total"
    assert run("revenue_by_event_month", columns, export) == [
        ("2022-01-01", 5, 0, 0, 5),
        ("2022-02-01", 0, 3.3333, 0, 3.3333),
        ("2022-03-01", 0, 3.3333, 2, 1.3333),
        ("2022-04-01", 0, 3.3334, 0, 3.3334),
        ("2022-07-01", 0, 7, 0, 7),
    ]
