from tests.by_hand.rows import row

SUBSCRIPTIONS = [
    row("running", start="2022-01-30", rebilled=20, rebills=3),
    row("same day", start="2022-01-30 18:00", end="2022-01-30 09:00"),
    row("two days", start="2022-01-30", end="2022-02-01", rebilled=10, rebills=1),
    row("latest", start="2022-03-01", end="31.12.2099", rebilled=4, rebills=2),
    row(
        "ends before it starts",
        start="2022-05-01",
        end="2022-04-30",
        rebilled=9,
        rebills=1,
    ),
]


def test_cohort_retention_counts_subscriptions_active_at_month_end(run):
    assert run(
        "subscription_cohort_retention",
        "cohort_month age_months cohort_size retained",
        SUBSCRIPTIONS,
    ) == [
        ("2022-01-01", 0, 3, 2),
        ("2022-01-01", 1, 3, 1),
        ("2022-01-01", 2, 3, 1),
        ("2022-03-01", 0, 1, 1),
    ]


def test_subscription_is_inactive_on_its_end_date(run):
    actual = run(
        "active_subscriptions_daily",
        "calendar_date started ended active",
        SUBSCRIPTIONS,
    )
    assert actual[:3] == [
        ("2022-01-30", 3, 1, 2),
        ("2022-01-31", 0, 0, 2),
        ("2022-02-01", 0, 1, 1),
    ]
    assert actual[30:] == [("2022-03-01", 1, 0, 2)]


def test_recurring_revenue_carries_over_from_month_to_month(run):
    columns = "report_month opening_mrr new_mrr lost_mrr closing_mrr churn_rate"
    assert run("recurring_revenue_movement", columns, SUBSCRIPTIONS) == [
        ("2022-01-01", 0, 16.6667, 0, 16.6667, None),
        ("2022-02-01", 16.6667, 0, 10, 6.6667, 0.6),
        ("2022-03-01", 6.6667, 2, 0, 8.6667, 0),
    ]


def test_survival_censors_active_subscriptions_at_their_current_age(run):
    actual = run(
        "subscription_survival", "age_days at_risk cancelled survival", SUBSCRIPTIONS
    )
    assert actual == [(0, 4, 1, 0.75), (2, 2, 1, 0.375)]


def test_rebill_is_overdue_after_45_days(run):
    export = [
        row("horizon", start="2022-04-01", rebills=0),
        row(
            "44 days",
            start="2021-01-01",
            last_rebill="2022-02-16",
            rebilled=20,
            rebills=2,
        ),
        row(
            "45 days",
            start="2021-01-01",
            last_rebill="2022-02-15",
            rebilled=20,
            rebills=2,
        ),
        row("never rebilled", start="2022-01-01", rebills=0),
        row("ended", start="2021-01-01", end="2022-04-01", rebills=0),
        row("unknown", start="2021-01-01", rebills=2),
    ]
    assert run(
        "overdue_rebills",
        "reference_id last_charge_date missed_rebills unbilled_amount",
        export,
    ) == [
        ("45 days", "2022-02-15", 1, 10),
        ("never rebilled", "2022-01-01", 2, None),
    ]
