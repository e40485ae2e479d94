from tests.by_hand.rows import update_row, row

EXPORT = [
    row("old", start="2023-11-05", total=10, country="US"),
    row("still", order="2023-11-06", total=1, country="US"),
]
UPDATES = [
    update_row(2, 1, "2024-02-01", "old", order="2023-12-01", total=9, country="US"),
    *[update_row(1, 1, "2024-01-31 23:00", "old", rebilled=5, country="US")] * 2,
    update_row(
        1, 4, "2024-01-31 23:00", "new", order="2024-01-31", total=3, country="DE"
    ),
    update_row(2, 2, "2024-02-01", None, total=99),
    update_row(2, 3, "2024-02-01", "new", refund="no", country="DE"),
]


def test_only_tracked_column_changes_create_a_new_version(run):
    columns = "reference_id version_no valid_from valid_to revenue_total has_refund"
    assert run("sale_history_snapshot", columns, EXPORT, UPDATES) == [
        ("new", 1, "2024-01-31 23:00:00", "2024-02-01", 3, None),
        ("new", 2, "2024-02-01", None, 3, False),
        ("old", 1, None, "2024-01-31 23:00:00", 10, None),
        ("old", 2, "2024-01-31 23:00:00", None, 15, None),
        ("still", 1, None, None, 1, None),
    ]


def test_change_feed_includes_derived_columns(run):
    columns = "reference_id change_type changed_columns old_revenue revenue_change"
    changed_columns = "order_ts_kyiv,order_ts_ny,order_ts_utc,revenue_rebills_only,revenue_total,total_rebill_amount"
    assert run("fact_change_feed", columns, EXPORT, UPDATES) == [
        ("new", "insert", None, None, 3),
        ("old", "update", changed_columns, 10, 5),
    ]


def test_sale_month_is_restated_at_next_close(run):
    assert run(
        "revenue_as_reported",
        "close_month sale_month sales_count revenue_total",
        EXPORT,
        UPDATES,
    ) == [
        ("2024-01-01", "2023-11-01", 2, 16),
        ("2024-01-01", "2024-01-01", 1, 3),
        ("2024-02-01", "2023-11-01", 1, 1),
        ("2024-02-01", "2023-12-01", 1, 15),
        ("2024-02-01", "2024-01-01", 1, 3),
    ]


def test_delivery_audit_uses_sent_month_in_kyiv_time(run):
    columns = "delivery_id received_rows distinct_lines missing_lines no_id_lines old_order_lines"
    assert run("audit_deliveries", columns, EXPORT, UPDATES) == [
        (1, 3, 2, 2, 0, 1),
        (2, 3, 3, 0, 1, 1),
    ]


def test_label_drift_deduplicates_delivery_lines(run):
    columns = "label export_rows update_rows export_share update_share column_distance"
    actual = run("label_drift", columns, EXPORT, UPDATES)
    assert actual == [
        ("DE", 0, 2, 0, 0.5, 0.5),
        *[("N/A", 2, 4, 1, 1, 0)] * 3,
        ("US", 2, 2, 1, 0.5, 0.5),
    ]
