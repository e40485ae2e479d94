from hashlib import sha256

from tests.by_hand.rows import row

DATES = [
    *[row(1, order=" 2022-01-26 ", back="май 1, 2022")] * 2,
    row(2, order="2022-02-30"),
    row(3, order="2022-01-26T20:11:00"),
    row(4, order="май 1, 2022"),
    row(5),
    row(None, order="2021-01-01"),
]


def test_parse_coverage_includes_duplicates_and_excludes_rows_without_id(run):
    assert run("order_parse_coverage", "total_rows nonnull_order_ts", DATES) == [(6, 3)]
    assert run("order_parse_coverage", "total_rows nonnull_order_ts", DATES[-1:]) == [
        (0, None)
    ]


def test_month_names_are_counted_in_all_date_columns_but_parsed_only_in_order_date(run):
    actual = run(
        "date_format_census", "column_name shape cells parsed_cells earliest_ts", DATES
    )
    assert [record for record in actual if record[2] < len(DATES)] == [
        ("order_date_kyiv", "blank", 1, 0, None),
        ("order_date_kyiv", "iso", 4, 3, "2021-01-01"),
        ("order_date_kyiv", "month_name", 1, 1, "2022-05-01"),
        ("order_date_kyiv", "unknown", 1, 0, None),
        ("return_date_kyiv", "blank", 5, 0, None),
        ("return_date_kyiv", "month_name", 2, 0, None),
    ]


def test_unparsed_dates_are_grouped_by_pattern(run):
    assert run(
        "unparsed_date_patterns", "column_name pattern cells example", DATES
    ) == [
        ("order_date_kyiv", "9999-99-99", 1, "2022-02-30"),
        ("order_date_kyiv", "9999-99-99a99:99:99", 1, "2022-01-26T20:11:00"),
        ("return_date_kyiv", "a 9, 9999", 2, "май 1, 2022"),
    ]


def test_profile_distinguishes_null_from_empty_and_breaks_ties_by_code_point(run):
    export = [
        row(None),
        *(
            row(None, country=country)
            for country in ["", "us", "us", "US", "US", " \U0001f600 "]
        ),
    ]
    columns = "column_name null_cells empty_cells padded_cells distinct_values max_length top_value top_count"
    actual = run("profile_export_columns", columns, export)
    assert actual[:2] == [
        ("campaign_name", 7, 0, 0, 0, None, None, None),
        ("country", 1, 1, 1, 3, 3, "US", 2),
    ]


def test_layer_totals_reconcile(run):
    export = [
        row(1, total=5, order="2022-01-01"),
        row(1, total=7),
        row(2, total="junk"),
    ]
    export += [row("", total=1), row(None, total=2)]
    assert run(
        "reconcile_layers", "layer row_count distinct_ids total_amount", export
    ) == [
        ("dated", 1, 1, 7),
        ("fact", 2, 2, 7),
        ("no_id", 2, 0, 3),
        ("raw", 5, 2, 15),
        ("staged", 3, 2, 12),
        ("undated", 1, 1, 0),
    ]


def test_conflicts_compare_typed_values_and_include_blank_labels(run):
    export = [
        row(1, total="$5", discount=1, country="CA"),
        row(1, total="5.00", discount=2),
    ]
    export += [row(1, discount=2), row(2)]
    actual = run(
        "conflicting_sale_values",
        "column_name distinct_values filled_rows winning_rows",
        export,
    )
    assert actual == [("country", 2, 3, 2), ("discount_amount", 2, 3, 2)]


def test_consistency_rule_boundaries(run):
    valid = row(
        "fine",
        price=10,
        total=9.99,
        returned=9.99,
        refund=1,
        order="2022-01-02 10:00",
        back="2022-01-02",
    )
    violations = [
        row("amount_mismatch", price=10, discount=1, total=8.9899),
        row("end_before_start", start="2022-01-02", end="2022-01-01 23:59"),
        row("flag_without_refund", refund="yes", returned=0),
        row("over_refund", total=1, rebilled=1, returned=2.0001, refund="yes"),
        row("refund_without_flag", total=1, returned=1),
        row("return_before_order", order="2022-01-02", back="2022-01-01 23:59"),
    ]
    actual = run(
        "audit_sale_consistency", "reference_id rule_name", [valid, *violations]
    )
    assert actual == [(sale["reference_id"],) * 2 for sale in violations]


def test_each_alternative_parsing_rule_changes_only_its_own_metric(run):
    export = [
        row("comma", total="12,50"),
        row("month", order="2022-05-01", back="май 3, 2022"),
        row("same", total="1,250"),
        row("zulu", order="2022-01-01T22:00Z"),
    ]
    columns = "reference_id alt_order_ts_kyiv days_to_refund alt_days_to_refund revenue_total alt_revenue_total"
    assert run("parsing_choice_impact", columns, export) == [
        ("comma", None, None, None, 1250, 12.5),
        ("month", "2022-05-01", None, 2, 0, 0),
        ("zulu", "2022-01-02", None, None, 0, 0),
    ]


def test_id_variants_resolve_to_most_frequent_id_and_exclude_placeholders(run):
    export = [
        row(reference_id)
        for reference_id in ["7", "007", "007", "a", " a", "A", "0", "00"]
    ]
    actual = run(
        "reference_id_variants",
        "reference_id plain_id variants main_reference_id",
        export,
    )
    assert actual == [
        (" a", "a", 2, " a"),
        ("007", "7", 2, "007"),
        ("7", "7", 2, "007"),
        ("a", "a", 2, " a"),
    ]


def test_unattributed_rows_count_once_each(run):
    export = [row(reference_id, total=5) for reference_id in (None, None, "", "10")]
    export += [row(" 0", start="2022-03-01", returned=2)]
    actual = run(
        "unattributed_revenue", "id_kind month_label row_count revenue_total", export
    )
    assert actual == [("missing", "undated", 2, 10), ("placeholder", "2022-03", 1, -2)]


def test_unkeyed_row_matches_only_a_unique_candidate_in_same_minute(run):
    keyed = [(1, 1), (1, 1), (0, 1), (2, 2), (3, 2)]
    unkeyed = [("00:59", 1), ("01:00", 1), ("00:30", 2)]
    export = [
        row(reference_id, order="2022-01-01 10:00:00", total=total)
        for reference_id, total in keyed
    ]
    export += [
        row(None, order=f"2022-01-01 10:{time}", total=total) for time, total in unkeyed
    ]
    actual = run(
        "match_unkeyed_rows",
        "total_amount candidate_count matched_reference_id",
        export,
    )
    assert actual == [(1, 0, None), (1, 1, "1"), (2, 2, None)]


def test_audit_sample_is_reproducible_from_id_hashes(run):
    ids = [str(number) for number in range(1, 26)]
    sampled_ids = sorted(
        ids, key=lambda reference_id: sha256(reference_id.encode()).digest()
    )[:20]
    actual = run(
        "stratified_audit_sample",
        "reference_id weight",
        [*map(row, ids), row("x", source="web")],
    )
    assert actual == [
        *((reference_id, 1.25) for reference_id in sorted(sampled_ids)),
        ("x", 1),
    ]


def test_catalog_uses_most_frequent_name_and_positive_price(run):
    offers = [("Alpha", 0), ("Alpha", 0), ("Alfa", 20), ("", 10), ("", -1), ("", -1)]
    export = [
        row(n, code="A", name=name, price=price)
        for n, (name, price) in enumerate(offers)
    ] + [row("no code")]
    columns = (
        "product_code product_name list_price sales_count unnamed_sales misnamed_sales"
    )
    assert run("build_product_catalog", columns, export) == [
        ("A", "Alpha", 10, 6, 3, 1)
    ]


def test_labels_are_filled_but_not_trimmed_and_bridge_is_deduplicated(run):
    export = [
        *[row(1, agent="Lee, Zoe", source=" call")] * 2,
        row(1, agent="", source=""),
        row(None, agent=" "),
    ]
    assert run("sale_agent_bridge", "reference_id sales_agent_name", export) == [
        ("1", "Lee, Zoe"),
        ("1", "N/A"),
    ]
    labels = run("clean_label_columns", "sales_agent_name source", export)
    assert labels == [
        (" ", "N/A"),
        ("Lee, Zoe", " CALL"),
        ("Lee, Zoe", " CALL"),
        ("N/A", "N/A"),
    ]
