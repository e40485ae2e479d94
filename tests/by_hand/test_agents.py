from tests.by_hand.rows import row


def test_monthly_top_ten_includes_ties_and_previous_ranks_outside_top_ten(run):
    totals = [*range(20, 11, -1), 5, 5, 1]
    export = [
        row(agent, agent=agent, order="2022-01-01", total=total)
        for agent, total in zip("abcdefghijkl", totals)
    ]
    export += [
        row(1, agent="l", order="2022-02-01"),
        row(2, agent="l", order="2022-04-01"),
    ]
    assert run(
        "agent_monthly_leaderboard",
        "sale_month sales_agent_name revenue_rank prev_rank",
        export,
    )[9:] == [
        ("2022-01-01", "j", 10, None),
        ("2022-01-01", "k", 10, None),
        ("2022-02-01", "l", 1, 12),
        ("2022-04-01", "l", 1, None),
    ]


def test_split_credit_assigns_remainder_to_first_agent_by_name(run):
    export = [
        *(row(1, agent=agent, total=-10) for agent in "cbaa"),
        row(2, agent="b", total=1),
    ]
    columns = "sales_agent_name sales_count shared_sales full_revenue split_revenue"
    assert run("agent_split_credit", columns, export) == [
        ("a", 1, 1, -10, -3.3334),
        ("b", 2, 1, -9, -2.3333),
        ("c", 1, 1, -10, -3.3333),
    ]


def test_shared_refund_counts_once_in_company_rate(run):
    export = [
        row(1, agent="a", refund="yes", returned=4),
        row(1, agent="b"),
        row(2, agent="b", chargeback="yes"),
    ]
    columns = "sales_agent_name refunds chargebacks returned_total refund_rate company_rate z_score"
    assert run("agent_refund_rates", columns, export) == [
        ("a", 1, 0, 4, 1, 0.5, 1),
        ("b", 1, 1, 4, 0.5, 0.5, 0),
    ]


def test_expected_discount_is_rounded_before_summing(run):
    export = [row(1, agent="a", discount=2), row(1, agent="a"), row(4, agent="c")]
    export += [row(reference_id, agent="b", discount=0) for reference_id in (2, 3)]
    columns = "sales_agent_name sales_count expected_total excess_total excess_per_sale"
    actual = run("agent_discount_vs_product_mix", columns, export)
    assert actual == [
        ("a", 1, 0.6667, 1.3333, 1.3333),
        ("b", 2, 1.3334, -1.3334, -0.6667),
    ]


def test_discount_equal_to_upper_fence_is_not_an_outlier(run):
    export = [
        row(n, discount=discount)
        for n, discount in enumerate([0, 1, 1, 2, 2, 2, 5, 5.0001])
    ]
    assert run(
        "discount_outlier_sales", "discount_amount q1 q3 upper_fence", export
    ) == [(5.0001, 1, 2, 5)]


def test_teams_and_name_variants_are_grouped_transitively(run):
    names = ["a" * length for length in range(1, 41)]
    export = [
        row(f"{n}{suffix}", agent=name)
        for n in range(39)
        for suffix in "xy"
        for name in names[n : n + 2]
    ]
    assert (
        run("agent_teams", "team_name team_size link_count", export)
        == [("a", 40, 1)] * 2 + [("a", 40, 2)] * 38
    )
    assert (
        run("resolve_agent_names", "canonical_name spellings", export)
        == [("aa", 40)] * 40
    )
