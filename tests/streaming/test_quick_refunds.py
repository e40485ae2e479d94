import random
from datetime import timedelta

import pytest

from tallyhouse.streaming.monitors import first_quick_refunds
from tests.support.compare import collect_rows
from tests.support.tables import parse_utc_timestamp, table


@pytest.mark.parametrize(
    "limit", [timedelta(minutes=30), timedelta(hours=3), timedelta(hours=7)]
)
def test_first_quick_refunds_matches_brute_force_self_join(spark, limit):
    rng = random.Random(8)
    start = parse_utc_timestamp("1969-12-31 12:00")
    sale_ids = ["hot"] * 100 + [f"R{number}" for number in range(200)]
    records = [
        (
            rng.choice(sale_ids),
            start + timedelta(minutes=30) * rng.randrange(60),
            has_refund,
        )
        for has_refund in rng.choices([True, False, None], [4, 4, 1], k=1500)
    ]
    pairs = [
        (sale_id, refund_at, refund_at - non_refund_at)
        for sale_id, non_refund_at, has_refund in records
        for other_id, refund_at, other_has_refund in records
        if (sale_id, has_refund, other_has_refund) == (other_id, False, True)
        and non_refund_at < refund_at <= non_refund_at + limit
    ]
    expected = {
        sale_id: (sale_id, refund_at - gap, refund_at)
        for sale_id, refund_at, gap in sorted(pairs, reverse=True)
    }
    df = table(
        spark, "reference_id string, sent_at timestamp, has_refund boolean", records
    )
    assert sorted(collect_rows(first_quick_refunds(df, limit))) == sorted(
        expected.values()
    )
