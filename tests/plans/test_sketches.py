"""Check that sketch estimates are within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.audits import jobs
from tallyhouse.plans.audits.sketches import (
    FREQUENT_COLUMNS,
    QUANTILE_MEASURES,
    QUANTILES,
)
from tallyhouse.schema import AGENT, KEY
from tests.support.compare import collect_rows, run_reference_query
from tests.support.tables import sale, write_data_folder


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write sales with more IDs than the sketches hold, one ID at the 1% threshold and amounts beyond double precision."""
    rows = [
        sale(
            "one percent" if number % 100 == 0 else f"R{number}",
            total_amount=f"{10**13 + number}.0001",
        )
        for number in range(20_000)
    ]
    return write_data_folder(tmp_path_factory.mktemp("crowded"), sales_export=rows)


@pytest.fixture(params=["medium_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in run_reference_query("stage_sales", data_dir).to_pylist():
        sale_ts = row["order_ts_kyiv"] or row["subscription_start_ts_kyiv"]
        month = f"{sale_ts:%Y-%m}" if sale_ts else "undated"
        source = row["source"]
        for group in [
            (0, month, source),
            (1, month, "ALL"),
            (2, "ALL", source),
            (3, "ALL", "ALL"),
        ]:
            groups[group].append(row)
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(jobs.approx_distinct_sales(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for group, rows in groups.items():
        expected_counts = [
            pytest.approx(len({row[name] for row in rows}), rel=0.05, abs=2)
            for name in (KEY, AGENT)
        ]
        assert estimates[group] == (len(rows), *expected_counts)


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    fact = run_reference_query("build_sales_fact", data_dir)
    groups = defaultdict(list)
    for measure in QUANTILE_MEASURES:
        for product, value in collect_rows(
            fact.select(["product_code", measure]).drop_null().sort_by(measure)
        ):
            groups[product, measure].append(value)
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(jobs.approx_amount_quantiles(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for group, values in groups.items():
        count, *quantile_estimates = estimates[group]
        assert count == len(values)
        for probability, estimate in zip(QUANTILES.values(), quantile_estimates):
            assert estimate in values
            assert bisect_right(values, estimate) >= math.floor(
                (probability - 0.002) * count
            )
            assert bisect_left(values, estimate) < math.ceil(
                (probability + 0.002) * count
            )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    raw = pq.read_table(f"{data_dir}/sales_export.parquet")
    counts = Counter(
        (name, label)
        for name in FREQUENT_COLUMNS
        for label in raw[name].to_pylist()
        if label
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(jobs.approx_frequent_values(spark, data_dir))
    }
    assert {
        value for value, count in counts.items() if count * 100 >= len(raw)
    } <= estimates.keys()
    for value, stats in estimates.items():
        assert counts[value] * 200 >= len(raw)
        assert stats == (pytest.approx(counts[value], abs=len(raw) / 400), len(raw))
