"""Check that every job with a DuckDB reference query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import JOB_REGISTRY
from tallyhouse.plans.statements import list_jobs_with_statements
from tests.support.compare import (
    assert_same_rows,
    get_normalized_schema,
    collect_rows,
    run_reference_query,
)

SORT_KEY_BY_JOB = {
    "revenue_mom": "month_kyiv",
    "agent_kpis": "sales_agent_name",
    "high_discount_agents": "sales_agent_name",
    "peek_order_dates": "order_date_kyiv",
}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since query planning dominates runtime on small tables."""

    def run_case(name, data_dir):
        return JOB_REGISTRY[name](spark, data_dir).toArrow(), run_reference_query(
            name, data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_case, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", list_jobs_with_statements())
def test_job_matches_reference_query(outcomes, name, folder):
    actual, expected = outcomes.pop((name, folder)).result()
    assert get_normalized_schema(actual) == get_normalized_schema(expected)
    assert_same_rows(actual, expected)
    if name in SORT_KEY_BY_JOB:
        assert collect_rows(actual, SORT_KEY_BY_JOB[name]) == collect_rows(
            expected, SORT_KEY_BY_JOB[name]
        )
