"""Tests for the physical plan properties that determine performance at scale."""

import re
from pathlib import Path

import pytest

from tallyhouse.catalog import JOB_REGISTRY
from tallyhouse.plans.revenue import breakdowns


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job_name: str, mode: str = "formatted") -> str:
        JOB_REGISTRY[job_name](spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("stage_sales", 0),
        ("normalize_timestamps", 0),
        ("consolidate_sales", 1),
        ("revenue_mom", 3),
    ],
)
def test_core_jobs_have_expected_shuffles_and_no_python_udfs_or_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Pandas|Join", plan)


def test_blank_id_filter_is_pushed_down_to_scan(plan_of):
    assert "Not(EqualTo(reference_id,))" in plan_of("stage_sales")


@pytest.mark.parametrize(
    "name, columns",
    [
        ("order_parse_coverage", "order_date_kyiv"),
        (
            "revenue_mom",
            "order_date_kyiv subscription_start_date total_amount total_rebill_amount returned_amount",
        ),
        (
            "agent_split_credit",
            "sales_agent_name total_amount total_rebill_amount returned_amount",
        ),
    ],
)
def test_report_scans_export_once_with_column_pruning(plan_of, name, columns):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert set(re.findall(r"(\w+):string", read_schema)) == {
        "reference_id",
        *columns.split(),
    }


@pytest.mark.parametrize("tasks", [100, 200])
def test_cube_repartitions_by_input_size_before_expand(
    plan_of, small_dir, monkeypatch, tasks
):
    input_bytes = Path(small_dir, "sales_export.parquet").stat().st_size
    monkeypatch.setattr(breakdowns, "CUBE_INPUT_BYTES_PER_TASK", input_bytes // tasks)
    plan = plan_of("revenue_cube", "simple")
    assert "sales_agent_name" not in plan.partition("Expand")[0]
    shuffle = re.search(r"Expand.*?(Exchange[^\n]*)", plan, re.DOTALL)[1]
    assert re.search(
        rf"\(sales_agent_name#\d+, {input_bytes // (input_bytes // tasks)}\), REPARTITION_BY_NUM",
        shuffle,
    )


def test_audit_sample_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of("stratified_audit_sample"))


@pytest.mark.parametrize("name", ["fact_change_feed", "refund_delay_distribution"])
def test_semi_join_filters_sales_before_parsing(plan_of, name):
    (between_scan_and_filter,) = re.findall(
        r"LeftSemi(.*?)FileScan", plan_of(name, "simple"), re.DOTALL
    )
    assert "RLIKE" not in between_scan_and_filter


@pytest.mark.parametrize("strict", [False, True])
def test_staging_codegen_stays_under_jit_method_size_limit(
    spark, small_dir, capsys, strict
):
    JOB_REGISTRY["stage_sales"](spark, small_dir, strict).explain("codegen")
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(max_method_size) < 8000
