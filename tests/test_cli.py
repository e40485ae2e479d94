import csv
from pathlib import Path

import pytest

from tallyhouse.catalog import JOB_REGISTRY
from tallyhouse.cli import CHECKS_FAILED, SUCCESS, main
from tests.support.example import EXAMPLE_CSV

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


def read_csv_records(csv_dir: Path) -> list[dict]:
    texts = [file.read_text("utf-8") for file in sorted(csv_dir.glob("*.csv"))]
    return [record for text in texts for record in csv.DictReader(text.splitlines())]


def test_build_then_check_report_and_query(tmp_path):
    export_path = tmp_path / "export.csv"
    mart_dir = tmp_path / "mart"
    export_path.write_text(EXAMPLE_CSV, "utf-8")
    assert (
        run_cli("build", export_path, mart_dir, "--trusted")
        == run_cli("check", mart_dir)
        == SUCCESS
    )

    run_cli("report", mart_dir, tmp_path / "reports")
    agent_kpis = read_csv_records(tmp_path / "reports" / "agent_kpis")
    assert [record["sales_agent_name"] for record in agent_kpis] == [
        "Ann",
        "Bob",
        "Cy",
        "N/A",
        "Dee",
    ]

    run_cli(
        "sql",
        mart_dir,
        "SELECT count(*) AS sales FROM sales_fact",
        "--csv",
        tmp_path / "answer",
    )
    assert read_csv_records(tmp_path / "answer") == [{"sales": "5"}]


def test_failed_check_sets_exit_code(tmp_path, capsys):
    (tmp_path / "export.csv").write_text(
        EXAMPLE_CSV.replace(";100;20;0;120;", ";100;20;-1;120;"), "utf-8"
    )
    assert run_cli("build", tmp_path / "export.csv", tmp_path / "mart") == CHECKS_FAILED
    assert "|between|number_of_rebills|1|false|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_build_reports_rejected_files_and_preserves_mart_on_empty_input(
    tmp_path, capsys
):
    exports_dir = tmp_path / "exports"
    empty_input_dir = tmp_path / "empty"
    mart_dir = tmp_path / "mart"
    exports_dir.mkdir()
    empty_input_dir.mkdir()
    (exports_dir / "junk.CSV").write_text("junk")
    run_cli("build", exports_dir, mart_dir)
    assert "Files refused: 1" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no CSV files"):
        run_cli("build", empty_input_dir, mart_dir)
    run_cli("sql", mart_dir, "SELECT verdict FROM refused_files")
    assert "bad_header" in capsys.readouterr().out


def test_runs_job_by_name(spark, small_dir, tmp_path):
    assert (
        run_cli("run", "peek_order_dates", small_dir, "--parquet", tmp_path) == SUCCESS
    )
    assert spark.read.parquet(str(tmp_path)).count() == 20


def test_rejects_unsupported_job_option(small_dir):
    with pytest.raises(SystemExit, match="revenue_mom takes no --cutoff"):
        run_cli("run", "revenue_mom", small_dir, "--cutoff", "2023-01-01")


def test_lists_all_jobs(capsys):
    run_cli("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOB_REGISTRY
    )


def test_readme_documents_all_jobs():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [name for name in JOB_REGISTRY if f"| `{name}`" not in readme] == []
