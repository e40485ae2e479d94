"""Tests for file-source streaming queries, with synthetic files and deliveries arriving between runs."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.schema import KEY
from tallyhouse.streaming import ingest, jobs, monitors
from tallyhouse.streaming.inputs import watch_landing_folder, watch_updates
from tallyhouse.streaming.runner import BatchLog
from tests.support.compare import collect_rows
from tests.support.tables import (
    make_arrow_table,
    to_csv_text,
    parse_utc_timestamp,
    sale,
    update,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


def run_micro_batches(
    spark, start_query, inbox, out_dir: str, deliveries: list[list[dict]]
) -> None:
    for batch_no, rows in enumerate(deliveries):
        pq.write_table(
            make_arrow_table("export_updates", rows), inbox / f"{batch_no}.parquet"
        )
        start_query(watch_updates(spark, str(inbox)), out_dir).awaitTermination()


def test_replay_runs_multiple_micro_batches(spark, small_dir, tmp_path):
    jobs.stream_quality_windows(spark, small_dir, str(tmp_path))
    assert len(list(tmp_path.glob("checkpoints/*/commits/[0-9]*"))) == 2


def test_duplicate_file_with_different_name_is_logged_but_not_loaded(
    spark, inbox, out_dir
):
    original_csv = to_csv_text([sale("R1"), sale("R1"), sale(None)])
    for files in [
        {"a": original_csv, "b": "junk"},
        {"c": original_csv, "d": to_csv_text([sale("R1"), sale("R2")])},
    ]:
        for name, text in files.items():
            (inbox / f"{name}.csv").write_text(text)
        ingest.start_loading_files(
            watch_landing_folder(spark, str(inbox)), out_dir
        ).awaitTermination()
    seen_files, staged = (
        BatchLog(spark, f"{out_dir}/{name}").read()
        for name in (ingest.SEEN_FILES, ingest.STAGED_RECORDS)
    )
    statuses = {"a.csv": "ok", "b.csv": "bad_header", "c.csv": "resent", "d.csv": "ok"}
    assert dict(collect_rows(seen_files, "file_name", "verdict")) == statuses
    assert sorted(collect_rows(staged, KEY)) == [("R1",)] * 3 + [("R2",)]


def test_update_lines_are_processed_once_regardless_of_lateness(spark, inbox, out_dir):
    old_updates = [update(1, 1, "2020-01-01", "R1"), update(1, 2, "2020-01-01", "")]
    deliveries = [
        [*old_updates, update(9, 1, "2024-01-01", "R1")],
        [*old_updates, update(2, 1, "2020-01-02", "R1")],
    ]
    run_micro_batches(spark, ingest.start_staging_updates, inbox, out_dir, deliveries)
    lines_by_table = {
        name: sorted(
            collect_rows(
                BatchLog(spark, f"{out_dir}/{name}").read(), "delivery_id", "line_no"
            )
        )
        for name in (ingest.STAGED_UPDATES, ingest.REJECTED_UPDATES)
    }
    assert lines_by_table == {
        ingest.STAGED_UPDATES: [(1, 1), (2, 1), (9, 1)],
        ingest.REJECTED_UPDATES: [(1, 2)],
    }


def test_refund_matches_late_arriving_non_refund_record(spark, inbox, out_dir):
    non_refund_times = {
        "just in time": "2024-01-01",
        "too early": "2023-12-31 23:59:59.999999",
        "same instant": "2024-01-15",
    }
    refunds = [
        update(1, line_no, "2024-01-15", name, has_refund="yes")
        for line_no, name in enumerate(non_refund_times)
    ]
    non_refunds = [
        update(2, line_no, sent_at, name, has_refund="no")
        for line_no, (name, sent_at) in enumerate(non_refund_times.items())
    ]
    run_micro_batches(
        spark, monitors.start_quick_refunds, inbox, out_dir, [refunds, non_refunds]
    )
    actual = collect_rows(monitors.quick_refund_table(spark, out_dir).read())
    assert actual == [
        (
            "just in time",
            parse_utc_timestamp("2024-01-01"),
            parse_utc_timestamp("2024-01-15"),
        )
    ]
