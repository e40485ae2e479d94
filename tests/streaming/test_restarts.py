"""Check that a stream interrupted mid-batch and restarted with more input and different batching matches a full rebuild."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import JOB_REGISTRY
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.provenance import InputChanged
from tallyhouse.sources.workspace import shared_folder
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.faults import stopping_at
from tests.support.tables import update, write_data_folder

# The last table each job writes in a micro-batch. Failing on that write makes the replay repeat all the others.
LAST_TABLE_BY_JOB = {
    "stream_load_export_files": "/staged_records/",
    "stream_stage_updates": "/rejected_updates/",
    "stream_upsert_fact": "-changes-",
    "stream_revenue_mom": "/revenue_mom/",
    "stream_agent_kpis": "/agent_kpis/",
    "stream_quality_windows": "/quality_windows/",
    "stream_refund_alerts": "/refund_alerts/",
    "stream_quick_refunds": "/quick_refunds/",
}


def write_input_parts(source_dir: str, data_dir: Path, parts: range) -> None:
    """Split export_updates and export_files into four parts and write each selected part as a file under data_dir."""
    for name in ("export_updates", "export_files"):
        rows = pq.read_table(f"{source_dir}/{name}.parquet")
        folder = data_dir / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        for part in parts:
            pq.write_table(
                rows.take(list(range(part, len(rows), 4))), folder / f"{part}.parquet"
            )


@pytest.mark.parametrize("first_files", [1, 3])
@pytest.mark.parametrize("name", LAST_TABLE_BY_JOB)
def test_restarted_stream_has_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, name, first_files
):
    data_dir = tmp_path / "data"
    out_dir = f"{tmp_path}/out"
    write_input_parts(awkward_dir, data_dir, range(first_files))
    shutil.copy(f"{awkward_dir}/sales_export.parquet", data_dir)
    with stopping_at(LAST_TABLE_BY_JOB[name], write_no=2):
        JOB_REGISTRY[name](spark, str(data_dir), out_dir, batches=3)
    write_input_parts(awkward_dir, data_dir, range(first_files, 4))
    assert_same_rows(
        JOB_REGISTRY[name](spark, str(data_dir), out_dir, batches=1),
        run_reference_query(name, awkward_dir),
    )


def test_rewritten_input_file_raises_input_changed_error(spark, tmp_path):
    updates = [update(1, line_no, "2024-01-01", "R1") for line_no in range(1, 9)]
    run_job = JOB_REGISTRY["stream_stage_updates"]
    assert (
        run_job(
            spark,
            write_data_folder(tmp_path / "data", export_updates=updates[:4]),
            f"{tmp_path}/out",
        ).count()
        == 4
    )
    with pytest.raises(InputChanged, match="export_updates.parquet"):
        run_job(
            spark,
            write_data_folder(tmp_path / "data", export_updates=updates),
            f"{tmp_path}/out",
        )


def test_micro_batches_clean_up_temporary_folders(spark, small_dir, tmp_path):
    folders_before = Folder(spark, shared_folder(spark)).names()
    JOB_REGISTRY["stream_agent_kpis"](spark, small_dir, str(tmp_path))
    assert sorted(Folder(spark, shared_folder(spark)).names()) == sorted(folders_before)
