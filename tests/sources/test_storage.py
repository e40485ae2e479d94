from datetime import datetime
from types import SimpleNamespace

import pytest

from tallyhouse.sources.report_files import export_csv, read_exported_csv
from tallyhouse.sources.storage import refresh_table, replace_partitions, store_layer
from tallyhouse.sources.workspace import CHECKPOINT_DIR_KEY, shared_folder
from tests.support.compare import collect_rows
from tests.support.tables import table


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_refresh_fully_overwrites_previous_data(spark, tmp_path):
    store_layer(spark.range(100), str(tmp_path), "numbers")
    store_layer(spark.range(1), str(tmp_path), "numbers")
    assert (
        collect_rows(spark.sql("SELECT * FROM numbers"))
        == collect_rows(spark.read.parquet(f"{tmp_path}/numbers"))
        == [(0,)]
    )


@pytest.mark.parametrize("write", [refresh_table, export_csv])
def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_replace_partitions_overwrites_or_clears_only_targeted_partitions(
    spark, tmp_path
):
    path = str(tmp_path)
    schema = "id int, part string"
    refresh_table(
        table(spark, schema, [(1, "kept"), (2, "replaced"), (3, "emptied")]),
        path,
        ["part"],
    )
    replace_partitions(
        table(spark, schema, [(4, "replaced")]), path, "part", emptied=["emptied"]
    )
    assert sorted(collect_rows(spark.read.parquet(path))) == [
        (1, "kept"),
        (4, "replaced"),
    ]


def test_cluster_uses_configured_shared_folder_without_local_fallback():
    assert (
        shared_folder(make_fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(make_fake_cluster_session({}))


def test_reports_are_written_as_plain_csv(spark, tmp_path):
    rows = [(datetime(2022, 1, 1), 'Cy "the closer", Jr', None), (None, "Ann", 0.5)]
    export_csv(
        table(spark, "month timestamp_ntz, name string, growth double", rows).coalesce(
            1
        ),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("*.csv")
    assert (
        file.read_text()
        == 'month,name,growth\n2022-01-01 00:00:00,"Cy ""the closer"", Jr",\n,Ann,0.5\n'
    )


def test_multi_file_csv_round_trip_preserves_values_and_order(spark, tmp_path):
    names = [
        " Ann ",
        " ",
        "null",
        "#1",
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
        "\\",
        '\\"',
        "Відділ \U0001f600",
        "x" * 50_000,
    ]
    rows = [(name, position) for position, name in enumerate(names * 3)]
    schema = "name string, place int"
    export_csv(
        table(spark, schema, rows)
        .repartitionByRange(12, "place")
        .sortWithinPartitions("place"),
        str(tmp_path),
    )
    assert (
        collect_rows(
            read_exported_csv(spark, str(tmp_path), schema).orderBy("file_order"),
            "name",
            "place",
        )
        == rows
    )
