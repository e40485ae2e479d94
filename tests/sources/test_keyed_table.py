import re

import pytest
from pyspark.sql.functions import greatest

from tallyhouse.sources.keyed_table import KeyedTable
from tests.support.compare import collect_rows
from tests.support.faults import stopping_at
from tests.support.tables import table


@pytest.fixture
def prices(spark, tmp_path) -> KeyedTable:
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=3)
    upsert(keyed_table, a=1, b=2)
    return keyed_table


def upsert(keyed_table: KeyedTable, combine=None, **prices: int | None) -> None:
    keyed_table.upsert(
        table(keyed_table.spark, "id string, price int", list(prices.items())), combine
    )


def read_sorted_rows(
    keyed_table: KeyedTable, version: int | None = None
) -> list[tuple]:
    return sorted(
        collect_rows(
            KeyedTable(keyed_table.spark, keyed_table.path, ["id"]).read(version)
        )
    )


def test_all_versions_remain_readable_after_new_snapshot(prices):
    versions = [{"a": 1, "b": 2}]
    for change in [{"a": 5, "c": None}, {"a": 6}, {}, {"b": None, "c": 3}]:
        upsert(prices, **change)
        versions.append(versions[-1] | change)
    assert [read_sorted_rows(prices, version) for version in range(5)] == [
        sorted(rows.items()) for rows in versions
    ]


def test_upsert_stores_only_changed_rows(prices):
    upsert(prices, combine=greatest, a=0, b=7, c=1)
    assert sorted(collect_rows(prices.changes(after=0))) == [
        ("b", 7, {"id": "b", "price": 2}),
        ("c", 1, None),
    ]


def test_interrupted_upsert_keeps_previous_version_and_can_be_retried(prices):
    with stopping_at(prices.path):
        upsert(prices, a=9, c=9)
    assert read_sorted_rows(prices) == [("a", 1), ("b", 2)]
    upsert(prices, a=9, c=9)
    assert read_sorted_rows(prices) == [("a", 9), ("b", 2), ("c", 9)]


def test_writing_existing_version_raises(prices):
    with pytest.raises(ValueError, match="already at version 0"):
        prices.replace(prices.read(), version=0)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, f"{tmp_path}/nothing", ["id"]).read()


@pytest.fixture
def large(spark, tmp_path) -> KeyedTable:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    keyed_table = KeyedTable(
        session, f"{tmp_path}/it's large", ["id"], max_change_sets=2, kept_versions=1
    )
    keyed_table.upsert(
        session.range(50_000).selectExpr("string(id) AS id", "int(id) AS price")
    )
    return keyed_table


def inspect_snapshot_scan(df, capsys) -> tuple[str, bool]:
    """Return the snapshot's FileScan plan line and whether there is a shuffle between the scan and its join."""
    df.explain()
    between_join_and_scan, scan = re.search(
        r"Left(?:Anti|Semi)(.*?)(FileScan[^\n]*)", capsys.readouterr().out, re.DOTALL
    ).groups()
    return scan, "Exchange" in between_join_and_scan


def test_snapshot_is_not_shuffled_and_small_lookup_prunes_buckets(large, capsys):
    upsert(large, new=1)
    scan, shuffled = inspect_snapshot_scan(large.read(), capsys)
    assert "Bucketed: true" in scan and not shuffled
    matches = large.lookup(table(large.spark, "id string", [("77",), ("77",)]))
    scan, shuffled = inspect_snapshot_scan(matches, capsys)
    assert (
        "SelectedBucketsCount: 1 out of 8" in scan
        and "EqualTo(id,77)" in scan
        and not shuffled
    )
    assert collect_rows(matches) == [("77", 77)]
    assert (
        large.lookup(
            large.spark.range(45_000, 55_000).selectExpr("string(id) AS id")
        ).count()
        == 5000
    )


def test_snapshot_is_not_shuffled_when_shuffle_partitions_exceed_buckets(large, capsys):
    large.spark.conf.set("spark.sql.shuffle.partitions", 20)
    upsert(large, **{"7": -1, "45000": -2, "new": -3})
    keys = large.spark.range(45_000, 55_000).selectExpr("string(id) AS id")
    for df, expected_count in [
        (large.read(), 50_001),
        (large.lookup(keys), 5000),
        (large.without(keys), 45_001),
    ]:
        scan, shuffled = inspect_snapshot_scan(df, capsys)
        assert "Bucketed: true" in scan and not shuffled
        assert df.count() == expected_count
    assert sorted(collect_rows(large.without(keys).filter("price < 0"))) == [
        ("7", -1),
        ("new", -3),
    ]


def test_small_upserts_are_compacted_without_snapshot_rewrite_and_old_versions_expire(
    large, tmp_path
):
    for price in range(1, 6):
        upsert(large, **{"7": price, f"new{price}": price})
    version_folders = sorted(
        folder.name.split("-")[:2] for folder in tmp_path.glob("*/*")
    )
    assert [f"{int(number)} {kind}" for number, kind in version_folders] == [
        "0 snapshot",
        "4 overlay",
        "5 changes",
        "5 overlay",
    ]
    assert large.read().count() == 50_005
    assert [
        large.read(version).filter("id = '7'").first().price for version in (0, 4, 5)
    ] == [7, 4, 5]
    with pytest.raises(FileNotFoundError):
        large.read(2)
    with pytest.raises(LookupError):
        large.changes(after=2)


def test_superseded_folders_from_previous_run_are_listed_but_not_deleted(
    prices, tmp_path
):
    prices.replace(prices.read())
    existing_folders = set(tmp_path.iterdir())
    reopened_table = KeyedTable(prices.spark, prices.path, ["id"], kept_versions=0)
    reopened_table.replace(reopened_table.read())
    assert existing_folders < set(tmp_path.iterdir())
    assert [path.rpartition("/")[2] for path in reopened_table.superseded()] == [
        max(existing_folders).name
    ]
