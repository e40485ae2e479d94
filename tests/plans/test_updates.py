import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, md5, sequence

from tallyhouse.catalog import JOB_REGISTRY
from tallyhouse.plans.mart.fact import FACT_COLUMNS
from tallyhouse.plans.mart.staging import stage_sales
from tallyhouse.plans.updates import jobs, restatement
from tallyhouse.plans.updates.deliveries import split_into_batches
from tallyhouse.plans.updates.restatement import MonthlyFact
from tallyhouse.plans.updates.retraction import RetractableFact
from tallyhouse.plans.updates.stores import (
    FactStore,
    LatestRecordStore,
    LeaderboardStore,
    MonthlyRevenueStore,
)
from tallyhouse.schema import AGENT, KEY
from tallyhouse.sources.provenance import InputChanged
from tests.support.compare import assert_same_rows, collect_rows, run_reference_query
from tests.support.faults import stopping_at
from tests.support.shuffles import track_shuffle_bytes
from tests.support.tables import (
    make_arrow_table,
    make_df,
    sale,
    table,
    update,
    write_data_folder,
)


def stage_updates(spark, *rows: dict):
    return stage_sales(make_df(spark, "export_updates", list(rows)))


@pytest.mark.parametrize(
    "name, stopped_write",
    [
        ("merge_updates_into_fact", "sales_fact/00000001"),
        ("refresh_agent_kpis", "agent_kpis/00000001"),
        ("latest_record_upsert", "latest_records/00000001"),
        ("retract_deliveries", "sales_fact/00000002"),
    ],
)
def test_rerun_completes_interrupted_job_without_double_counting(
    spark, awkward_dir, tmp_path, name, stopped_write
):
    with stopping_at(stopped_write):
        JOB_REGISTRY[name](spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        JOB_REGISTRY[name](spark, awkward_dir, str(tmp_path)),
        run_reference_query(name, awkward_dir),
    )


def test_merge_is_idempotent_and_preserves_maxima_and_full_agent_names(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    store.seed(
        stage_updates(
            spark, sale("R1", sales_agent_name="Lee, Zoe", total_amount="100")
        )
    )
    for _ in range(2):
        store.merge(
            stage_updates(
                spark,
                sale(
                    "R1",
                    sales_agent_name="Max",
                    total_amount="90",
                    returned_amount="10",
                ),
            )
        )
    merged = collect_rows(
        store.read_with_actions(), "sales_agent_list", "revenue_total", "merge_action"
    )
    assert merged == [("Lee, Zoe, Max", 90, "updated")]
    assert store.table.changes(after=1).isEmpty()


def test_update_propagates_to_all_agents_on_the_sale(spark, tmp_path):
    store = LeaderboardStore(spark, str(tmp_path))
    store.seed(
        stage_updates(spark, sale("R1", sales_agent_name="Ann", total_amount="100"))
    )
    store.merge(
        stage_updates(
            spark, sale("R1", sales_agent_name="Bob", total_rebill_amount="50")
        )
    )
    leaderboard = collect_rows(
        store.read_with_moves(), AGENT, "sales_count", "total_revenue", "old_revenue"
    )
    assert sorted(leaderboard) == [("Ann", 1, 150, 100), ("Bob", 1, 150, None)]


def test_month_with_no_remaining_sales_is_removed_from_report(spark, tmp_path):
    store = MonthlyRevenueStore(spark, str(tmp_path))
    store.seed(
        stage_updates(
            spark, sale("R1", subscription_start_date="2022-03-05", total_amount="100")
        )
    )
    store.merge(stage_updates(spark, sale("R1", order_date_kyiv="2022-01-31")))
    assert [
        (row.month_kyiv.month, row.revenue_total) for row in store.read().collect()
    ] == [(1, 100)]


def test_late_arriving_record_does_not_overwrite_newer_record(spark, tmp_path):
    store = LatestRecordStore(spark, str(tmp_path))
    correction = update(1, 1, "2024-02-01", "R1", total_amount="80")
    store.merge(stage_updates(spark, correction))
    store.merge(
        stage_updates(
            spark,
            update(2, 1, "2024-01-01", "R1", total_amount="100", country="US"),
            correction,
        )
    )
    assert collect_rows(store.read(), "total_amount", "country", "records_seen") == [
        (80, "N/A", 2)
    ]


@pytest.mark.parametrize(
    "name",
    ["merge_updates_into_fact", "restate_monthly_revenue", "stream_refund_alerts"],
)
def test_changed_export_raises_input_changed_error(spark, tmp_path, name):
    JOB_REGISTRY[name](
        spark,
        write_data_folder(tmp_path / "data", sales_export=[sale("OLD")]),
        f"{tmp_path}/out",
    )
    with pytest.raises(InputChanged, match="sales_export.parquet"):
        JOB_REGISTRY[name](
            spark,
            write_data_folder(tmp_path / "data", sales_export=[sale("NEW")]),
            f"{tmp_path}/out",
        )


def test_single_delivery_is_split_into_multiple_batches(spark):
    updates = make_df(
        spark,
        "export_updates",
        [update(7, line, "2024-01-01", "R1") for line in (1, 2, 2, 5)],
    )
    assert [
        collect_rows(batch, "line_no") for batch in split_into_batches(updates, 2)
    ] == [[(1,), (2,), (2,)], [(5,)]]


def test_restatements_accumulate_and_rewrite_only_affected_partitions_without_stale_rows(
    spark, tmp_path
):
    export = [
        sale("stays", order_date_kyiv="2022-01-05"),
        sale("moves", total_amount="7"),
    ]
    path = tmp_path / "out" / "monthly_sales_fact"

    def restate(*updates: dict) -> list[tuple]:
        data_dir = (
            write_data_folder(tmp_path / "data", sales_export=export)
            if not path.exists()
            else tmp_path / "data"
        )
        pq.write_table(
            make_arrow_table("export_updates", list(updates)),
            f"{data_dir}/export_updates.parquet",
        )
        restated = jobs.restate_monthly_revenue(spark, str(data_dir), f"{tmp_path}/out")
        return sorted(
            collect_rows(restated, "month_label", "revenue_change", "moved_out")
        )

    assert restate() == []
    january_files = set(path.glob("month_label=2022-01/*.parquet"))
    first_updates = sale("moves", order_date_kyiv="2022-02-01"), sale(
        "stays", order_date_kyiv="2021-01-01"
    )
    assert (
        restate(*first_updates)
        == restate(*first_updates)
        == [("2022-02", 7, 0), ("undated", -7, 1)]
    )
    second_update = sale("new", order_date_kyiv="2022-02-02", total_amount="1")
    assert restate(second_update) == [("2022-02", 8, 0), ("undated", -7, 1)]
    stored = sorted(collect_rows(spark.read.parquet(str(path)), KEY, "month_label"))
    assert stored == [("moves", "2022-02"), ("new", "2022-02"), ("stays", "2022-01")]
    assert (
        january_files
        and set(path.glob("month_label=2022-01/*.parquet")) == january_files
    )


def test_restatement_shuffles_unchanged_sales_only_when_compacting_small_files(
    spark, tmp_path, monkeypatch
):
    date_fields = {"order_date_kyiv": "2022-01-05"}
    export = stage_updates(spark, sale("R", **date_fields)).withColumn(
        "number", explode(sequence(lit(1), lit(20_000)))
    )
    fact = MonthlyFact(
        export.withColumn(KEY, md5(col("number").cast("string"))), str(tmp_path)
    )
    get_shuffle_bytes = track_shuffle_bytes(spark)
    fact.merge(stage_updates(spark, sale("new", **date_fields)))
    assert get_shuffle_bytes() < 20_000
    assert fact.read().count() == 20_001

    monkeypatch.setattr(restatement, "SMALL_FILES_PER_MONTH", 0)
    fact.merge(stage_updates(spark, sale("newer", **date_fields)))
    assert (fact.read().count(), len(fact.read().inputFiles())) == (20_002, 1)


@pytest.mark.parametrize(
    "stopped_write", ["/months", "monthly_sales_fact", "month_label=undated"]
)
def test_rerun_completes_interrupted_restatement(spark, tmp_path, stopped_write):
    export = stage_updates(spark, sale("R1"))
    updates = stage_updates(spark, sale("R1", order_date_kyiv="2022-02-01"))
    fact = MonthlyFact(export, str(tmp_path))
    with stopping_at(stopped_write):
        fact.merge(updates)
    MonthlyFact(export, str(tmp_path)).merge(updates)
    assert collect_rows(fact.read(), KEY, "month_label") == [("R1", "2022-02")]


def test_retraction_reverts_maxima_removes_agents_and_sales_and_survives_replay(
    spark, tmp_path
):
    fact = RetractableFact(spark, str(tmp_path))
    fact.seed(
        stage_updates(
            spark,
            sale("R1", sales_agent_name="Ann", total_amount="10"),
            sale("R2", total_amount="5"),
        )
    )
    updates = stage_updates(
        spark,
        update(
            1,
            1,
            "2024-01-01",
            "R1",
            sales_agent_name="Bob",
            total_amount="30",
            has_refund="yes",
        ),
        update(1, 2, "2024-01-01", "R2", total_amount="5"),
        update(2, 1, "2024-01-02", "R1", sales_agent_name="Ann", total_amount="20"),
        update(3, 1, "2024-01-03", "R3", total_amount="1"),
    )
    fact.merge(updates)
    fact.withdraw(table(spark, "delivery_id long", [(3,), (99,)]))
    with stopping_at("current_sales_fact"):
        fact.withdraw(table(spark, "delivery_id long", [(1,)]))
    assert sorted(collect_rows(fact.read(), KEY, "revenue_total")) == [
        ("R1", 30),
        ("R2", 5),
    ]
    fact.withdraw(table(spark, "delivery_id long", [(1,), (1,)]))
    fact.merge(updates)
    columns = (
        KEY,
        "sales_agent_list",
        "has_refund",
        "revenue_total",
        "retract_action",
        "old_revenue",
    )
    assert sorted(collect_rows(fact.read_with_actions(), *columns)) == [
        ("R1", "Ann", None, 20, "reverted", 30),
        ("R2", "N/A", None, 5, "unchanged", 5),
        ("R3", None, None, None, "deleted", 1),
    ]
    assert sorted(collect_rows(fact.withdrawn.read())) == [(1,), (3,), (99,)]


def test_restated_table_matches_full_rebuild(spark, awkward_dir, tmp_path):
    jobs.restate_monthly_revenue(spark, awkward_dir, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/monthly_sales_fact").select(*FACT_COLUMNS)
    assert_same_rows(stored, run_reference_query("stream_upsert_fact", awkward_dir))
