from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import rand

from tallyhouse.operators.quality import QualityCheckError
from tallyhouse.plans.agents.discounts import high_discount_agents
from tallyhouse.plans.agents.performance import agent_kpis
from tallyhouse.plans.mart import jobs, layers
from tallyhouse.plans.mart.build import (
    CHECK_REPORT,
    LOADED_FILES,
    build_mart,
    open_mart,
)
from tallyhouse.plans.mart.fact import (
    consolidate_sales,
    build_credited_sales,
    sale_time,
    sales_fact,
)
from tallyhouse.plans.mart.staging import stage_for_dating, stage_sales
from tallyhouse.plans.revenue.growth import revenue_mom
from tallyhouse.schema import KEY, RAW_COLUMNS, SALE_LABELS
from tallyhouse.sources.tables import read_sales_export
from tests.support.compare import assert_same_rows, collect_rows, run_reference_query
from tests.support.example import EXAMPLE_CSV
from tests.support.faults import stopping_at
from tests.support.tables import (
    to_csv_text,
    parse_utc_timestamp,
    make_file_record,
    sale,
    write_data_folder,
)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> dict:
    example_dir = tmp_path_factory.mktemp("example")
    (example_dir / "export.csv").write_text(EXAMPLE_CSV, "utf-8")
    report_df = build_mart(
        spark, f"{example_dir}/export.csv", f"{example_dir}/mart", strict=True
    )
    return open_mart(spark, f"{example_dir}/mart") | {"report": report_df}


def test_example_passes_all_seven_checks(example):
    metrics = collect_rows(
        example["report"],
        "passed",
        "raw_rows",
        "staged_rows",
        "fact_rows",
        "revenue_total",
    )
    assert metrics == [(True, 9, 8, 5, 2300)] * 7


def test_example_fact_table_has_expected_rows(example):
    columns = (
        KEY,
        "country",
        "source",
        "sales_agent_list",
        "order_ts_ny",
        "days_to_refund",
        "has_refund",
    )
    assert sorted(collect_rows(example[layers.FACT], *columns, "revenue_total")) == [
        ("R1", "US", "CHAT", "Ann, Bob", datetime(2022, 1, 26, 13, 11), 1, True, 1100),
        ("R2", "N/A", "N/A", "Ann, Cy", datetime(2022, 2, 3, 2, 5), None, None, 550),
        ("R3", "DE", "CALL", "Cy", None, None, True, 0),
        ("R4", "DE", "EMAIL", "N/A", datetime(2022, 4, 30, 18, 30), None, False, 550),
        ("R5", "FR", "CALL", "Dee", None, None, False, 100),
    ]


def test_example_monthly_revenue_omits_empty_month_and_undated_sale(example):
    assert collect_rows(revenue_mom(example[layers.FACT])) == [
        (datetime(2022, 1, 1), 1100, None, None),
        (datetime(2022, 2, 1), 550, 1100, -50),
        (datetime(2022, 4, 1), 0, 550, -100),
        (datetime(2022, 5, 1), 550, 0, None),
    ]


def test_example_leaderboard_skips_rank_after_tie(example):
    assert collect_rows(agent_kpis(build_credited_sales(example[layers.STAGED]))) == [
        ("Ann", 2, 1650, 825, 30, 1),
        ("Bob", 1, 1100, 1100, 40, 2),
        ("Cy", 2, 550, 275, 20, 3),
        ("N/A", 1, 550, 550, 0, 3),
        ("Dee", 1, 100, 100, 20, 5),
    ]


def test_high_discount_agents_includes_duplicate_rows_in_average(example):
    assert collect_rows(
        high_discount_agents(build_credited_sales(example[layers.STAGED]))
    ) == [
        ("Bob", 40, 20, 20),
        ("Ann", pytest.approx(100 / 3), 20, pytest.approx(40 / 3)),
    ]


def test_fact_table_is_invariant_to_duplicates_row_order_and_partitioning(
    spark, awkward_dir
):
    raw_df = read_sales_export(spark, awkward_dir)
    shuffled_df = raw_df.union(raw_df).orderBy(rand(1)).repartition(7)
    fact_df = sales_fact(consolidate_sales(stage_sales(shuffled_df)))
    assert_same_rows(fact_df, run_reference_query("build_sales_fact", awkward_dir))


def test_stage_for_dating_yields_same_sale_times_as_full_staging(spark, awkward_dir):
    raw_df = read_sales_export(spark, awkward_dir)
    actual_df, expected_df = (
        consolidate_sales(stage(raw_df)).select(KEY, sale_time())
        for stage in (stage_for_dating, stage_sales)
    )
    assert_same_rows(actual_df, expected_df)


def test_strict_staging_fails_only_on_quarantined_rows(spark, awkward_dir):
    with pytest.raises(SparkRuntimeException, match="Malformed value"):
        jobs.stage_sales(spark, awkward_dir, strict=True).collect()
    quarantined_df = jobs.quarantine_malformed_rows(spark, awkward_dir).select(
        *RAW_COLUMNS
    )
    valid_df = read_sales_export(spark, awkward_dir).exceptAll(quarantined_df)
    assert_same_rows(spark.table(layers.STAGED), stage_sales(valid_df, strict=True))


def test_range_checks_are_inclusive_and_raise_when_must_pass_is_set(spark, tmp_path):
    rows = [
        sale("at the bounds", number_of_rebills="0", returned_amount="9999999999"),
        sale("below", number_of_rebills="-1", returned_amount="9999999999.0001"),
    ]
    data_dir = write_data_folder(tmp_path, sales_export=rows)
    assert (
        collect_rows(jobs.list_range_violations(spark, data_dir), KEY)
        == [("below",)] * 2
    )
    with pytest.raises(QualityCheckError, match=r"between\(revenue_total\): 1"):
        jobs.check_sales_fact(spark, data_dir, must_pass=True)


def test_interrupted_build_cannot_be_opened_and_completes_on_retry(
    spark, awkward_dir, tmp_path
):
    with stopping_at(layers.FACT):
        jobs.build_sales_mart(spark, awkward_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="did not finish"):
        open_mart(spark, str(tmp_path))
    report_df = jobs.build_sales_mart(spark, awkward_dir, str(tmp_path))
    assert_same_rows(report_df, run_reference_query("build_sales_mart", awkward_dir))
    assert (
        open_mart(spark, str(tmp_path))[layers.FACT].count()
        == report_df.first().fact_rows
    )


def test_rebuild_interrupted_at_any_layer_preserves_previous_build(spark, tmp_path):
    def run_build(*ids: str) -> None:
        (tmp_path / "export.csv").write_text(to_csv_text([*map(sale, ids)]))
        build_mart(spark, f"{tmp_path}/export.csv", f"{tmp_path}/mart")

    def read_ids_by_layer() -> list[list[tuple]]:
        tables = open_mart(spark, f"{tmp_path}/mart")
        return [
            sorted(collect_rows(tables[name], KEY))
            for name in (layers.RAW, layers.STAGED, layers.FACT)
        ]

    run_build("OLD")
    for layer in (LOADED_FILES, layers.STAGED, layers.FACT, CHECK_REPORT):
        with stopping_at(layer):
            run_build("NEW1", "NEW2")
        assert read_ids_by_layer() == [[("OLD",)]] * 3
    run_build("NEW1", "NEW2")
    assert read_ids_by_layer() == [[("NEW1",), ("NEW2",)]] * 3


def test_correction_report_lists_malformed_cells(spark, tmp_path):
    rows = [
        sale(
            "R1", total_amount="ten", order_date_kyiv="2022-02-30", discount_amount="1"
        ),
        sale("R2"),
    ]
    result_df = jobs.export_rows_to_correct(
        spark, write_data_folder(tmp_path, sales_export=rows), f"{tmp_path}/out"
    )
    assert collect_rows(result_df, KEY, "bad_columns") == [
        ("R1", "order_date_kyiv,total_amount")
    ]
    (report_path,) = tmp_path.glob("out/cells_to_correct/*.csv")
    assert (
        report_path.read_text()
        == "reference_id,header,text\nR1,Order Date Kyiv,2022-02-30\nR1,Total Amount ($),ten\n"
    )


def test_master_table_canonicalizes_ids_and_names_and_reconciles_row_counts(
    spark, tmp_path
):
    unique_match, ambiguous_match = (
        {"order_date_kyiv": f"2022-01-0{day} 10:00", "total_amount": "5"}
        for day in (1, 2)
    )
    rows = [
        *[sale("7", sales_agent_name="Anna")] * 2,
        sale("007", sales_agent_name="ana", **unique_match),
        sale(None, sales_agent_name="Bob", **unique_match),
        *[sale(reference_id, **ambiguous_match) for reference_id in ("8", "9", "")],
        *[sale("00", total_amount=amount) for amount in ("1", "1", "1.0")],
        sale(None, sales_agent_name="ana"),
    ]
    master_df = jobs.build_master_sales(
        spark, write_data_folder(tmp_path, sales_export=rows)
    )
    assert sorted(
        collect_rows(
            master_df, "id_kind", "raw_rows", KEY, "sales_agent_list", "revenue_total"
        )
    ) == [
        ("known", 1, "8", "N/A", 5),
        ("known", 1, "9", "N/A", 5),
        ("known", 4, "7", "Anna, Bob", 5),
        ("missing", 1, None, "Anna", 0),
        ("placeholder", 1, None, "N/A", 1),
        ("placeholder", 2, None, "N/A", 1),
    ]
    assert sorted(collect_rows(spark.table("master_values"))) == [
        (KEY, "007", "7"),
        ("sales_agent_name", "ana", "Anna"),
    ]
    assert collect_rows(
        spark.table("rows_to_review"), "order_date_kyiv", "candidate_count"
    ) == [("2022-01-02 10:00", 2)]


def test_lineage_traces_value_to_earliest_source_record(spark, tmp_path):
    later_csv = to_csv_text([sale("R1", total_amount="5.00", has_refund="no")]).encode()
    amount_rows = [sale("R1", total_amount=amount) for amount in ("4", "$5", "$5")]
    earlier_csv = to_csv_text([sale(None, country="two\nlines"), *amount_rows])
    files = [
        make_file_record(1, later_csv),
        make_file_record(2, later_csv),
        {
            **make_file_record(3, earlier_csv.encode()),
            "landed_at": parse_utc_timestamp("2023-01-01"),
        },
    ]
    lineage_df = jobs.trace_sale_values(
        spark, write_data_folder(tmp_path, export_files=files)
    )
    lineage_by_column = {
        column: lineage
        for column, *lineage in collect_rows(lineage_df.drop(KEY, "file_name"))
    }
    label_lineage = dict.fromkeys(SALE_LABELS, [3, 2, None, 3])
    assert lineage_by_column == {
        "total_amount": [3, 3, "$5", 3],
        "has_refund": [1, 1, "no", 2],
        **label_lineage,
    }


def test_export_overwrites_reports_and_writes_header_for_empty_input(
    spark, small_dir, empty_dir, tmp_path
):
    for data_dir in (small_dir, empty_dir):
        jobs.export_reports_csv(spark, data_dir, str(tmp_path))
    file_contents = [file.read_text() for file in tmp_path.glob("revenue_mom/*.csv")]
    assert file_contents == ["month_kyiv,revenue_total,prev_rev,mom_growth_pct\n"]
