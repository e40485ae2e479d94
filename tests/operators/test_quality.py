import pytest

from tallyhouse.operators import quality
from tallyhouse.operators.quality import (
    AcceptedValues,
    Between,
    QualityCheckError,
    NotNull,
    Unique,
)
from tests.support.compare import collect_rows
from tests.support.tables import table

SCHEMA = "id string, source string, rebills int"
SUITE = [
    NotNull("id"),
    Unique("id"),
    Between("rebills", lo=0),
    AcceptedValues("source", ["CALL", "CHAT"]),
]


@pytest.fixture
def damaged(spark):
    rows = [
        ("R1", "CALL", 0),
        ("R1", "CHAT", 5),
        ("R1", None, None),
        (None, "call", -1),
        (None, "CALL", 9),
    ]
    return table(spark, SCHEMA, rows)


def test_each_check_returns_its_violations(damaged):
    assert quality.check_not_null(damaged, "id").count() == 2
    assert collect_rows(quality.check_unique(damaged, "id")) == [("R1", 3)]
    assert collect_rows(
        quality.check_accepted_values(damaged, "source", ["CALL", "CHAT"]), "source"
    ) == [("call",)]


@pytest.mark.parametrize(
    "bounds, outside",
    [
        ({"lo": 0}, [-1]),
        ({"hi": 5}, [9]),
        ({"lo": 0, "hi": 9, "strict": True}, [0, -1, 9]),
    ],
)
def test_bounds_are_inclusive_unless_strict_and_nulls_pass(damaged, bounds, outside):
    assert [
        row.rebills
        for row in quality.check_between(damaged, "rebills", **bounds).collect()
    ] == outside


def test_suite_runs_all_checks_and_reports_failures(damaged):
    report_df = quality.run_checks(damaged, [*SUITE, Between("rebills", hi=9)])
    assert sorted(collect_rows(report_df)) == [
        ("accepted_values", "source", 1, False),
        ("between", "rebills", 0, True),
        ("between", "rebills", 1, False),
        ("not_null", "id", 2, False),
        ("unique", "id", 1, False),
    ]
    assert not quality.suite_passed(report_df)
    with pytest.raises(QualityCheckError, match=r"not_null\(id\): 2"):
        quality.require_passed(report_df)


def test_empty_table_passes_all_checks(spark):
    report_df = quality.require_passed(
        quality.run_checks(table(spark, SCHEMA, []), SUITE)
    )
    assert report_df.count() == len(SUITE)


def test_rejects_unbounded_range_check_and_empty_suite(damaged):
    with pytest.raises(ValueError, match="at least one bound"):
        Between("rebills")
    with pytest.raises(ValueError, match="at least one check"):
        quality.run_checks(damaged, [])
