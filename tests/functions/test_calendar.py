from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions.calendar import (
    to_instant,
    month_label,
    to_local_time,
    whole_days_between,
)
from tests.support.values import evaluate_expressions


def to_utc_at_later_offset(local_time: datetime, zone: str) -> datetime:
    return max(
        local_time.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(timezone.utc)
        for fold in (0, 1)
    )


@pytest.mark.parametrize(
    "zone", ["Europe/Kyiv", "America/New_York", "Australia/Lord_Howe"]
)
def test_dst_gaps_and_overlaps_resolve_to_later_instant(spark, zone):
    local_times = [
        datetime(2021, 12, 30) + step * timedelta(minutes=15) for step in range(36_000)
    ]
    instants = evaluate_expressions(
        spark, "timestamp_ntz", local_times, to_instant(col("value"), zone)
    )
    assert instants == {
        local_time: to_utc_at_later_offset(local_time, zone)
        for local_time in local_times
    }


def test_converts_kyiv_time_to_utc_and_new_york(spark):
    cases = [
        ("2022-01-26 20:11", "2022-01-26 18:11", "2022-01-26 13:11"),
        ("2022-03-20 12:00", "2022-03-20 10:00", "2022-03-20 06:00"),
        ("2022-03-27 03:30", "2022-03-27 01:30", "2022-03-26 21:30"),
        ("2022-10-30 03:30", "2022-10-30 01:30", "2022-10-29 21:30"),
        ("1500-01-01 12:00", "1500-01-01 09:57:56", "1500-01-01 05:01:54"),
        ("9999-12-31 23:59", "9999-12-31 21:59", "9999-12-31 16:59"),
    ]
    expected = {
        kyiv: (utc, new_york)
        for kyiv, utc, new_york in (map(datetime.fromisoformat, case) for case in cases)
    }
    instant = to_instant(col("value"), "Europe/Kyiv")
    local_time_exprs = to_local_time(instant, "UTC"), to_local_time(
        instant, "America/New_York"
    )
    assert (
        evaluate_expressions(spark, "timestamp_ntz", expected, *local_time_exprs)
        == expected
    )


def test_whole_days_truncate_toward_zero(spark):
    start = datetime(2022, 3, 26, 20)
    hours_to_days = {36: 1, 24: 1, 23: 0, -23: 0, -36: -1}
    expected = {
        start + timedelta(hours=hours): days for hours, days in hours_to_days.items()
    }
    days = whole_days_between(lit(str(start)).cast("timestamp_ntz"), col("value"))
    assert evaluate_expressions(
        spark, "timestamp_ntz", [*expected, None], days
    ) == expected | {None: None}


def test_month_labels(spark):
    expected = {
        datetime(2022, 1, 31, 23, 59): "2022-01",
        datetime(987, 6, 5): "0987-06",
        None: "undated",
    }
    assert (
        evaluate_expressions(
            spark, "timestamp_ntz", expected, month_label(col("value"))
        )
        == expected
    )
