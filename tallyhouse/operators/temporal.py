"""Parse timestamps and derive date and time columns. None of these operators shuffles."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallyhouse.functions.calendar import (
    to_instant,
    month_start,
    to_local_time,
    whole_days_between,
)
from tallyhouse.functions.dates import read_plain_timestamp, read_timestamp
from tallyhouse.functions.expressions import OnError
from tallyhouse.functions.month_names import RUSSIAN, MonthNames


def normalize_timestamps(
    df: DataFrame,
    cols: Iterable[str],
    zone: str,
    on_error: OnError = "raise",
    month_name_cols: Collection[str] = (),
    months: MonthNames = RUSSIAN,
    zulu_is_utc: bool = False,
) -> DataFrame:
    """Parse columns with mixed ISO, US and European formats into local timestamps in `zone`.

    `month_name_cols` may also contain dates such as `январь 26, 2022, 8:11 PM`. Timestamps with a numeric
    UTC offset are converted to `zone`, whereas a trailing `Z` is ignored unless `zulu_is_utc` is set.
    """
    parse_results = {
        name: read_timestamp(
            name, zone, months if name in month_name_cols else None, zulu_is_utc
        )
        for name in cols
    }
    return df.withColumns(
        {name: result.typed(on_error) for name, result in parse_results.items()}
    )


def translate_month_names(
    df: DataFrame, cols: Iterable[str], months: MonthNames = RUSSIAN
) -> DataFrame:
    """Lowercase the text and replace a leading month name with its number, `01` to `12`."""
    return df.withColumns({name: months.translate(col(name)) for name in cols})


def cast_timestamps(
    df: DataFrame, cols: Iterable[str], on_error: OnError = "raise"
) -> DataFrame:
    """Cast plain ISO strings to timestamps, without format detection or time zone conversion."""
    return df.withColumns(
        {name: read_plain_timestamp(name).typed(on_error) for name in cols}
    )


def add_zone_columns(
    df: DataFrame,
    cols: Iterable[str],
    source_zone: str,
    target_zones: Mapping[str, str],
) -> DataFrame:
    """Add copies of local timestamp columns converted to other time zones.

    `target_zones` maps a suffix to a time zone. The suffix replaces the last part of the column name,
    so `order_ts_kyiv` with `{"ny": "America/New_York"}` produces `order_ts_ny`.
    """
    converted_cols = {}
    for name in cols:
        instant = to_instant(col(name), source_zone)
        prefix = name.rsplit("_", 1)[0]
        converted_cols |= {
            f"{prefix}_{suffix}": to_local_time(instant, zone)
            for suffix, zone in target_zones.items()
        }
    return df.withColumns(converted_cols)


def add_elapsed_days(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Add the signed number of full 24-hour periods from `start_col` to `end_col`, or null if either is null."""
    return df.withColumn(output_col, whole_days_between(col(start_col), col(end_col)))


def bucket_by_month(
    df: DataFrame, time_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the month start of the first non-null timestamp in `time_cols`, dropping rows where all are null."""
    timestamp = coalesce(*time_cols)
    return df.filter(timestamp.isNotNull()).withColumn(
        output_col, month_start(timestamp)
    )
