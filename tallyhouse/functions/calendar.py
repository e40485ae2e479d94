"""Calendar and time-zone arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_part,
    expr,
    from_utc_timestamp,
    lit,
    month,
    substring_index,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    unix_micros,
    when,
    year,
)

UNDATED = "undated"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"
_MICROS_PER_DAY = 86_400_000_000


def month_start(timestamp: Column) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format a date or local timestamp as `YYYY-MM`, or return `undated` for null."""
    return coalesce(
        substring_index(timestamp.cast("date").cast("string"), "-", 2), lit(UNDATED)
    )


def month_index(timestamp: Column) -> Column:
    """Return a sequential calendar month index, for month differences and window range frames."""
    return year(timestamp) * 12 + month(timestamp)


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods between two local timestamps, truncated toward zero."""
    return date_part(lit("DAY"), end - start)


def to_local_micros(timestamp: Column) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01 00:00:00 local time."""
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def to_local_time(instant: Column, zone: str) -> Column:
    """Convert an instant to a local timestamp in `zone`."""
    return expr(_EPOCH) + _utc_to_local_micros(unix_micros(instant), zone) * expr(
        _MICROSECOND
    )


def to_instant(timestamp: Column, zone: str) -> Column:
    """Convert a local timestamp in `zone` to an instant.

    A time in a DST overlap resolves to the later instant, and one in a DST gap uses the offset
    before the transition. Spark picks the earlier instant, so the offset in effect a day later is
    tried first and used if it round-trips to the same local time.
    """
    local_micros = to_local_micros(timestamp)
    later_utc_micros = (
        _local_to_earliest_utc_micros(local_micros + _MICROS_PER_DAY, zone)
        - _MICROS_PER_DAY
    )
    round_trips = _utc_to_local_micros(later_utc_micros, zone) == local_micros
    return timestamp_micros(
        when(round_trips, later_utc_micros).otherwise(
            _local_to_earliest_utc_micros(local_micros, zone)
        )
    )


# These two conversions resolve the time zone once, whereas `convert_timezone` resolves it per row.
def _utc_to_local_micros(utc_micros: Column, zone: str) -> Column:
    return unix_micros(from_utc_timestamp(timestamp_micros(utc_micros), zone))


def _local_to_earliest_utc_micros(local_micros: Column, zone: str) -> Column:
    return unix_micros(to_utc_timestamp(timestamp_micros(local_micros), zone))
