"""Parse local timestamps from string columns with mixed formats.

Each format has a regex that detects it and a parser that rewrites the string for Spark's ISO
cast, which also rejects invalid dates. Regex matching is expensive, so a cheap pre-check selects
which pattern to try. Results are `timestamp_ntz` and independent of the session time zone. The
expression builders are cached because each expression node requires a JVM call.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    instr,
    lit,
    locate,
    lower,
    ltrim,
    nullif,
    overlay,
    regexp_extract,
    replace,
    substr,
    substring,
    substring_index,
    trim,
    when,
)

from tallyhouse.functions.calendar import to_local_time
from tallyhouse.functions.expressions import ParsedColumn, case_when
from tallyhouse.functions.month_names import MonthNames
from tallyhouse.functions.text import is_null_or_empty, is_full_match

_WHITESPACE = " \t\n\v\f\r"

# Lenient patterns detect a format; strict ones also exclude invalid values that the cast would accept.
_LENIENT_FIELD_PATTERNS = {
    "year": r"\d\d\d\d",
    "hour_of_12": r"\d\d?",
    "past_hour": r":\d\d(?::\d\d)?",
    "offset": r"[+-]\d\d(?::\d\d)?",
}
_STRICT_FIELD_PATTERNS = _LENIENT_FIELD_PATTERNS | {
    "year": r"(?!0000)\d\d\d\d",
    "hour_of_12": r"(?:1[0-2]|0?[1-9])",
    "offset": r"[+-](?:0\d|1[0-5])(?::[0-5]\d)?",
}

_MONTH_NAME_TEMPLATE = (
    r"[^ ]++ \d\d?, {year}(?:, {hour_of_12}{past_hour}(?: ?[AaPp][Mm])?)?"
)
_PLAIN_ISO_PATTERN = (
    r"^\s*+(?!0000)(\d{4}-\d\d-\d\d(?:(?=\s*+\z)|[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?))"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\s*+\z"
)


class DateFormat(NamedTuple):
    """A supported date or timestamp format.

    `layout` is a regex template with field placeholders, and every matching string contains `mark`.
    `read` parses a matching string into a local timestamp in the given time zone.
    """

    name: str
    mark: str
    layout: str
    read: Callable[[Column, str], Column]

    @property
    def pattern(self) -> str:
        """The lenient regex for this format, which also matches invalid dates and times."""
        return self.layout.format_map(_LENIENT_FIELD_PATTERNS)


def _build_timestamp(*date_parts: Column, clock: Column) -> Column:
    """Build a timestamp from year-first date parts and a time that may be empty, padded or end in AM/PM."""
    time_str = btrim(clock, lit(f"{_WHITESPACE}APMapm"))
    return concat(concat_ws("-", *date_parts), lit(" "), time_str).try_cast(
        "timestamp_ntz"
    )


def _am_pm_offset(text: Column) -> Column:
    """Return the interval to add to a 12-hour time that was parsed as a 24-hour time."""
    is_pm = substring(text, -2, 1).isin("P", "p")
    hour_is_12 = instr(text, "12:") + 2 == instr(text, ":")
    return (is_pm.cast("int") - hour_is_12.cast("int")) * expr("INTERVAL 12 HOURS")


def _parse_iso(text: Column, _zone: str) -> Column:
    return _build_timestamp(text.substr(1, 10), clock=substr(text, lit(11)))


def _parse_dotted(text: Column, _zone: str) -> Column:
    return _build_timestamp(
        text.substr(7, 4),
        text.substr(4, 2),
        text.substr(1, 2),
        clock=substr(text, lit(11)),
    )


def _parse_us_date(text: Column, _zone: str) -> Column:
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    last_slash = locate("/", text, 4)
    return _build_timestamp(
        substr(text, last_slash + 1, lit(4)),
        month_and_day,
        clock=substr(text, last_slash + 5),
    )


def _parse_us_datetime(text: Column, zone: str) -> Column:
    return _parse_us_date(text, zone) + _am_pm_offset(text)


def _parse_zulu_as_local(text: Column, _zone: str) -> Column:
    return replace(text, lit("Z")).try_cast("timestamp_ntz")


def _parse_instant(text: Column, zone: str) -> Column:
    # The cast only accepts a time zone suffix when seconds are present.
    with_seconds = when(text.substr(17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    return to_local_time(with_seconds.try_cast("timestamp_ltz"), zone)


def _parse_month_name_date(text: Column, months: MonthNames) -> Column:
    """Parse `<month> D, YYYY[, h:mm[:ss] [am|pm]]`. An unknown month name maps to 0, so the cast returns null."""
    month = coalesce(months.number_of(lower(substring_index(text, " ", 1))), lit("0"))
    comma_pos = instr(text, ",")
    year = substr(text, comma_pos + 2, lit(4))
    day = ltrim(substr(text, comma_pos - 2, lit(2)))
    return _build_timestamp(
        year, month, day, clock=substr(text, comma_pos + 8)
    ) + _am_pm_offset(text)


# Supported export date formats: ISO, then US, then European. The patterns are mutually exclusive.
DATE_FORMATS = (
    DateFormat("iso", "-", r"{year}-\d\d-\d\d(?:\s++\d\d{past_hour})?", _parse_iso),
    DateFormat("zulu", "Z", r"{year}-\d\d-\d\dT\d\d{past_hour}Z", _parse_zulu_as_local),
    DateFormat(
        "offset", "-", r"{year}-\d\d-\d\d[ T]\d\d{past_hour}{offset}", _parse_instant
    ),
    DateFormat(
        "us_time",
        "M",
        r"\d\d?/\d\d?/{year}\s++{hour_of_12}{past_hour}\s?[AP]M",
        _parse_us_datetime,
    ),
    DateFormat("us_date", "/", r"\d\d?/\d\d?/{year}", _parse_us_date),
    DateFormat(
        "dotted", ".", r"\d\d\.\d\d\.{year}(?:\s++\d\d{past_hour})?", _parse_dotted
    ),
)


@cache
def date_shape(column: str, months: MonthNames | None = None) -> Column:
    """Return the detected date format's name, `blank` or `unknown`. Passing `months` also detects `month_name`."""
    text = trim(column)
    branches = [(is_null_or_empty(text), "blank")]
    if months:
        branches.append((months.starts(text), "month_name"))
    branches += [
        (text.contains(fmt.mark) & is_full_match(text, fmt.pattern), fmt.name)
        for fmt in DATE_FORMATS
    ]
    return case_when(branches).otherwise("unknown")


@cache
def read_timestamp(
    column: str, zone: str, months: MonthNames | None = None, zulu_is_utc: bool = False
) -> ParsedColumn:
    """Parse any of the `DATE_FORMATS`, and month-name dates if `months` is given, as local time in `zone`.

    Surrounding spaces are ignored. A timestamp with a numeric offset is converted to `zone`. A
    trailing `Z` is dropped without conversion unless `zulu_is_utc` is set. Unrecognised formats
    yield null but are not flagged as malformed; invalid values in a known format are malformed.
    """
    text = trim(column)
    has_known_format = is_full_match(
        text, "|".join(fmt.pattern for fmt in DATE_FORMATS)
    )

    def is_strict_match(template: str) -> Column:
        return is_full_match(text, template.format_map(_STRICT_FIELD_PATTERNS))

    branches = [(is_null_or_empty(text), None)]
    if months:
        branches.append(
            (
                months.may_start(text) & is_strict_match(_MONTH_NAME_TEMPLATE),
                _parse_month_name_date(text, months),
            )
        )
        has_known_format |= months.starts(text)
    for fmt in DATE_FORMATS:
        parse = _parse_instant if zulu_is_utc and fmt.name == "zulu" else fmt.read
        branches.append(
            (text.contains(fmt.mark) & is_strict_match(fmt.layout), parse(text, zone))
        )
    return ParsedColumn(column, case_when(branches), (text != "") & has_known_format)


@cache
def read_plain_timestamp(column: str) -> ParsedColumn:
    """Parse an ISO date or timestamp, ignoring any time zone suffix. Other non-empty strings are malformed."""
    text = col(column)
    iso = when(text.contains("-"), regexp_extract(text, _PLAIN_ISO_PATTERN, 1))
    return ParsedColumn(
        column, nullif(iso, lit("")).try_cast("timestamp_ntz"), text != ""
    )
