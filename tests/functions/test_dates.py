import re
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.dates import date_shape, read_plain_timestamp, read_timestamp
from tallyhouse.functions.month_names import RUSSIAN, MonthNames
from tallyhouse.schema import LOCAL_TIME_ZONE
from tests.support.values import evaluate_expressions, generate_mutations

PARSEABLE_DATES = {
    "январь 26, 2022, 8:11 PM": ("month_name", "2022-01-26 20:11"),
    "Мая 3, 2022, 12:05:09 AM": ("month_name", "2022-05-03 00:05:09"),
    "марта 8, 2022, 12:30 pm": ("month_name", "2022-03-08 12:30"),
    "АВГУСТА 12, 2012, 1:12:12": ("month_name", "2012-08-12 01:12:12"),
    "июнь 1, 2012": ("month_name", "2012-06-01"),
    "2022-01-26T20:11+00": ("offset", "2022-01-26 22:11"),
    "2022-07-01 12:00:00-04:00": ("offset", "2022-07-01 19:00"),
    "2022-01-26": ("iso", "2022-01-26"),
    " 2022-01-26 \t 20:11 ": ("iso", "2022-01-26 20:11"),
    "2022-03-27 03:30:00": ("iso", "2022-03-27 03:30"),
    "2022-01-26T20:11Z": ("zulu", "2022-01-26 20:11"),
    "1/26/2022 8:11:05PM": ("us_time", "2022-01-26 20:11:05"),
    "11/6/2022\t12:12 AM": ("us_time", "2022-11-06 00:12"),
    "12/12/2022 12:00\tPM": ("us_time", "2022-12-12 12:00"),
    "2/3/2022": ("us_date", "2022-02-03"),
    "02.03.2022 08:00": ("dotted", "2022-03-02 08:00"),
    "29.02.2024": ("dotted", "2024-02-29"),
}
# Synthetic dates that are intentionally malformed.
MALFORMED_DATES = [
    "июнь 1, 2022, 20:11",
    "мартобря 8, 2022",
    "январ 8, 2022",
    "31.02.2022",
    "0000-01-01",
    "2022-01-26 24:00",
    "2022-01-26 23:59:60",
    "2022-01-26 20:11+16",
    "13/1/2022",
    "1/26/2022 0:11 AM",
]
UNKNOWN_FORMAT_DATES = [
    "2022-01-26T20:11:00",
    "2022-01-26 20:11:00.5",
    "2022-01-26 20:11+0200",
    "2022-01-26\n",
    "1/26/2022 8:11 pm",
    "1/26/2022 20:11",
    "1.2.2022",
    "2022",
    "скоро 8, 2022",
]

_DAY = r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)"
_US_DAY = r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})"
_MINUTES = r":(?P<min>\d\d)(:(?P<s>\d\d))?"
_FORMATS = [
    rf"{_DAY}[ T](?P<h>\d\d){_MINUTES}(?P<sign>[+-])(?P<zone_h>\d\d)(:(?P<zone_min>\d\d))?",
    rf"{_DAY}(\s+(?P<h>\d\d){_MINUTES})?",
    rf"{_DAY}T(?P<h>\d\d){_MINUTES}Z",
    rf"{_US_DAY}(\s+(?P<h12>\d\d?){_MINUTES}\s?(?P<half>[AP])M)?",
    rf"(?P<d>\d\d)\.(?P<m>\d\d)\.(?P<y>\d{{4}})(\s+(?P<h>\d\d){_MINUTES})?",
]
_TRANSLATED = rf"(?P<m>\d\d) (?P<d>\d\d?), (?P<y>\d{{4}})(, (?P<h12>\d\d?){_MINUTES}( ?(?P<half>[ap])m)?)?"


def reference_parse_date(text: str) -> tuple[datetime | None, bool]:
    """Parse the text with Python's datetime and return (timestamp, is_malformed)."""
    text = text.strip(" ")
    if text.lower().startswith(RUSSIAN.stems):
        month_name, _, rest = text.lower().partition(" ")
        match = re.fullmatch(
            _TRANSLATED, f"{RUSSIAN.numbers.get(month_name)} {rest}", re.ASCII
        )
        if not match:
            return None, True
    elif not (
        match := next(
            filter(
                None, (re.fullmatch(pattern, text, re.ASCII) for pattern in _FORMATS)
            ),
            None,
        )
    ):
        return None, False
    try:
        return (
            build_datetime(
                {name: part for name, part in match.groupdict().items() if part}
            ),
            False,
        )
    except ValueError:
        return None, True


def build_datetime(parts: dict[str, str]) -> datetime:
    if "h12" in parts:
        parts["h"] = datetime.strptime(
            f"{parts['h12']} {parts.get('half', 'a')}m", "%I %p"
        ).hour
    timestamp = datetime(
        *[int(parts.get(name, 0)) for name in ("y", "m", "d", "h", "min", "s")]
    )
    if "sign" not in parts:
        return timestamp
    hours = int(parts["zone_h"])
    minutes = int(parts.get("zone_min", 0))
    if hours > 15 or minutes > 59:
        raise ValueError("no such offset")
    offset = timedelta(hours=hours, minutes=minutes) * int(f"{parts['sign']}1")
    return (
        timestamp.replace(tzinfo=timezone(offset))
        .astimezone(ZoneInfo(LOCAL_TIME_ZONE))
        .replace(tzinfo=None)
    )


def read(spark, texts, **options) -> dict:
    parsed = read_timestamp("value", LOCAL_TIME_ZONE, **options)
    return evaluate_expressions(spark, "string", texts, parsed.value, parsed.malformed)


def test_detects_and_parses_all_supported_formats(spark):
    formats = evaluate_expressions(
        spark, "string", PARSEABLE_DATES, date_shape("value", RUSSIAN)
    )
    assert formats == {
        text: format_name for text, (format_name, _) in PARSEABLE_DATES.items()
    }
    expected = {
        text: (datetime.fromisoformat(timestamp), False)
        for text, (_, timestamp) in PARSEABLE_DATES.items()
    }
    assert read(spark, PARSEABLE_DATES, months=RUSSIAN) == expected


@pytest.mark.parametrize(
    "texts, malformed",
    [(MALFORMED_DATES, True), ([*UNKNOWN_FORMAT_DATES, None, "", "  "], False)],
)
def test_only_invalid_values_in_known_formats_are_malformed(spark, texts, malformed):
    assert read(spark, texts, months=RUSSIAN) == dict.fromkeys(texts, (None, malformed))


def test_fuzzed_dates_match_reference_parser(spark):
    texts = generate_mutations(
        [*PARSEABLE_DATES, *MALFORMED_DATES, *UNKNOWN_FORMAT_DATES],
        "0001112223456789  \t\v\n:-+/.,TZAPMpmа٣",
        60_000,
    )
    assert read(spark, texts, months=RUSSIAN) == {
        text: reference_parse_date(text) for text in texts
    }


def test_month_names_are_not_parsed_by_default(spark):
    assert read(spark, ["июнь 1, 2022"]) == {"июнь 1, 2022": (None, False)}


def test_supports_custom_month_names(spark):
    english = MonthNames(
        spellings=(("january", "jan"), ("february", "feb")), stems=("jan", "feb")
    )
    assert read(spark, ["Feb 3, 2022, 1:05 PM"], months=english) == {
        "Feb 3, 2022, 1:05 PM": (datetime(2022, 2, 3, 13, 5), False)
    }


def test_zulu_is_utc_converts_to_local_time(spark):
    assert read(
        spark, ["2022-01-26T20:11Z", "2022-07-01T09:00:30Z"], zulu_is_utc=True
    ) == {
        "2022-01-26T20:11Z": (datetime(2022, 1, 26, 22, 11), False),
        "2022-07-01T09:00:30Z": (datetime(2022, 7, 1, 12, 0, 30), False),
    }


def test_translate_replaces_longest_month_name_prefix(spark):
    expected = {
        "Марта 8": "03 8",
        "мартобря 8": "03обря 8",
        "8 МАЯ": "8 мая",
        "январ 8": "январ 8",
        None: None,
    }
    assert (
        evaluate_expressions(spark, "string", expected, RUSSIAN.translate(col("value")))
        == expected
    )


def test_read_plain_timestamp_accepts_only_iso_and_ignores_time_zones(spark):
    expected = {
        "\t2022-01-26 ": datetime(2022, 1, 26),
        "2022-01-26T20:11+99:99": datetime(2022, 1, 26, 20, 11),
        "2022-01-26 20:11:05.25Z": datetime(2022, 1, 26, 20, 11, 5, 250_000),
    }
    expected |= dict.fromkeys(
        [
            "2022",
            "2022-01-26Z",
            "2022-01-26  20:11",
            "2022-01-26 20:11:05.1234567",
            "2/3/2022",
        ]
    )
    expected |= dict.fromkeys(["0000-01-01", "2022-02-30", "", None])
    assert (
        evaluate_expressions(
            spark, "string", expected, read_plain_timestamp("value").value
        )
        == expected
    )
