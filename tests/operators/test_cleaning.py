from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.operators import cleaning, temporal
from tests.support.compare import collect_rows
from tests.support.tables import table

TYPE_CONVERSION_CASES = {
    "integers": (cleaning.clean_integers, " 3 ", 3, "3.0"),
    "money": (cleaning.clean_money, "$1,000", 1000, "(5)"),
    "plain times": (
        temporal.cast_timestamps,
        "2022-01-26",
        datetime(2022, 1, 26),
        "1/26/2022",
    ),
    "mixed times": (
        lambda df, cols, **kwargs: temporal.normalize_timestamps(
            df, cols, "UTC", **kwargs
        ),
        "2022-01-26 03:00+03",
        datetime(2022, 1, 26),
        "31.02.2022",
    ),
}


def apply_cleaning_operator(spark, operator, texts: list, *args, **kwargs) -> list:
    df = table(spark, "cell string", [(text,) for text in texts])
    return [row.cell for row in operator(df, *(args or [["cell"]]), **kwargs).collect()]


@pytest.mark.parametrize(
    "operator, sound, value, malformed",
    TYPE_CONVERSION_CASES.values(),
    ids=TYPE_CONVERSION_CASES,
)
def test_malformed_values_raise_by_default_and_can_be_coerced_to_null(
    spark, operator, sound, value, malformed
):
    assert apply_cleaning_operator(spark, operator, [sound, "", None]) == [
        value,
        None,
        None,
    ]
    assert apply_cleaning_operator(
        spark, operator, [sound, malformed], on_error="null"
    ) == [value, None]
    with pytest.raises(SparkRuntimeException, match="Malformed value in cell"):
        apply_cleaning_operator(spark, operator, [sound, malformed])
    with pytest.raises(ValueError, match="on_error"):
        apply_cleaning_operator(spark, operator, [sound], on_error="skip")


def test_space_only_keys_and_labels_are_not_treated_as_blank(spark):
    assert apply_cleaning_operator(
        spark, cleaning.drop_blank_keys, ["007", " ", "", None], "cell"
    ) == ["007", " "]
    assert apply_cleaning_operator(
        spark, cleaning.fill_blank_text, ["US", " ", "", None]
    ) == ["US", " ", "N/A", "N/A"]


def test_uppercase_supports_unicode_and_trim_strips_only_spaces(spark):
    assert apply_cleaning_operator(
        spark, cleaning.uppercase_labels, ["straße", "чат"]
    ) == ["STRASSE", "ЧАТ"]
    assert apply_cleaning_operator(
        spark, cleaning.trim_columns, [" a b ", "\ta\n"]
    ) == ["a b", "\ta\n"]


def test_flag_parsing_is_case_insensitive_and_does_not_trim(spark):
    raw_values = ["YES", "t", "1", "No", "f", "0", " yes", "on", "", None]
    assert (
        apply_cleaning_operator(spark, cleaning.clean_flags, raw_values)
        == [True] * 3 + [False] * 3 + [None] * 4
    )


def test_conform_columns_handles_special_characters_in_names(spark):
    df = table(
        spark, "`Total ($)` string, `No.` string, other string", [("5", "007", "x")]
    )
    conformed_df = cleaning.conform_columns(df, {"No.": "id", "Total ($)": "total"})
    assert conformed_df.first().asDict() == {"id": "007", "total": "5"}


def test_schema_error_lists_missing_and_non_string_columns(spark):
    with pytest.raises(ValueError, match="b is int, c is missing"):
        cleaning.require_text_columns(
            table(spark, "a string, b int", []), ["a", "b", "c"]
        )


def test_bucket_by_month_uses_first_non_null_timestamp(spark):
    january = datetime(2022, 1, 31, 23)
    march = datetime(2022, 3, 1)
    df = table(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(january, march), (None, march), (None, None)],
    )
    months_df = temporal.bucket_by_month(df, ["a", "b"], "month")
    assert collect_rows(months_df, "month") == [
        (date(2022, 1, 1),),
        (date(2022, 3, 1),),
    ]
