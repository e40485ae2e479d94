"""Column expressions that split CSV text into records and fields.

Spark's CSV reader cannot report which file is malformed or a record's field count, and it assumes
one column order for all files. Use these expressions where that matters. Records end with LF or
CRLF. A field that starts with a quote may contain delimiters, line breaks and doubled quotes;
all other quotes, and all backslashes, are literal characters.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_END_PATTERN = r"\r?\n|\z"


def _build_field_pattern(delimiter: str) -> str:
    return rf"(?:{_QUOTED_PATTERN})?+(?:[^{re.escape(delimiter)}\r\n]++|\r(?!\n))*+"


def _build_record_pattern(delimiter: str, extra_fields_quantifier: str = "*+") -> str:
    field_pattern = _build_field_pattern(delimiter)
    return rf"(?!{_RECORD_END_PATTERN}){field_pattern}(?:{re.escape(delimiter)}{field_pattern}){extra_fields_quantifier}(?={_RECORD_END_PATTERN})"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(text: Column, delimiter: str) -> Column:
    """Split file contents into an array of record strings, skipping empty lines."""
    return regexp_extract_all(text, lit(_build_record_pattern(delimiter)), 0)


def split_records_of_width(text: Column, delimiter: str, num_fields: int) -> Column:
    """Split like `split_records`, but return an empty string for records without exactly `num_fields` fields."""
    valid_record_pattern = _build_record_pattern(delimiter, f"{{{num_fields - 1}}}+")
    return regexp_extract_all(
        text, lit(f"({valid_record_pattern})|{_build_record_pattern(delimiter)}"), 1
    )


def extract_first_record(text: Column, delimiter: str) -> Column:
    """Return the first record of a file, or an empty string if there is none."""
    return regexp_extract(text, _build_record_pattern(delimiter), 0)


def split_fields(record: Column, delimiter: str) -> Column:
    """Split a record into an array of unquoted field values."""
    delimiter_pattern = re.escape(delimiter)
    raw_fields = regexp_extract_all(
        concat(record, lit(delimiter)),
        lit(f"({_build_field_pattern(delimiter)}){delimiter_pattern}"),
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, delimiter_pattern)
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
