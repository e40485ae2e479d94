"""Audit landed files and recover readable records from files rejected during ingestion."""

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    length,
    lit,
    nullif,
    pandas_udf,
    posexplode,
    size,
    substring,
    when,
)

from tallyhouse.functions import csv_text
from tallyhouse.functions.expressions import case_when
from tallyhouse.operators.reuse import filter_without_pushdown, materialize
from tallyhouse.sources import export_files
from tallyhouse.sources.export_files import OK, EXPECTED_FIELD_COUNT, validate_files

DELIMITERS = (";", ",")
UTF8_MARK = b"\xef\xbb\xbf"
UTF16LE_MARK = b"\xff\xfe"


class RecoveryResult(NamedTuple):
    """Recovered records, records with the wrong field count, and files without a valid header."""

    recovered_records: DataFrame
    damaged_records: DataFrame
    unreadable_files: DataFrame


def audit_files(files: DataFrame) -> DataFrame:
    """Return each landed file's validation result. For duplicates, `copy_of` is the first identical file's id."""
    files = files.withColumn("digest", export_files.content_digest())
    originals = files.groupBy("digest").agg(F.min("file_id").alias("original"))
    audited = validate_files(files).select(
        "digest",
        "file_id",
        "file_name",
        "verdict",
        "records",
        "bad_records",
        length("content").cast("long").alias("size_bytes"),
        _content_starts_with(UTF8_MARK).alias("has_bom"),
    )
    with_copy_of = audited.join(originals, "digest", "left").withColumn(
        "copy_of", nullif("original", "file_id")
    )
    return with_copy_of.drop("digest", "original")


def recover_files(files: DataFrame) -> RecoveryResult:
    """Reparse rejected files, tolerating UTF-16LE, Windows-1251, comma delimiters and malformed records."""
    rejected_files = filter_without_pushdown(
        validate_files(files), col("verdict") != OK
    )
    encoding = (
        when(_content_starts_with(UTF16LE_MARK), "utf-16le")
        .when(is_valid_utf8(col("content").cast("string")), "utf-8")
        .otherwise("windows-1251")
    )
    text = col("text")
    detected_delimiter = case_when(
        (export_files.is_export_header(_parse_header(text, delimiter)), delimiter)
        for delimiter in DELIMITERS
    )
    decoded = materialize(
        rejected_files.withColumn("encoding", encoding)
        .select(
            "file_id",
            "file_name",
            "encoding",
            _decode("content", "encoding").alias("text"),
        )
        .withColumn("text", csv_text.strip_byte_order_mark(text))
        .withColumn("delimiter", detected_delimiter)
    )

    def parse_with_delimiter(parse_fn, column: Column) -> Column:
        return case_when(
            (col("delimiter") == delimiter, parse_fn(column, delimiter))
            for delimiter in DELIMITERS
        )

    records = (
        decoded.withColumn("header", parse_with_delimiter(_parse_header, text))
        .withColumn("positions", export_files.header_positions())
        .select(
            "*",
            posexplode(parse_with_delimiter(csv_text.split_records, text)).alias(
                "record_no", "record"
            ),
        )
        .where(col("record_no") > 0)
        .withColumn(
            "fields", parse_with_delimiter(csv_text.split_fields, col("record"))
        )
        .withColumn("width", size("fields"))
    )
    valid = filter_without_pushdown(records, col("width") == EXPECTED_FIELD_COUNT)
    malformed = records.where(col("width") != EXPECTED_FIELD_COUNT)
    return RecoveryResult(
        valid.select("file_id", "encoding", "delimiter", *export_files.raw_columns()),
        malformed.select("file_id", "file_name", "record_no", "width", "record"),
        decoded.where(col("delimiter").isNull()).select(
            "file_id", "file_name", "encoding"
        ),
    )


def _content_starts_with(prefix: bytes) -> Column:
    return substring("content", 1, len(prefix)) == lit(prefix)


def _parse_header(text: Column, delimiter: str) -> Column:
    return csv_text.split_fields(
        csv_text.extract_first_record(text, delimiter), delimiter
    )


def _decode(content_column: str, encoding_column: str) -> Column:
    """Decode a binary column, replacing invalid bytes with U+FFFD. Spark's `decode` fails on them instead."""

    @pandas_udf("string")
    def decode(contents: pd.Series, encodings: pd.Series) -> pd.Series:
        return pd.Series(
            [
                data.decode(encoding, "replace")
                for data, encoding in zip(contents, encodings)
            ],
            dtype=object,
        )

    return decode(content_column, encoding_column)
