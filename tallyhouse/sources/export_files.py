"""Read CSV exports into the 21 raw string columns.

Each landed file is one row (`file_id`, `file_name`, `landed_at`, `content`) and is validated as a whole.
An invalid file is rejected without affecting the others. Files are distributed across the cluster and
are validated and parsed without a shuffle. See `landing_folder` for files too large to fit in a row.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    col,
    element_at,
    get,
    is_valid_utf8,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions import csv_text
from tallyhouse.operators.cleaning import conform_columns
from tallyhouse.schema import CSV_HEADERS, RAW_COLUMNS
from tallyhouse.sources.report_files import export_csv

DELIMITER = ";"
EXPECTED_FIELD_COUNT = len(CSV_HEADERS)
OK = "ok"
VALIDATION_COLUMNS = ("verdict", "records", "bad_records")
FILE_STATUS_COLUMNS = ("file_id", "file_name", "landed_at", *VALIDATION_COLUMNS)

# Reader options that select the export files in a directory.
CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_sales_csv(
    spark: SparkSession, path: str, sep: str = DELIMITER, multiline: bool = True
) -> DataFrame:
    """Read trusted export files of any size with Spark's CSV reader.

    Headers must be in the standard order, and a mismatched header or malformed record fails the
    job. In files with CRLF line endings, the reader converts a quoted CRLF to LF. Pass
    `multiline=False` if no field contains a line break, so Spark can split each file across tasks.
    """
    schema = StructType([StructField(header, StringType()) for header in CSV_HEADERS])
    records_df = spark.read.options(**CSV_LISTING_OPTIONS).csv(
        path,
        schema,
        sep=sep,
        header=True,
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return conform_columns(records_df, CSV_HEADERS)


def write_sales_csv(raw_df: DataFrame, path: str) -> None:
    """Overwrite the directory `path` with the raw rows in export format, so they can be reloaded."""
    export_csv(
        conform_columns(raw_df, {name: header for header, name in CSV_HEADERS.items()}),
        path,
        DELIMITER,
    )


def as_landed_files(binary_files_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's `binaryFile` source to the landed files schema."""
    return binary_files_df.select(*file_metadata_columns(), "content")


def file_metadata_columns() -> list[Column]:
    """Derive `file_id`, `file_name` and `landed_at` from `path` and `modificationTime`."""
    file_name = substring_index("path", "/", -1)
    return [
        xxhash64("path").alias("file_id"),
        file_name.alias("file_name"),
        col("modificationTime").alias("landed_at"),
    ]


def content_digest() -> Column:
    """Return the SHA-256 hash of `content`, used to detect byte-identical files."""
    return sha2("content", 256)


def is_export_header(fields: Column) -> Column:
    """Check whether the fields are exactly the 21 expected headers, in any order."""
    return sort_array(fields) == lit(sorted(CSV_HEADERS))


@cache
def header_positions() -> Column:
    """Return the 1-based position of each raw column in the `header` array column."""
    return array(*[array_position("header", name) for name in CSV_HEADERS]).cast(
        "array<int>"
    )


@cache
def raw_columns() -> tuple[Column, ...]:
    """Extract the raw columns from the `fields` array using `positions`, converting empty strings to null."""
    ordered_fields = (
        element_at("fields", col("positions")[index])
        for index in range(EXPECTED_FIELD_COUNT)
    )
    return tuple(
        nullif(field, lit("")).alias(name)
        for field, name in zip(ordered_fields, RAW_COLUMNS)
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate each file, adding `verdict`, the `records` and `bad_records` counts, `header` and `lines`.

    The verdict is the first match among `bad_encoding` (not UTF-8), `empty`, `bad_header`,
    `bad_record` (a record without exactly 21 fields) and `ok`. The counts are null unless the header is valid.
    """
    text = col("content").cast("string")
    lines = col("lines")
    split_lines = csv_text.split_records_of_width(
        csv_text.strip_byte_order_mark(text), DELIMITER, EXPECTED_FIELD_COUNT
    )
    malformed_count = when(
        array_contains(lines, ""), size(lines) - size(array_remove(lines, ""))
    ).otherwise(0)
    return (
        files_df.withColumn("lines", when(is_valid_utf8(text), split_lines))
        .withColumn("header", csv_text.split_fields(get(lines, 0), DELIMITER))
        .withColumns(
            build_validation_columns(
                lines.isNotNull(), size(lines), col("header"), malformed_count
            )
        )
    )


def build_validation_columns(
    is_utf8: Column, line_count: Column, header: Column, malformed_count: Column
) -> dict[str, Column]:
    """Build the `VALIDATION_COLUMNS` expressions for a file. `line_count` is its record count, including the header."""
    is_valid_header = is_export_header(header).eqNullSafe(True)
    verdict = (
        when(~is_utf8, "bad_encoding")
        .when(line_count == 0, "empty")
        .when(~is_valid_header, "bad_header")
        .when(malformed_count > 0, "bad_record")
        .otherwise(OK)
    )
    return dict(
        zip(
            VALIDATION_COLUMNS,
            (
                verdict,
                *(
                    when(is_valid_header, count).cast("long")
                    for count in (line_count - 1, malformed_count)
                ),
            ),
        )
    )


def extract_valid_records(
    validated_df: DataFrame, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return the `keep` columns and raw columns for each data record in files that `validate_files` marked `ok`.

    `keep` may include `record_no`, the record's 1-based position among its file's data records.
    """
    return _split_into_records(validated_df, posexplode).select(*keep, *raw_columns())


def extract_records_and_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Like `extract_valid_records` with `FILE_STATUS_COLUMNS`, plus one row with null raw columns per rejected file."""
    records_df = _split_into_records(validated_df, posexplode_outer)
    return records_df.filter(col("line").isNotNull() | (col("verdict") != OK)).select(
        *FILE_STATUS_COLUMNS, *raw_columns()
    )


def _split_into_records(
    validated_df: DataFrame, explode_fn: Callable[[Column], Column]
) -> DataFrame:
    data_lines = when(col("verdict") == OK, F.slice("lines", 2, size("lines")))
    fields = csv_text.split_fields(col("line"), DELIMITER)
    record_no = col("place").cast("long") + 1
    return (
        validated_df.withColumn("positions", header_positions())
        .select("*", explode_fn(data_lines).alias("place", "line"))
        .withColumns({"fields": fields, "record_no": record_no})
    )
