"""Validate and read export files of any size from a landing directory."""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    encode,
    get,
    is_valid_utf8,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from tallyhouse.functions.csv_text import strip_byte_order_mark
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources import export_files
from tallyhouse.sources.export_files import (
    BINARY_FILE_SCHEMA,
    CSV_LISTING_OPTIONS,
    DELIMITER,
    FILE_STATUS_COLUMNS,
    OK,
    EXPECTED_FIELD_COUNT,
)
from tallyhouse.sources.filesystem import escape_glob_path

# Files up to this size are read whole into task memory, which avoids materializing a copy.
WHOLE_FILE_BYTES = 64 << 20
# This encoding maps every byte to a character, so bytes pass through the CSV reader unchanged.
_RAW_BYTES_ENCODING = "ISO-8859-1"


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """Return the CSV files under `path` as a `binaryFile` DataFrame. Raise `FileNotFoundError` if there are none."""
    files_df = spark.read.load(
        path, "binaryFile", BINARY_FILE_SCHEMA, **CSV_LISTING_OPTIONS
    )
    if not files_df.inputFiles():
        raise FileNotFoundError(f"There are no CSV files under {path}")
    return files_df


def load_exports(
    files_df: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Load the files from `list_exports`, with the same output as `extract_records_and_rejected_files`.

    Each file is read once. Only paths and sizes are collected to the driver, as in Spark's own file listing.
    """
    file_sizes = dict(files_df.select("path", "length").collect())
    small_files_df = files_df.filter(col("length") <= whole_file_bytes)
    # Spark lists zero-byte files but returns no rows for them.
    listed_paths = (
        re.sub(r"^(\w+):///", r"\1:/", unquote(uri)) for uri in files_df.inputFiles()
    )
    if empty_files := [
        {"path": path, "content": b""}
        for path in listed_paths
        if path not in file_sizes
    ]:
        small_files_df = small_files_df.unionByName(
            files_df.sparkSession.createDataFrame(pa.Table.from_pylist(empty_files)),
            True,
        )
    loaded_df = export_files.extract_records_and_rejected_files(
        export_files.validate_files(export_files.as_landed_files(small_files_df))
    )
    large_file_paths = [
        escape_glob_path(path)
        for path, size in file_sizes.items()
        if size > whole_file_bytes
    ]
    return (
        loaded_df.unionByName(_load_by_record(files_df.sparkSession, large_file_paths))
        if large_file_paths
        else loaded_df
    )


def _load_by_record(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Materialize the records and validate each file. Return the records of valid files and one row per rejected file."""
    records_df = materialize(_read_records(spark, paths))
    file_stats_df = records_df.groupBy("uri").agg(
        bool_and("is_utf8").alias("is_utf8"),
        count("*").alias("lines"),
        min_by("fields", "place").alias("header"),
        count_if(col("fields").isNull()).alias("misfits"),
        F.min("place").alias("header_place"),
    )
    uri = col("_metadata.file_path").alias("uri")
    files_df = spark.read.load(paths, "binaryFile").select(
        uri, *export_files.file_metadata_columns()
    )
    validated_df = materialize(
        files_df.join(file_stats_df, "uri", "left")
        .fillna({"is_utf8": True, "lines": 0})
        .withColumn(
            "header",
            array_prepend(
                F.slice("header", 2, EXPECTED_FIELD_COUNT), _strip_bom(get("header", 0))
            ),
        )
        .withColumns(
            export_files.build_validation_columns(
                *map(col, ("is_utf8", "lines", "header", "misfits"))
            )
        )
        .withColumn("positions", export_files.header_positions())
    )
    # Safe to broadcast: one row per large file is at most millions of rows for a petabyte of input.
    valid_records_df = records_df.join(
        broadcast(validated_df.filter(col("verdict") == OK)), "uri"
    )
    loaded_df = valid_records_df.filter(col("place") > col("header_place")).select(
        *FILE_STATUS_COLUMNS, *export_files.raw_columns()
    )
    return loaded_df.unionByName(
        validated_df.filter(col("verdict") != OK).select(*FILE_STATUS_COLUMNS), True
    )


def _read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each record's file `uri`, sort position (`place`), `is_utf8` and `fields` (null if the field count is wrong)."""
    field_names = [f"field_{index}" for index in range(EXPECTED_FIELD_COUNT)]
    csv_options = {
        "sep": DELIMITER,
        "escape": '"',
        "lineSep": "\n",
        "encoding": _RAW_BYTES_ENCODING,
        "multiLine": True,
    }
    schema = ", ".join(f"{name} string" for name in (*field_names, "misfit"))
    raw_df = spark.read.csv(
        paths, schema, columnNameOfCorruptRecord="misfit", **csv_options
    )
    # The reader leaves the CR of a CRLF in the last field.
    raw_fields = [*field_names[:-1], regexp_replace(field_names[-1], r"\r\z", "")]
    fields = array(
        *[encode(field, _RAW_BYTES_ENCODING).cast("string") for field in raw_fields]
    )
    is_empty_line = coalesce(*field_names[1:]).isNull() & strip_byte_order_mark(
        fields[0]
    ).isin("", "\r").eqNullSafe(True)
    # In multiLine mode a single task reads each file sequentially, so the IDs follow record order.
    return raw_df.filter(col("misfit").isNull() | ~is_empty_line).select(
        col("_metadata.file_path").alias("uri"),
        monotonically_increasing_id().alias("place"),
        is_valid_utf8(array_join(fields, DELIMITER)).alias("is_utf8"),
        when(col("misfit").isNull(), fields).alias("fields"),
    )


def _strip_bom(first_header: Column) -> Column:
    """Strip a leading byte-order mark and any enclosing quotes it prevented the CSV reader from parsing."""
    return regexp_replace(
        first_header, '^\N{ZERO WIDTH NO-BREAK SPACE}("?)(.*)\\1\\z', "$2"
    )
