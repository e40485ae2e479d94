"""Value-level lineage for sales, so that a disputed figure can be traced back to its source file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tallyhouse.functions.expressions import build_struct
from tallyhouse.plans.mart.fact import SALE_VALUE_COLUMNS
from tallyhouse.plans.mart.staging import stage_sales
from tallyhouse.schema import KEY, RAW_COLUMNS, STAGED_COLUMNS
from tallyhouse.sources.export_files import validate_files, extract_valid_records

_STAGED_TO_RAW_NAMES = dict(zip(STAGED_COLUMNS, RAW_COLUMNS))


def trace_value_lineage(files: DataFrame) -> DataFrame:
    """Return one lineage row per sale and non-null consolidated column in the landed files.

    A record matches when its parsed value equals the consolidated value. The origin is the first match
    by landing time, file id and `record_no`; `raw_text` is its unparsed value. `supporting_files` counts
    the files with a matching record, including redelivered files.

    Files are parsed once. To limit skew, records are salted by file id and pre-aggregated by file and
    then by salt, so a hot key sends only one row per salt to the final aggregation.
    """
    records = extract_valid_records(
        validate_files(files), keep=("file_id", "file_name", "landed_at", "record_no")
    )
    staged = stage_sales(records.withColumn("written", struct(*RAW_COLUMNS)))
    salt = pmod(
        xxhash64("file_id"),
        lit(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    file_candidates = (
        staged.withColumn("salt", salt)
        .repartition(KEY, "salt")
        .groupBy(KEY, "salt", "file_id")
        .agg(
            *[
                F.max(_lineage_candidate(name)).alias(name)
                for name in SALE_VALUE_COLUMNS
            ]
        )
    )
    origin = col("origin")
    return (
        _select_best_candidates(
            _select_best_candidates(file_candidates, KEY, "salt"), KEY
        )
        .select(KEY, inline(array(*map(_origin_struct, SALE_VALUE_COLUMNS))))
        .filter(origin.isNotNull())
        .select(
            KEY,
            "column_name",
            bitwise_not(origin["early_file"]).alias("file_id"),
            "origin.file_name",
            bitwise_not(origin["early_record"]).alias("record_no"),
            "origin.raw_text",
            "origin.supporting_files",
        )
    )


def _lineage_candidate(name: str) -> Column:
    """Build a column's candidate struct, ordered so `max` picks the largest value, then the earliest record."""
    return build_struct(
        value=col(name),
        early_landing=bitwise_not(unix_micros("landed_at")),
        early_file=bitwise_not("file_id"),
        early_record=bitwise_not("record_no"),
        file_name=col("file_name"),
        raw_text=col("written")[_STAGED_TO_RAW_NAMES[name]],
        supporting_files=lit(1).cast("long"),
    )


def _select_best_candidates(candidates: DataFrame, *group_keys: str) -> DataFrame:
    """Select the top candidate per group and column, summing `supporting_files` over those with the same value."""

    def file_count_if_max(candidate: Column) -> Column:
        return when(
            candidate["value"]
            == F.max(candidate["value"]).over(Window.partitionBy(*group_keys)),
            candidate["supporting_files"],
        )

    with_counts = candidates.withColumns(
        {f"{name}_files": file_count_if_max(col(name)) for name in SALE_VALUE_COLUMNS}
    )
    agg_exprs = [
        F.max(name).withField("supporting_files", F.sum(f"{name}_files")).alias(name)
        for name in SALE_VALUE_COLUMNS
    ]
    return with_counts.groupBy(*group_keys).agg(*agg_exprs)


def _origin_struct(name: str) -> Column:
    candidate = col(name)
    return build_struct(
        column_name=lit(name),
        origin=when(candidate["value"].isNotNull(), candidate.dropFields("value")),
    )
