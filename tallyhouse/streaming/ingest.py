"""Append incoming files and deliveries to staging tables exactly once.

Duplicates can arrive at any time, so a watermark cannot bound the streaming state. Instead, each
micro-batch is deduplicated against the stored tables, reading only their key columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.text import is_null_or_empty
from tallyhouse.operators.reuse import cached, bloom_semi_join
from tallyhouse.plans.mart.staging import stage_sales
from tallyhouse.schema import KEY, LINE_KEY
from tallyhouse.sources.export_files import (
    OK,
    content_digest,
    validate_files,
    extract_valid_records,
)
from tallyhouse.streaming.runner import BatchLog, start_query

STAGED_UPDATES = "staged_updates"
REJECTED_UPDATES = "rejected_updates"
STAGED_RECORDS = "staged_records"
SEEN_FILES = "seen_files"
RESENT_STATUS = "resent"


def start_staging_updates(
    updates: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated delivery lines: typed rows to `staged_updates`, raw rows with no ID to `rejected_updates`."""
    staged_log = BatchLog(updates.sparkSession, f"{out_dir}/{STAGED_UPDATES}")
    rejected_log = BatchLog(updates.sparkSession, f"{out_dir}/{REJECTED_UPDATES}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.select(*LINE_KEY)) as keys_df:
            for batch_log, df in [
                (staged_log, stage_sales(batch_df)),
                (rejected_log, batch_df.filter(is_null_or_empty(col(KEY)))),
            ]:
                # Redelivered lines are exact duplicates.
                deduplicated_df = df.distinct()
                if existing_df := batch_log.read(before=batch_id):
                    deduplicated_df = deduplicated_df.join(
                        _get_candidate_line_keys(existing_df, keys_df),
                        list(LINE_KEY),
                        "left_anti",
                    )
                batch_log.append(deduplicated_df, batch_id)

    return start_query(updates, process_batch, out_dir, STAGED_UPDATES, every)


def _get_candidate_line_keys(existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return existing line keys that may match `keys_df`. Parquet predicate pushdown skips older deliveries."""
    recent_df = existing_df.filter(
        col("delivery_id") >= keys_df.select(F.min("delivery_id")).scalar()
    )
    return bloom_semi_join(recent_df.select(*LINE_KEY), keys_df)


def start_loading_files(
    files_df: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append typed records from valid files to `staged_records`, deduplicating files by content hash.

    `seen_files` logs every file with its verdict: `ok`, `resent` or the rejection reason.
    """
    staged_log = BatchLog(files_df.sparkSession, f"{out_dir}/{STAGED_RECORDS}")
    seen_files_log = BatchLog(files_df.sparkSession, f"{out_dir}/{SEEN_FILES}")
    is_valid = col("verdict") == OK

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_files(batch_df.withColumn("digest", content_digest())).drop(
                "content"
            )
        ) as validated_df:
            originals_df = validated_df.groupBy("digest").agg(
                F.min("file_id").alias("original")
            )
            if existing_df := seen_files_log.read(before=batch_id):
                seen_digests_df = bloom_semi_join(
                    existing_df.select("digest"), validated_df.select("digest")
                ).distinct()
                originals_df = originals_df.join(seen_digests_df, "digest", "left_anti")
            is_duplicate = is_valid & ~col("file_id").eqNullSafe(col("original"))
            file_status_df = seen_files_log.append(
                validated_df.drop("lines", "header")
                .join(originals_df, "digest", "left")
                .withColumn(
                    "verdict",
                    when(is_duplicate, RESENT_STATUS).otherwise(col("verdict")),
                )
                .drop("original"),
                batch_id,
            )
            new_files_df = validated_df.join(
                file_status_df.filter(is_valid).select("file_id"),
                "file_id",
                "left_semi",
            )
            staged_log.append(
                stage_sales(extract_valid_records(new_files_df).drop("file_id")),
                batch_id,
            )

    return start_query(files_df, process_batch, out_dir, STAGED_RECORDS, every)
