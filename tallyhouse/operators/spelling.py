"""Link strings within edit distance one without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    lit,
    nullif,
    sequence,
    sha2,
    substr,
)

SEGMENT_LENGTH = 256


def build_single_edit_edges(
    df: DataFrame, key_col: str, text_col: str, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Build edges `a`, `b` that connect keys if and only if a chain of single edits links their strings.

    `key_col` is a short identifier for the string in `text_col`. An edit inserts, deletes or
    substitutes one code point. Two strings are one edit apart if and only if they share a prefix and
    suffix around a gap of at most one character. All strings with the same prefix and suffix
    therefore match each other, so one edge from each to the smallest key is enough. They differ only
    in the gap, so the alphabet size bounds their number.

    Long strings are split into segments, and the text around each segment is compared by its SHA-256
    digest, so shuffle size does not grow quadratically with string length.
    """
    text, gap, start, segment, split_pos = map(
        col, ("text", "gap", "start", "piece", "cut")
    )
    context = concat(left(text, start), substr(text, start + segment_length + gap + 1))
    segments_df = (
        df.select(col(key_col).alias("b"), col(text_col).alias("text"))
        .distinct()
        .withColumn("gap", explode(lit([0, 1])))
        .filter(length(text) >= gap)
        .withColumn(
            "start", explode(sequence(lit(0), length(text) - gap, lit(segment_length)))
        )
        .select(
            "b",
            gap,
            start,
            substr(text, start + 1, segment_length + gap).alias("piece"),
            sha2(nullif(context, lit("")), 256).alias("around"),
        )
    )
    return (
        segments_df.withColumn("cut", explode(sequence(lit(0), length(segment) - gap)))
        .withColumns(
            {
                "head": left(segment, split_pos),
                "tail": substr(segment, split_pos + gap + 1),
            }
        )
        .select(
            F.min("b")
            .over(Window.partitionBy(start, "around", "head", "tail"))
            .alias("a"),
            "b",
        )
        .filter(col("a") != col("b"))
    )
