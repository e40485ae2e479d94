"""Transform a raw corpus into packed training sequences.

The pipeline filters out low-quality and toxic documents, removes near-duplicates, redacts secrets,
then tokenises and packs the text. Each stage takes the session, the previous stage's output and
the data directory, whose `labels` table identifies known high-quality and toxic documents.
Extra columns pass through until the final stage, and empty input produces empty output.

    spark-submit --py-files tallyhouse.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.jobs import (
    TOXICITY_THRESHOLD,
    read_documents,
    read_labels,
    read_trusted_ids,
)
from tallyhouse.llm.packing import pack_texts
from tallyhouse.llm.quality import classify_quality
from tallyhouse.llm.secret_scan import SecretScanner
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.operators.reuse import materialize
from tallyhouse.session import get_session
from tallyhouse.sources.workspace import scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity exceeds their language's threshold or whose ID is null.

    Null text is treated as empty. Rows that share an ID are kept or dropped together.
    """
    classified_df = classify_quality(docs, read_trusted_ids(spark, sf_dir))
    rejected_df = materialize(classified_df.filter(~col("kept")).select("doc_id"))
    return docs.join(
        rejected_df, docs["doc_id"] == rejected_df["doc_id"], "left_anti"
    ).dropna(subset="doc_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score at or above `TOXICITY_THRESHOLD`. Null text is treated as empty."""
    model = ToxicityModel.train(docs, read_labels(spark, sf_dir))
    scored_df = model.score(docs.select(struct("*").alias("row"), "text"))
    return scored_df.filter(col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest-ID row per cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with `[SECRET]` and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return (
        SecretScanner.train(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens, with each segment's document ID and length.

    Null text is encoded as a single end-of-text token.
    """
    sequences_df = pack_texts(docs, BytePairCodec.load(spark))
    segment_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.length").alias(
        "lengths"
    )
    return sequences_df.select("sequence_id", "n_tokens", *segment_cols, "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{scratch_folder(spark)}/{name}"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.output)
