"""Classify document quality by perplexity under an n-gram model trained on trusted text."""

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log,
    percentile,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import text_or_empty
from tallyhouse.llm.kneser_ney import CountedParts
from tallyhouse.llm.sampling import uniform_hash, sample_bottom_k
from tallyhouse.operators.reuse import materialize, bloom_semi_join
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.workspace import (
    releasing_shuffles,
    scratch_folder,
    scratch_scope,
)

FOLDS = 4
MIN_HELD_OUT = 5
QUANTILE_STEP = 0.001
SHORT_TEXT_TOKENS = 16


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    quantile: float = 0.98,
    margin: float = 1.15,
    allowance: float = 5.0,
    max_training_docs: int | None = None,
) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold` and `kept` flag.

    `trusted_ids` holds the `doc_id` of known good documents. The model trains on all their distinct
    texts unless `max_training_docs` is set. As in cross-validation, texts are split into four folds,
    and each fold is scored with the n-gram counts of the other three, so every trusted document gets
    a held-out perplexity. A language's threshold is `margin` times the `quantile` of those perplexities.
    Duplicates count once in that quantile, and texts with no tokens are excluded as uninformative.
    For a language with fewer than five such texts, the quantile is estimated from its median, which
    assumes that most of its documents are good. Documents at or below the threshold are kept.

    A few rare words can inflate a short text's perplexity by chance, so the margin is at least
    `allowance / sqrt(max(n_tokens, 16))` nats.

    A null language is treated as its own group, and an empty text is scored on its end token alone.
    Rows with a null id are dropped. Rows sharing an id form one document, with their minimum `lang`.
    """
    docs = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", "lang", text_or_empty().alias("text")
    )
    digests = docs.select("doc_id", "lang", xxhash64("text").alias("digest"))
    trusted_flags = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    doc_index = digests.groupBy("doc_id").agg(
        F.min("lang").alias("lang"), F.min("digest").alias("digest")
    )
    doc_index = materialize(
        doc_index.join(trusted_flags, "doc_id", "left").fillna({"trusted": False})
    )

    deduped_trusted = (
        doc_index.filter("trusted")
        .groupBy("digest", "lang")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    train_ids = deduped_trusted.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    if max_training_docs is not None:
        train_ids = sample_bottom_k(
            train_ids, uniform_hash("digest"), max_training_docs
        )
    train_ids = materialize(
        train_ids.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    )
    train_texts = (
        bloom_semi_join(docs, train_ids)
        .join(train_ids.hint("shuffle_hash"), "doc_id", "left_semi")
        .select("text")
    )
    with releasing_shuffles(docs.sparkSession):
        with ExitStack() as stack:
            fold_counts = CountedParts.of(
                materialize(train_texts, stack), [*map(_in_fold, range(FOLDS))], order
            )
        perplexities = _compute_out_of_fold_perplexities(docs, fold_counts)

    doc_metadata = doc_index.select("doc_id", "lang").join(
        deduped_trusted.select("doc_id", "digest"), "doc_id", "left"
    )
    is_held_out = col("digest").isNotNull() & (col("n_tokens") > 1)
    scores = materialize(
        perplexities.join(doc_metadata, "doc_id")
        .withColumn("held_out", is_held_out)
        .drop("digest")
    )
    # Wrap the join key in an array to make the join null-safe.
    scores = scores.withColumn("language", array("lang"))
    language_quantiles = materialize(compute_language_quantiles(scores, quantile))
    length_margin = exp(allowance / sqrt(greatest("n_tokens", lit(SHORT_TEXT_TOKENS))))
    threshold = col("quantile") * greatest(lit(margin), length_margin)
    return salted_join(scores, language_quantiles, ["language"], ["doc_id"]).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        threshold.alias("threshold"),
        (col("perplexity") <= threshold).alias("kept"),
    )


def compute_language_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the `quantile` of `perplexity` over the `held_out` rows of each `language`.

    With too few held-out rows, a high quantile over all rows would be dominated by low-quality text.
    Such a language falls back to its median times a pooled factor of at least 1: the `quantile`, over
    all held-out rows, of the ratio of a row's perplexity to its own language's median.

    Perplexities are bucketed by rounding up at most 0.1%, so each task reduces a language of any size
    to a few thousand counts and the result is independent of partitioning.
    """
    bucket = floor(log("perplexity") / QUANTILE_STEP) + 1
    bucketed = scores.withColumns(
        {"step": bucket, "held_out_step": when(col("held_out"), bucket)}
    )

    def percentile_disc(column: str, fraction: float = quantile) -> Column:
        return expr(
            f"percentile_disc({float(fraction)}) WITHIN GROUP (ORDER BY {column})"
        )

    has_min_held_out = count_if("held_out") >= MIN_HELD_OUT
    median = (
        when(has_min_held_out, percentile_disc("held_out_step", 0.5))
        .otherwise(percentile_disc("step", 0.5))
        .alias("median")
    )
    held_out_quantile = when(has_min_held_out, percentile_disc("held_out_step")).alias(
        "own"
    )
    language_stats = materialize(
        bucketed.groupBy("language").agg(held_out_quantile, median)
    )

    bucket_counts = bucketed.filter("held_out").groupBy("language", "step").count()
    counts_with_stats = salted_join(
        bucket_counts, language_stats, ["language"], ["step"]
    )
    pooled_offset = counts_with_stats.agg(
        percentile(col("step") - col("median"), float(quantile), col("count"))
    ).scalar()
    quantile_bucket = coalesce("own", col("median") + greatest(pooled_offset, lit(0)))
    return language_stats.select(
        "language", exp(quantile_bucket * QUANTILE_STEP).alias("quantile")
    )


def _in_fold(fold: int) -> Column:
    """Return a predicate for rows in `fold`. Folds are assigned by text hash, so duplicates cannot leak across them."""
    return pmod(xxhash64("text"), lit(FOLDS)) == fold


def _compute_out_of_fold_perplexities(
    docs: DataFrame, fold_counts: CountedParts
) -> DataFrame:
    """Return `n_tokens` and `perplexity` per `doc_id`, scoring each fold with the n-gram counts of the others."""
    spark = docs.sparkSession
    num_partitions = max(
        math.ceil(docs.rdd.getNumPartitions() / FOLDS),
        spark.sparkContext.defaultParallelism,
    )
    path = scratch_folder(spark)
    for fold in range(FOLDS):
        with scratch_scope():
            fold_docs = docs.filter(_in_fold(fold)).coalesce(num_partitions)
            fold_counts.model(without=fold).perplexity(fold_docs).write.parquet(
                f"{path}/fold={fold}"
            )
    # Rows sharing a doc_id may fall into different folds, so aggregate their scores.
    perplexity = exp(
        F.sum(col("n_tokens") * log("perplexity")) / F.sum("n_tokens")
    ).alias("perplexity")
    return (
        spark.read.parquet(path)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), perplexity)
    )
