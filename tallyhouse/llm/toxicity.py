"""Score documents for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.batches import configure_workers, text_or_empty
from tallyhouse.llm.sampling import sample_documents
from tallyhouse.llm.toxicity_features import (
    FOLDS,
    Lexicon,
    extract_features,
    learn_lexicon,
)
from tallyhouse.llm.vectors import to_list_array
from tallyhouse.operators.reuse import cached, materialize

EXAMPLES_PER_TASK = 50_000
MIN_HASHES = 8
# Weight of the raw GBT score, blended in to preserve the ranking where the isotonic curve is flat.
RAW_SCORE_WEIGHT = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, two `boosters` and their calibration. Only `base_rate` is set if training data is insufficient."""

    base_rate: float
    lexicon: Lexicon | None = None
    boosters: tuple[GBTClassificationModel, ...] = ()
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        trees: int = 20,
        depth: int = 3,
    ) -> "ToxicityModel":
        """Train on at most `max_examples` of the documents that `labels` marks as `toxic` (1) or non-toxic (0).

        Labels that are null or match no document are ignored. Identical texts are merged into one
        example, which is toxic if at least half of their labels are. Near-duplicates are downsampled.

        Examples are assigned to folds by text hash. Each is featurized with the out-of-fold lexicon,
        so it is treated like unseen text. One booster is trained on each half of the folds, and the
        calibration is fitted on their scores for the held-out half. If either half is missing a
        class, the model predicts the fraction of toxic examples for every text.
        """
        configure_workers(docs.sparkSession)
        valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
            col("toxic").isin(0, 1)
        )
        matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = sample_documents(
            docs.select("doc_id", _valid_utf8_text().alias("text")),
            matched_labels,
            max_examples,
        )
        distinct_texts = sample.groupBy("text").agg(
            (avg("toxic") >= 0.5).cast("int").alias("toxic")
        )
        examples = _sample_and_deduplicate(distinct_texts).withColumn(
            "fold", pmod("digest", lit(FOLDS)).cast("int")
        )
        split_id = col("fold") % 2
        num_examples, base_rate, num_strata = examples.agg(
            count("*"), avg("toxic"), count_distinct(split_id, "toxic")
        ).first()
        if num_strata < 4:
            return cls(base_rate or 0.0)

        lexicon = learn_lexicon(examples)
        features_df = examples.select(
            "toxic",
            "fold",
            _build_features_column(examples, lexicon, col("fold")).alias("features"),
        )
        # Sort so that the trained trees do not depend on the input row order.
        sorted_df = features_df.repartition(
            num_examples // EXAMPLES_PER_TASK + 1
        ).sortWithinPartitions(*features_df.columns)
        with cached(
            sorted_df.withColumn("features", array_to_vector("features"))
        ) as train_df:
            classifier = GBTClassifier(
                labelCol="toxic",
                maxIter=trees,
                maxDepth=depth,
                maxBins=64,
                minInstancesPerNode=3,
                stepSize=0.2,
                seed=0,
            )
            boosters = tuple(
                classifier.setCheckpointInterval(-1).fit(train_df.filter(split_id == i))
                for i in (0, 1)
            )
            first_holdout, second_holdout = (
                _add_raw_score(train_df.filter(split_id != i), [boosters[i]])
                for i in (0, 1)
            )
            calibrator = IsotonicRegression(
                featuresCol="raw_score", labelCol="toxic", predictionCol="calibrated"
            )
            return cls(
                base_rate,
                lexicon,
                boosters,
                calibrator.fit(first_holdout.union(second_holdout)),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `toxicity`, the probability from 0 to 1 that a row is toxic, based only on its full `text`.

        Null and empty texts are scored as texts with no words. Rows are scored independently,
        with or without an id, and no shuffle is needed.
        """
        if not self.boosters:
            return docs.withColumn("toxicity", lit(self.base_rate))
        docs = docs.drop("toxicity")
        features = array_to_vector(
            _build_features_column(docs, self.lexicon, lit(FOLDS))
        )
        features_df = docs.select(struct("*").alias("row"), features.alias("features"))
        toxicity = (
            (1 - RAW_SCORE_WEIGHT) * col("calibrated")
            + RAW_SCORE_WEIGHT * col("raw_score")
        ).alias("toxicity")
        return self.calibration.transform(
            _add_raw_score(features_df, self.boosters)
        ).select("row.*", toxicity)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _sample_and_deduplicate(examples: DataFrame) -> DataFrame:
    """Materialize a bounded sample and keep texts with the lowest `digest` in at least half their MinHash buckets.

    Many near-duplicates of one toxic text would otherwise put all of its words into the lexicon.
    """
    shingles = transform(
        "words",
        lambda word, i: xxhash64(word, get("words", i + 1), get("words", i + 2)),
    )

    def compute_minhash(seed: Column) -> Column:
        return array_min(transform("triples", lambda shingle: xxhash64(shingle, seed)))

    shingled_df = examples.withColumn("words", split("text", r"\s+")).withColumn(
        "triples", shingles
    )
    buckets = transform(sequence(lit(1), lit(MIN_HASHES)), compute_minhash)
    materialized_df = materialize(
        shingled_df.select(
            *examples.columns, xxhash64("text").alias("digest"), "triples"
        )
    )
    min_digests = (
        materialized_df.withColumn("bucket", explode(buckets))
        .groupBy("bucket")
        .agg(F.min("digest").alias("digest"))
    )
    canonical_digests = materialize(
        min_digests.groupBy("digest").count().filter(2 * col("count") >= MIN_HASHES)
    )
    return materialized_df.drop("triples").join(
        broadcast(canonical_digests), "digest", "left_semi"
    )


def _build_features_column(docs: DataFrame, lexicon: Lexicon, fold: Column) -> Column:
    configure_workers(docs.sparkSession)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
        return to_list_array(
            extract_features(texts, broadcast_lexicon.value, folds.to_numpy())
        )

    return featurize(_valid_utf8_text(), fold)


def _add_raw_score(
    features_df: DataFrame, boosters: Sequence[GBTClassificationModel]
) -> DataFrame:
    """Add `raw_score`, the mean of the boosters' predicted probabilities."""
    scored_df = features_df.withColumn("raw_score", lit(0.0))
    updated_score = (
        col("raw_score") + vector_to_array("probability")[1] / len(boosters)
    ).alias("raw_score")
    for booster in boosters:
        scored_df = booster.transform(scored_df).select(
            *features_df.columns, updated_score
        )
    return scored_df
