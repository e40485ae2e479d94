"""Jobs that run the operators on the `documents`, `labels` and `embeddings` Parquet tables in a data directory.

Each job applies one operator to a whole table and returns a compact, auditable result: ids,
metrics and checksums rather than full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.batches import text_or_empty
from tallyhouse.llm.bpe import ID_BYTES, BytePairCodec
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.packing import explode_pieces, pack_texts
from tallyhouse.llm.quality import classify_quality
from tallyhouse.llm.secret_scan import SECRET_PATTERNS, TAGGED_KIND, SecretScanner
from tallyhouse.llm.sharding import ShardedTable, document_size
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.suffix_tree import SuffixTreeModel
from tallyhouse.llm.top_k import quantize, top_k_search
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.sources.tables import table_path

TOXICITY_THRESHOLD = 0.5

# Brute-force DuckDB reference query that defines the expected output of `nearest_neighbours`.
NEAREST_NEIGHBOURS_SQL = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.components, other.components)::BIGINT AS score
    FROM quantized AS asked JOIN quantized AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and the 0/1 flags `quality` and `toxic`."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` of each document labelled as good quality."""
    return read_labels(spark, data_dir).filter(col("quality") == 1).select("doc_id")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group, using a maximum Hamming distance of 2."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_encode_decode(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    codec = BytePairCodec.load(spark, tokenizer_path)
    return codec.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        (length("token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def reshard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Rewrite the corpus files as equally sized shards and return each document's shard and slot."""
    source_table = ShardedTable.from_files(spark, table_path(data_dir, "documents"))
    return (source_table.reshard(shards, out_dir).read()).select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents, flagging rows that pass their language's cutoff."""
    return classify_quality(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th vector by inner product, after quantizing to steps of 1/64."""
    vectors = quantize(read_embeddings(spark, data_dir), scale=64)
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree and under its root, trained on 4 of 5 folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = _assign_fold() == 1
    model = SuffixTreeModel.train(docs.filter(~is_held_out))
    train_tokens = lit(model.training_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out the labels of one of five folds from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _assign_fold() == 0
    scored_df = ToxicityModel.train(
        docs, read_labels(spark, data_dir).filter(~is_held_out)
    ).score(docs)
    predicted = (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and the CRC-32 of its ids."""
    pieces_df = explode_pieces(
        pack_texts(
            read_documents(spark, data_dir), BytePairCodec.load(spark, tokenizer_path)
        )
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and `kept` flag at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir), threshold=0.9)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end` spans, with counts and a SHA-256 of pattern-matched spans."""
    docs = read_documents(spark, data_dir)
    scanned_df = SecretScanner.train(docs).scan(docs)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scanned_df.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != TAGGED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


JOBS = {
    job.__name__: job
    for job in (
        simhash_near_dedup,
        bpe_encode_decode,
        reshard_documents,
        quality_by_perplexity,
        nearest_neighbours,
        suffix_tree_scores,
        toxicity_scores,
        pack_documents,
        embedding_near_dedup,
        scan_secrets,
    )
}


def _assign_fold() -> Column:
    """Assign one of five folds from the CRC-32 of `doc_id`, so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5
