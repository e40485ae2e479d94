"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "ÉCOLE École ΟΔΟΣ İstanbul é \U0001f600\U0001f600",
    "no break   wide　 \x1c\x00 control",
    "it's we'LL 12,345.67 <|endoftext|>x <|startoftext|> (a),b.'s",
    "x" * 30_000,
    " ".join(f"w{number % 977}" for number in range(40_000)),
]
# Column names that the operators use internally or add to their output.
CLASHING_NAMES = """
    row item size task bin offset fill shard slot path position into_shard node fingerprint component_id features
    probability prediction rawPrediction raw_score toxic toxicity fold secrets token_ids decoded kept draw cell copies
    rank score query_id _salt _metadata
""".split()

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
EMBEDDINGS = pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float32())})


def generate_text(
    rng: random.Random,
    num_sentences: int,
    syllables: str = "ba de ki lo mu na pe ri so tu",
) -> str:
    """Generate synthetic sentences from a Markov chain in which each word has a few likely successors."""
    parts = syllables.split()
    words = [first + second for first in parts for second in parts]
    sentences = []
    for _ in range(num_sentences):
        chain = [rng.randrange(len(words))]
        for _ in range(rng.randint(4, 10)):
            chain.append(
                (chain[-1] * 7 + rng.choice([1, 1, 2, 3, rng.randrange(len(words))]))
                % len(words)
            )
        sentences.append(" ".join(words[index] for index in chain).capitalize() + ".")
    return " ".join(sentences)


def make_document_table(rows) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text) or (doc_id, text, lang) rows."""
    records = [dict(zip(("doc_id", "text", "lang"), row)) for row in rows]
    return pa.Table.from_pylist(
        [{**row, "n_chars": len(row["text"] or "")} for row in records], DOCUMENTS
    )


def make_documents_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def write_corpus(data_dir: Path, docs=(), labels=(), vectors=()) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    pq.write_table(make_document_table(docs), data_dir / "documents.parquet")
    for name, rows, schema in [
        ("labels", labels, LABELS),
        ("embeddings", vectors, EMBEDDINGS),
    ]:
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def compute_connected_components(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component, using label propagation."""
    labels = {node: node for node in ids}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
