from concurrent.futures import ThreadPoolExecutor

from tallyhouse.llm import jobs
from tallyhouse.llm.__main__ import main
from tests.llm.corpora import write_corpus

EXPECTED_SCHEMAS = {
    jobs.simhash_near_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.bpe_encode_decode: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    jobs.reshard_documents: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    jobs.quality_by_perplexity: (
        "doc_id:bigint,lang:string,n_tokens:bigint,perplexity:double,threshold:double,kept:boolean"
    ),
    jobs.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    jobs.suffix_tree_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    jobs.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.pack_documents: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    ),
    jobs.embedding_near_dedup: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    jobs.scan_secrets: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
}


def test_empty_input_returns_empty_results_with_expected_schemas(spark, tmp_path):
    data_dir = write_corpus(tmp_path)

    def run_job(job) -> tuple[str, int]:
        result = job(spark, data_dir)
        return result.schema.simpleString(), len(result.collect())

    with ThreadPoolExecutor(max_workers=5) as pool:
        actual = list(pool.map(run_job, jobs.JOBS.values()))
    assert actual == [
        (f"struct<{columns}>", 0) for columns in EXPECTED_SCHEMAS.values()
    ]


def test_cli_runs_job_by_name(spark, tmp_path):
    main(["bpe_encode_decode", write_corpus(tmp_path, [(1, "a b")]), f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").first()[:2] == (1, 2)
