from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.reuse import (
    BLOOM_FILTER_WORDS,
    filter_without_pushdown,
    materialize,
    bloom_semi_join,
)
from tallyhouse.sources.workspace import shared_folder
from tests.support.compare import collect_rows
from tests.support.tables import table


def test_materialized_table_is_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    shared_dir = urlparse(shared_folder(spark)).path
    assert all(
        urlparse(file).path.startswith(shared_dir)
        for file in materialized_df.inputFiles()
    )
    assert sorted(collect_rows(materialized_df)) == collect_rows(spark.range(5))


def test_filter_without_pushdown_keeps_only_matching_rows(spark):
    df = table(spark, "id int, wanted boolean", [(1, True), (2, False), (3, None)])
    assert collect_rows(filter_without_pushdown(df, col("wanted"))) == [(1, True)]


@pytest.mark.parametrize(
    "words, most_strangers", [(BLOOM_FILTER_WORDS, 0), (200, 500), (1, 10_000)]
)
def test_bloom_semi_join_has_no_false_negatives_at_any_saturation(
    spark, words, most_strangers
):
    keys_df = spark.range(0, 10_000, 10)
    actual = collect_rows(
        bloom_semi_join(spark.range(10_000), keys_df.union(keys_df), words)
    )
    assert set(collect_rows(keys_df)) <= set(actual)
    assert len(actual) <= keys_df.count() + most_strangers
