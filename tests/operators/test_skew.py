import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators.skew import salted_join
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def unhelped(spark):
    """Return a session with automatic broadcast joins and AQE (including skew join handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def make_skewed_df(spark):
    return spark.range(6000).selectExpr(
        "id", "CASE id % 2 WHEN 0 THEN 7 ELSE nullif(id % 500, 1) END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unhelped, how):
    skewed_df = make_skewed_df(unhelped)
    lookup_df = unhelped.range(400).selectExpr("id DIV 2 AS key", "id AS name")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(unhelped):
    joined_df = salted_join(
        make_skewed_df(unhelped), unhelped.range(500).toDF("key"), ["key"], ["id"]
    )
    assert max(
        collect_rows(joined_df.groupBy(spark_partition_id()).count(), "count")
    ) < (6000 / 5,)
