import pytest
from pyspark.sql.functions import spark_partition_id

from harvestlens.llm.lanes import Lanes
from tests.llm.corpus import sort_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plain_shuffles(spark):
    for key, value in SHUFFLE_JOIN_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in SHUFFLE_JOIN_CONF:
        spark.conf.unset(key)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows share one hot key and some keys are null."""
    return spark.range(num_rows).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    skewed_df = make_skewed_df(spark, 1500)
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (-1, "e")], "key long, name string"
    )
    joined_df = Lanes.counted(skewed_df, "key").join(
        skewed_df, lookup_df, "id", how=how
    )
    assert sort_rows(joined_df.collect()) == sort_rows(
        skewed_df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, tight_limits, plain_shuffles
):
    skewed_df = make_skewed_df(spark, 90_000)
    key_counts_df = skewed_df.groupBy("key").count()

    def get_max_partition_rows(df):
        return max(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )

    assert get_max_partition_rows(skewed_df.join(key_counts_df, "key")) > 30_000
    assert (
        get_max_partition_rows(
            Lanes(key_counts_df, "key", "count").join(skewed_df, key_counts_df, "id")
        )
        < 15_000
    )
