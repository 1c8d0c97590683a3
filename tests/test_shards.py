from harvestlens.streaming import shards
from tests.measuring import get_query_plan


def test_shards_are_written_without_shuffle(spark, monkeypatch):
    write_plans = []
    monkeypatch.setattr(
        shards,
        "materialize_table",
        lambda df, *_: write_plans.append(get_query_plan(df)),
    )
    shards.RegionShards(
        spark.range(100).selectExpr("string(id % 10) AS region_name"), 4
    )
    assert "Sort [shard" in write_plans[0] and "Exchange" not in write_plans[0]
