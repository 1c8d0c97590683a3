from harvestlens.operators import lookups
from harvestlens.operators.lookups import Lookup
from tests.building import collect_sorted_tuples
from tests.measuring import get_query_plan


def test_large_lookup_prefilters_unmatched_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(lookups, "max_broadcast_bytes", lambda _: 8000)
    df = spark.range(20_000).selectExpr(
        "id", "nullif(string(id % 1000), '0') AS name", "int(id DIV 1000) AS year"
    )
    lookup = Lookup(
        df.filter("id % 25 = 0").selectExpr("name", "bigint(year) AS year"),
        ["name", "year"],
    )
    assert not lookup.is_small and lookup.sift(df).count() < 1500
    for how in ("inner", "left_semi"):
        joined_df = lookup.attach(df, how)
        assert "_bits" in get_query_plan(joined_df)
        assert collect_sorted_tuples(joined_df, "id") == [
            (row_id,) for row_id in range(0, 20_000, 25) if row_id % 1000
        ]
    assert lookup.attach(df, "left_anti").count() == 20_000 - 780
