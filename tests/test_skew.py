"""Test correctness and partition balance on skewed data, where one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from harvestlens.operators import features
from harvestlens.operators.lookups import HeavyKeys, Lookup, attach
from harvestlens.operators.nearest_year import match_nearest_year
from harvestlens.operators.ordering import (
    top_n_per_key,
    get_rows_at_positions,
    with_group_position,
    with_position,
)
from harvestlens.operators.regional_panel import RegionalPanel, rolling_mean
from harvestlens.plans.feature_sets import prepare_reported_rows
from harvestlens.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.building import collect_sorted_tuples

ROW_COUNT = 3000


@pytest.fixture
def skewed(spark):
    return spark.range(ROW_COUNT).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 100, 1)) AS key"
    )


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.usefixtures("tight_limits")
def test_detects_heavy_keys(skewed):
    heavy_keys = HeavyKeys.find(skewed, ["key"])
    assert (heavy_keys.row_count, heavy_keys.heavy_rows) == (
        ROW_COUNT,
        skewed.where("key = 0").count(),
    )
    assert collect_sorted_tuples(
        heavy_keys.split(skewed)[1].select("key").distinct()
    ) == [(0,)]


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**7])
def test_split_has_no_limit_on_heavy_key_count(spark, max_broadcast_bytes):
    spark.conf.set(MAX_GROUP_ROWS, 1)
    spark.conf.set(MAX_BROADCAST_BYTES, max_broadcast_bytes)
    df = spark.range(31_000).selectExpr("id", "id % 16000 AS key")
    light_df, heavy_df = HeavyKeys.find(df, ["key"]).split(df)
    assert (light_df.count(), heavy_df.count()) == (1000, 30_000)


@pytest.mark.usefixtures("tight_limits", "uncoalesced")
def test_requests_for_unknown_regions_are_spread_across_partitions(spark):
    key_exprs = "'Teff' AS crop_type", "2000 AS crop_year"
    panel_df = spark.range(2 * ROW_COUNT // 3).selectExpr(
        "id AS record_id", "string(id) AS region_name", *key_exprs
    )
    matched_df = match_nearest_year(
        spark.range(ROW_COUNT).selectExpr("string(id) AS region_name", *key_exprs),
        panel_df,
        anywhere=True,
    )
    matched_pdf = (
        matched_df.select(
            "tier", "source_record_id", spark_partition_id().alias("task")
        )
        .toArrow()
        .to_pandas()
    )
    assert (
        len(matched_pdf) == ROW_COUNT
        and (matched_pdf.tier == "panel").sum() == ROW_COUNT / 3
    )
    assert matched_pdf.task.value_counts().max() < ROW_COUNT / 4


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(50).selectExpr("int(id) AS key", "id * 2 AS doubled")
    assert collect_sorted_tuples(
        attach(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("tight_limits", "uncoalesced")
def test_salted_join_spreads_heavy_key_across_partitions(spark, skewed):
    joined_df = attach(
        skewed, spark.range(100).selectExpr("id AS key"), ["key"], "inner"
    )
    assert get_max_partition_rows(joined_df.where("key = 0")) < ROW_COUNT / 3 / 2


@pytest.mark.usefixtures("tight_limits")
def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, capsys):
    lookup = Lookup(
        spark.range(10).selectExpr("id AS key", "repeat('x', 1000) AS text"), ["key"]
    )
    assert lookup.size_bytes > 10_000
    for limit, expected in ((lookup.size_bytes, True), (lookup.size_bytes - 1, False)):
        spark.conf.set(MAX_BROADCAST_BYTES, str(limit))
        assert (
            "BroadcastHashJoin [key" in get_query_plan(lookup.attach(skewed), capsys)
        ) == expected


@pytest.mark.usefixtures("tight_limits")
def test_shuffle_join_is_pruned_when_lookup_columns_are_unused(spark, skewed, capsys):
    joined_df = attach(
        skewed, spark.range(100).selectExpr("id AS key", "id * 2 AS doubled"), ["key"]
    )
    assert "Exchange" not in get_query_plan(joined_df.select("id"), capsys)


@pytest.mark.usefixtures("uncoalesced")
def test_positions_are_consecutive_across_partitions(skewed):
    non_null_df = skewed.dropna()
    numbered_df = with_position(non_null_df, ["key", desc("id")], "place", start=1)
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
        non_null_df.selectExpr(
            "*", "row_number() OVER (ORDER BY key, id DESC) AS place"
        )
    )
    assert get_max_partition_rows(numbered_df) < ROW_COUNT / 5
    expected_df = non_null_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id) - 1 AS place"
    )
    assert collect_sorted_tuples(
        with_group_position(non_null_df, ["key"], ["id"], "place"), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("position", [-1, ROW_COUNT])
def test_out_of_range_position_raises_index_error(skewed, position):
    with pytest.raises(IndexError, match="no row at"):
        get_rows_at_positions(skewed, "id", [0, position])


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    plan = get_query_plan(top_n_per_key(skewed, ["key"], ["id"], 6), capsys)
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.usefixtures("tight_limits")
def test_rolling_window_spans_multiple_blocks_of_long_series(spark):
    series_df = spark.range(ROW_COUNT).selectExpr(
        "id AS record_id",
        "'Vast' AS region_name",
        "'Teff' AS crop_type",
        "2000 AS crop_year",
        "double(id) AS x",
    )
    panel = RegionalPanel.of(series_df).with_series(
        {"mean": rolling_mean("x", 25)}, {"odd": "x % 2 = 1"}
    )
    expected = [(n, (max(0, n - 24) + n) / 2, (n + 1) // 2) for n in range(ROW_COUNT)]
    assert collect_sorted_tuples(panel.rows(), "record_id", "mean", "odd") == expected


@pytest.mark.usefixtures("tight_limits")
def test_large_region_lookup_joins_without_reshuffling_panel(spark, capsys):
    df = spark.range(ROW_COUNT).selectExpr(
        "string(id % 100) AS region_name", "double(id) AS yield_kgha"
    )
    code_lookup = Lookup(
        spark.range(100).selectExpr("string(id) AS region_name", "id AS code"),
        ["region_name"],
    )
    joined_df = (
        RegionalPanel.of(df)
        .transform(features.with_anomaly)
        .with_lookup(code_lookup)
        .rows()
    )
    plan = get_query_plan(joined_df, capsys)
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 2
    assert joined_df.where("string(code) = region_name").count() == ROW_COUNT


def test_regional_features_use_one_shuffle_and_no_python_udfs(harvests, capsys):
    feature_panel = (
        RegionalPanel.of(prepare_reported_rows(harvests))
        .transform(features.with_series_trends)
        .transform(features.with_series_baseline)
        .transform(features.with_anomaly)
        .transform(features.with_efficiency)
        .transform(features.with_regional_share)
    )
    plan = get_query_plan(feature_panel.rows(), capsys)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    assert (
        "PushedFilters: [IsNotNull(region_name), IsNotNull(crop_type), IsNotNull(crop_year)]"
        in plan
    )
