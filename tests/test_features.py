"""Tests for the feature tables, using a panel small enough to verify by hand."""

import pytest

from harvestlens.operators import cleaning
from harvestlens.operators.revisions import compute_alert_baselines, detect_shortfalls
from harvestlens.plans.feature_sets import build_extended_features, build_history
from harvestlens.schema import (
    EXTENDED_FEATURES,
    MODEL_FEATURES,
    PANEL_SCHEMA,
    SchemaError,
)
from harvestlens.session import MAX_GROUP_ROWS
from tests.building import table, collect_sorted_tuples

PANEL_ROWS = [
    (1, "A", "Oats", 2002, None, 2000, 200),
    (2, "A", "Oats", 2004, None, 2500, 250),
    (3, "A", "Teff", 2001, 10, 1000, 100),
    (4, "A", "Teff", 2002, None, 3000, 200),
    (5, "A", "Teff", 2004, 20, 0, 0),
    (6, "A", "Teff", 2005, 40, 12000, 300),
    (7, "B", "Teff", 2002, 0, 500, 50),
    (8, "B", "Teff", 2010, 10, 500, 50),
]
EXPECTED_FEATURES = {
    "area_ha": [15, 15, 10, 20, 20, 40, 0, 10],
    "area_missing_flag": [1, 1, 0, 0, 0, 0, 0, 0],
    "yield_anomaly": [
        0.230633,
        0.691898,
        -0.691898,
        0.230633,
        -1.614430,
        1.153164,
        0,
        0,
    ],
    "yield_growth_rate": [0, 0.25, 0, 1, -1, 0, 0, 0],
    "rolling_yield_3yr": [200, 225, 100, 150, 100, 166.666667, 50, 50],
    "yield_stability": [0, 35.355339, 0, 70.710678, 100, 152.752523, 0, 0],
    "area_efficiency": [133.333333, 166.666667, 100, 150, 0, 300, 0, 50],
    "productive_years": [1, 2, 1, 2, 2, 3, 1, 2],
    "warning_score": [
        0.277381,
        0.186802,
        0.536905,
        0.293246,
        0.876769,
        0.358333,
        0.520833,
        0.520833,
    ],
    "risk_label": [0, 0, 1, 0, 2, 0, 0, 0],
    "region_code": [0, 0, 0, 0, 0, 0, 1, 1],
    "crop_code": [0, 0, 1, 1, 1, 1, 1, 1],
    "crop_year": [2002, 2004, 2001, 2002, 2004, 2005, 2002, 2010],
    "production_kg": [2000, 2500, 1000, 3000, 0, 12000, 500, 500],
    "year_since_start": [1, 3, 0, 1, 3, 4, 1, 9],
    "is_recent": [0, 0, 0, 0, 0, 0, 0, 1],
    "post_policy": [0, 0, 0, 0, 0, 1, 0, 1],
    "regional_avg_yield": [175] * 6 + [50] * 2,
    "crop_avg_yield": [225] * 2 + [700 / 6] * 6,
    "region_crop_avg_yield": [225, 225, 150, 150, 150, 150, 50, 50],
    "yield_ratio": [8 / 7, 10 / 7, 4 / 7, 8 / 7, 0, 12 / 7, 1, 1],
    "yield_deviation_from_crop": [
        -25,
        25,
        -100 / 6,
        500 / 6,
        -700 / 6,
        1100 / 6,
        -400 / 6,
        -400 / 6,
    ],
    "production_growth_rate": [0, 0.25, 0, 2, -1, 0, 0, 0],
    "area_growth_rate": [0, 0, 0, 1, 0, 1, 0, 0],
    "yield_trend_direction": [0, 1, 0, 1, -1, 0, 0, 0],
    "rolling_yield_5yr": [200, 225, 100, 150, 100, 150, 50, 50],
    "rolling_production_3yr": [2000, 2250, 1000, 2000, 4000 / 3, 5000, 500, 500],
    "production_area_ratio": [16 / 21, 20 / 21, 4 / 7, 6 / 7, 0, 12 / 7, 0, 1],
    "relative_efficiency": [16 / 17, 20 / 17, 12 / 17, 18 / 17, 0, 36 / 17, 0, 2],
    "region_production_share": [4 / 11, 1, 1, 6 / 11, 0, 1, 1 / 11, 1],
    "crop_share_in_region": [0.4, 1, 1, 0.6, 0, 1, 1, 1],
}
# Record 5 has zero production and is dropped, leaving region A's yields with a mean of 210 and a variance of 5500.
SPREAD = 5500**0.5
MEDIAN_STABILITY = (1250**0.5 + 5000**0.5) / 2
EXPECTED_HISTORY = {
    "record_id": [1, 2, 3, 4, 6, 7, 8],
    "region_code": [0, 0, 0, 0, 0, 1, 1],
    "crop_code": [0, 0, 1, 1, 1, 1, 1],
    "crop_year": [2002, 2004, 2001, 2002, 2005, 2002, 2010],
    "area_ha": [10, 10, 10, 10, 40, 0, 10],
    "production_kg": [2000, 2500, 1000, 3000, 12000, 500, 500],
    "yield_growth_rate": [0.375, 0.25, 0.375, 1, 0.5, 0.375, 0],
    "production_growth_rate": [1.125, 0.25, 1.125, 2, 3, 1.125, 0],
    "area_efficiency": [200, 250, 100, 300, 300, 225, 50],
    "production_area_ratio": [200, 250, 100, 300, 300, 225, 50],
    "regional_avg_yield": [210] * 5 + [50] * 2,
    "crop_avg_yield": [225] * 2 + [140] * 5,
    "yield_anomaly": [
        deviation / SPREAD for deviation in (-10, 40, -110, -10, 90, -10, -10)
    ],
    "rolling_yield_3yr": [200, 225, 100, 150, 200, 50, 50],
    "yield_stability": [
        MEDIAN_STABILITY,
        1250**0.5,
        MEDIAN_STABILITY,
        5000**0.5,
        100,
        MEDIAN_STABILITY,
        0,
    ],
    "warning_score": [
        -59.946064,
        -67.790744,
        -29.406704,
        -45.246064,
        -60.635424,
        -15,
        -15,
    ],
    "risk_label": [0, 0, 1, 0, 0, 0, 0],
}


def test_extended_features_match_expected_values(spark):
    labeled_df, _ = build_extended_features(
        table(spark, PANEL_SCHEMA, reversed(PANEL_ROWS)), keep_zero_rows=True
    )
    actual = labeled_df.toArrow().sort_by("record_id").to_pydict()
    assert set(EXPECTED_FEATURES) > set(EXTENDED_FEATURES)
    for column, expected in EXPECTED_FEATURES.items():
        assert actual[column] == pytest.approx(expected, abs=1e-6), column


def test_model_features_match_expected_values(spark):
    actual = (
        build_history(table(spark, PANEL_SCHEMA, reversed(PANEL_ROWS)))
        .rows.toArrow()
        .sort_by("record_id")
        .to_pydict()
    )
    assert set(EXPECTED_HISTORY) > set(MODEL_FEATURES)
    for column, expected in EXPECTED_HISTORY.items():
        assert actual[column] == pytest.approx(expected, abs=1e-6), column


def test_keep_zero_rows_includes_zero_production_in_statistics(spark):
    actual = (
        build_history(table(spark, PANEL_SCHEMA, PANEL_ROWS), keep_zero_rows=True)
        .rows.toArrow()
        .sort_by("record_id")
    )
    assert actual["no_output"].to_pylist() == [
        record_id == 5 for record_id in range(1, 9)
    ]
    assert actual["regional_avg_yield"].to_pylist() == [175] * 6 + [50] * 2
    assert actual["yield_growth_rate"].to_pylist() == [
        0.125,
        0.25,
        0.125,
        1,
        -1,
        0.125,
        0.125,
        0,
    ]
    assert actual["risk_label"].to_pylist() == [0, 0, 1, 0, 2, 0, 0, 0]


def test_flag_before_impute_marks_all_originally_missing_areas(spark):
    labeled_df, _ = build_extended_features(
        table(spark, PANEL_SCHEMA, PANEL_ROWS), flag_before_impute=True
    )
    assert collect_sorted_tuples(labeled_df, "record_id", "area_missing_flag") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 1),
        (6, 0),
        (7, 0),
        (8, 0),
    ]


def test_growth_from_zero_gets_median_score_and_all_null_columns_stay_null(spark):
    rows = [
        (year, "A", "Teff", year, None, 10, yield_kgha)
        for year, yield_kgha in enumerate([0, 0, 6])
    ]
    first, second, third = (
        build_history(table(spark, PANEL_SCHEMA, rows))
        .rows.orderBy("record_id")
        .collect()
    )
    assert (
        first.warning_score
        == second.warning_score
        == third.warning_score
        == pytest.approx(0.4 * 2 / 12**0.5)
    )
    assert (
        third.yield_growth_rate is None
        and third.area_ha is None
        and third.area_efficiency is None
    )


def test_rows_imputed_to_zero_are_dropped_and_excluded_from_encoding(spark):
    zero_rows = [(record_id, "B", "Teff", 2000, 1, 0, 0) for record_id in range(3)]
    rows = [
        *zero_rows,
        (3, "A", "Oats", 2000, 1, None, None),
        (4, "A", "Teff", 2000, 1, 0, None),
        (5, "C", "Teff", 2000, 1, 8, 8),
    ]
    history_df = build_history(table(spark, PANEL_SCHEMA, rows)).rows
    assert collect_sorted_tuples(
        history_df, "record_id", "region_code", "crop_code", "crop_avg_yield"
    ) == [(5, 0, 0, 8)]


def test_empty_panel_returns_empty_feature_tables(spark):
    empty_df = table(spark, PANEL_SCHEMA, [])
    assert build_history(empty_df).rows.isEmpty()
    assert build_extended_features(empty_df)[0].isEmpty()


def test_rejects_panel_with_invalid_schema(harvests):
    with pytest.raises(SchemaError, match="lacks the columns area_ha"):
        build_history(harvests.drop("area_ha"))
    with pytest.raises(SchemaError, match="crop_year is string, not int"):
        build_extended_features(
            harvests.withColumn("crop_year", harvests.crop_year.cast("string"))
        )


def test_strict_encoding_fails_on_unknown_category(spark, history):
    unknown_region_df = table(
        spark, "region_name string, crop_type string", [("Atlantis", "Teff")]
    )
    assert history.codes.encode(unknown_region_df).first().region_code is None
    with pytest.raises(Exception, match="unknown region_name Atlantis"):
        history.codes.encode(unknown_region_df, strict=True).collect()


def test_median_imputation_fills_numeric_columns(spark):
    df = table(
        spark,
        "name string, x double",
        [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", None)],
    )
    assert collect_sorted_tuples(
        cleaning.impute_median(df, cleaning.get_numeric_columns(df))
    )[-1] == ("e", 2.5)


@pytest.mark.parametrize("max_group_rows", [1000, 3])
def test_anomaly_at_threshold_gets_lower_risk_regardless_of_row_order(
    spark, max_group_rows
):
    rows = [
        (
            4 * region_index + year,
            f"R{region_index}",
            "Teff",
            year,
            1,
            1,
            1662.23 * (year == region_index),
        )
        for region_index in range(4)
        for year in range(4)
    ]
    panel_df = table(spark, PANEL_SCHEMA, rows)
    spark.conf.set(MAX_GROUP_ROWS, max_group_rows)
    try:
        assert (
            collect_sorted_tuples(build_history(panel_df).rows, "risk_label")
            == [(0,)] * 16
        )
        assert detect_shortfalls(
            panel_df.selectExpr("*", "record_id AS revision_id"),
            compute_alert_baselines(panel_df),
        ).isEmpty()
    finally:
        spark.conf.unset(MAX_GROUP_ROWS)
