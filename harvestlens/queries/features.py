"""Queries for the labeled feature tables and for individual feature groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from harvestlens.functions.risk import COMPOSITE_WEIGHTS
from harvestlens.operators import cleaning, features
from harvestlens.operators.encoding import NameCodes
from harvestlens.operators.regional_panel import RegionalPanel
from harvestlens.plans import feature_jobs
from harvestlens.plans.feature_sets import (
    build_enriched_panel,
    build_labeled_anomalies,
    prepare_reported_rows,
)
from harvestlens.queries.inputs import harvests
from harvestlens.workspace import run_concurrently, materialize, new_scratch_path


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 30 features and the risk label for each record with positive production."""
    return feature_jobs.publish_extended_features(
        harvests(spark, data_dir), new_scratch_path(spark, "extended-features")
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the labeled 15-feature history used by the models and all scenarios."""
    return feature_jobs.publish_history(
        harvests(spark, data_dir), new_scratch_path(spark, "model-features")
    )


def history_with_drought_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history including zero-output years, so that droughts and conflicts count as risk."""
    return feature_jobs.publish_drought_history(
        harvests(spark, data_dir), new_scratch_path(spark, "drought-history")
    )


def enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with time features, category codes, baselines, yearly trends and imputed areas."""
    return build_enriched_panel(harvests(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's years since the start of the panel, decade and era flags."""
    years_df = prepare_reported_rows(harvests(spark, data_dir)).select(
        "record_id", "crop_year"
    )
    return features.with_time_features(years_df, features.get_min_year(years_df))


def yield_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each record's yield with the long-run means of its region, crop and series."""
    reported_df = prepare_reported_rows(harvests(spark, data_dir))
    regional_panel, crop_baselines = run_concurrently(
        spark,
        lambda: RegionalPanel.of(reported_df)
        .transform(features.with_series_baseline)
        .transform(features.with_anomaly),
        lambda: features.compute_crop_baselines(
            features.compute_series_totals(reported_df)
        ),
    )
    return features.with_crop_baseline(regional_panel.rows(), crop_baselines).select(
        "record_id",
        "regional_avg_yield",
        "crop_avg_yield",
        "region_crop_avg_yield",
        "yield_deviation_from_crop",
        "yield_ratio",
    )


def anomaly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's yield anomaly relative to its regional baseline, and the resulting risk label."""
    labeled_df = build_labeled_anomalies(harvests(spark, data_dir))
    return labeled_df.select(
        "record_id", "region_name", "regional_yield_std", "yield_anomaly", "risk_label"
    )


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield, production and area growth rates between consecutive records of a series."""
    trends = (
        _load_regional_panel(spark, data_dir)
        .transform(cleaning.fill_area)
        .transform(features.with_series_trends)
    )
    return trends.rows().select(
        "record_id",
        "yield_growth_rate",
        "production_growth_rate",
        "area_growth_rate",
        "yield_trend_direction",
    )


def rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means, volatility and the cumulative count of productive years for each series."""
    trends = _load_regional_panel(spark, data_dir).transform(
        features.with_series_trends
    )
    return trends.rows().select(
        "record_id",
        "rolling_yield_3yr",
        "rolling_yield_5yr",
        "yield_stability",
        "rolling_production_3yr",
        "productive_years",
    )


def efficiency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's output per hectare, both absolute and relative to its regional baselines."""
    return (
        _load_regional_panel(spark, data_dir)
        .transform(cleaning.fill_area)
        .transform(features.with_anomaly)
        .transform(features.with_efficiency)
        .rows()
        .select(
            "record_id",
            "area_efficiency",
            "production_area_ratio",
            "regional_efficiency_avg",
            "relative_efficiency",
        )
    )


def production_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's share of national and regional production for its year."""
    reported_df = prepare_reported_rows(harvests(spark, data_dir))
    regional_panel, national_production = run_concurrently(
        spark,
        lambda: features.with_regional_share(RegionalPanel.of(reported_df)),
        lambda: features.compute_national_production(reported_df),
    )
    return features.with_national_share(
        regional_panel.rows(), national_production
    ).select(
        "record_id",
        "national_production_year",
        "region_year_production",
        "region_production_share",
        "crop_share_in_region",
    )


def composite_warning_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's warning score (0 to 1) and its four components."""
    signals_df = (
        _load_regional_panel(spark, data_dir)
        .transform(features.with_series_trends)
        .transform(features.with_anomaly)
        .rows()
        .select(
            "record_id",
            "yield_anomaly",
            "yield_growth_rate",
            "rolling_yield_3yr",
            "yield_stability",
        )
    )
    return features.with_warning_score(materialize(signals_df)).select(
        "record_id", *COMPOSITE_WEIGHTS, "warning_score"
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings that encode region and crop names as integer features."""
    return NameCodes.fit(prepare_reported_rows(harvests(spark, data_dir))).to_table()


def group_yield_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in mean yield for each region and each crop."""
    reported_df = prepare_reported_rows(harvests(spark, data_dir))
    region_trends_df, crop_trends_df = (
        features.compute_yearly_yield_trend(reported_df, key)
        .withColumnRenamed(key, "category_name")
        .select(lit(dimension).alias("dimension"), "*")
        for dimension, key in (("region", "region_name"), ("crop", "crop_type"))
    )
    return region_trends_df.union(crop_trends_df)


def _load_regional_panel(spark: SparkSession, data_dir: str) -> RegionalPanel:
    return RegionalPanel.of(prepare_reported_rows(harvests(spark, data_dir)))
