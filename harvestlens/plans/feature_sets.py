"""Pipelines that build the labeled feature tables. Reordering their steps changes the results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from harvestlens.functions.numeric import missing_flag
from harvestlens.functions.years import FIRST_YEAR
from harvestlens.operators import cleaning, features
from harvestlens.operators.encoding import NameCodes
from harvestlens.operators.lookups import Lookup
from harvestlens.operators.quantiles import compute_medians
from harvestlens.operators.regional_panel import RegionalPanel
from harvestlens.schema import (
    EXTENDED_FEATURES,
    HISTORY_SCHEMA,
    MEASURES,
    PANEL_KEY,
    RECORD_ID,
    SERIES_KEY,
)
from harvestlens.workspace import run_concurrently, materialize, materialize_table

# Model features that are imputed with the column median where undefined.
_MEDIAN_IMPUTED_COLUMNS = (
    "yield_growth_rate",
    "production_growth_rate",
    "area_efficiency",
    "yield_anomaly",
    "yield_stability",
    "warning_score",
)


@dataclass(frozen=True)
class History:
    """The labeled 15-feature table and the category codes it shares with any model trained on it."""

    rows: DataFrame
    codes: NameCodes


def prepare_reported_rows(
    panel_df: DataFrame, id_cols: Sequence[str] = RECORD_ID
) -> DataFrame:
    """Return the records with complete keys, filling missing output with zero."""
    return cleaning.fill_missing_output_with_zero(
        cleaning.get_valid_key_rows(panel_df, id_cols)
    )


def build_labeled_anomalies(panel_df: DataFrame) -> DataFrame:
    """Return the records with complete keys, adding the regional baseline, anomaly and risk label."""
    return features.with_risk_label(
        features.with_anomaly(RegionalPanel.of(prepare_reported_rows(panel_df))).rows()
    )


def build_extended_features(
    panel_df: DataFrame,
    id_cols: Sequence[str] = RECORD_ID,
    flag_before_impute: bool = False,
    keep_zero_rows: bool = False,
) -> tuple[DataFrame, NameCodes]:
    """Return the 30 features and risk label of each record with positive production, plus the category codes.

    Records without production are dropped last, so they still contribute to every baseline, series, share
    and range. Series with no area values are imputed with the global median only after the regional features are
    materialized, so the panel is shuffled by region just once. Their area growth is 0 either way.
    """
    reported_df = prepare_reported_rows(panel_df, id_cols)
    cleaned_panel, (codes, crop_baselines), national_production = run_concurrently(
        panel_df.sparkSession,
        lambda: cleaning.fill_area_from_series(
            RegionalPanel.of(reported_df, id_cols), flag_before_impute
        ),
        lambda: _compute_codes_and_crop_baselines(reported_df),
        lambda: features.compute_national_production(reported_df),
    )
    efficiency_aggs = features.efficiency_aggregates()
    regional_df = (
        cleaned_panel.transform(features.with_series_trends)
        .transform(features.with_series_baseline)
        .transform(features.with_anomaly, **efficiency_aggs)
        .transform(features.with_regional_share)
        .with_lookup(codes.regions)
        .rows()
    )
    # Ratios compress poorly, so materialize their denominators instead, which repeat or have few digits.
    ratio_exprs = features.regional_quotients()
    required_cols = {
        *reported_df.columns,
        *EXTENDED_FEATURES,
        *efficiency_aggs,
        *features.QUOTIENT_DIVISORS,
    } - set(ratio_exprs)
    materialized_df = materialize_table(
        regional_df.drop(*set(regional_df.columns) - required_cols)
    ).withColumns(ratio_exprs)
    scored_df, medians = run_concurrently(
        panel_df.sparkSession,
        lambda: features.with_warning_score(materialized_df),
        lambda: compute_medians(materialized_df, ["area_ha"]),
    )
    labeled_df = (
        (
            scored_df
            if keep_zero_rows
            else cleaning.filter_positive_production(scored_df)
        )
        .transform(features.finish_efficiency, medians["area_ha"])
        .transform(codes.crops.attach)
        .transform(features.with_crop_baseline, crop_baselines)
        .transform(features.with_national_share, national_production)
        .transform(
            features.with_time_features,
            features.get_min_year(national_production.table),
        )
        .transform(features.with_risk_label)
    )
    return (
        labeled_df.selectExpr(*id_cols, *SERIES_KEY, *EXTENDED_FEATURES, "risk_label"),
        codes,
    )


def prepare_model_rows(panel_df: DataFrame) -> DataFrame:
    """Return the model input records, with measures median-imputed and zero-output rows dropped."""
    return cleaning.drop_zero_output(
        cleaning.impute_median(cleaning.get_valid_key_rows(panel_df), MEASURES)
    )


def build_history_labels(panel_df: DataFrame) -> DataFrame:
    """Compute only the keys and risk labels of `build_history`, at a fraction of its cost."""
    anomalies_df = features.with_anomaly(
        RegionalPanel.of(prepare_model_rows(panel_df)), undefined=None
    ).rows()
    projected_df = materialize_table(
        anomalies_df.select("record_id", *PANEL_KEY, "yield_anomaly")
    )
    return features.with_risk_label(
        cleaning.impute_median(projected_df, ["yield_anomaly"])
    )


def build_history(panel_df: DataFrame, keep_zero_rows: bool = False) -> History:
    """Build the 15 model features and the risk label for each record from `prepare_model_rows`.

    Unlike in the 30-feature table, zero-output records are dropped first, and undefined features are
    imputed with the column median rather than a constant. With `keep_zero_rows`, zero-output records are
    retained, contribute to every statistic, and are flagged in an additional `no_output` column.
    """
    spark = panel_df.sparkSession
    valid_df = cleaning.get_valid_key_rows(panel_df)

    def apply_output_filter(df: DataFrame) -> DataFrame:
        return df if keep_zero_rows else cleaning.drop_zero_output(df)

    regional_panel, medians, (totals_df, codes) = run_concurrently(
        spark,
        lambda: RegionalPanel.of(valid_df),
        lambda: compute_medians(valid_df, MEASURES),
        lambda: _compute_totals_and_codes(apply_output_filter(valid_df)),
    )
    # The totals were computed before imputation. Recompute only if a median is 0, as more rows are then dropped.
    if 0 in (medians["production_kg"], medians["yield_kgha"]):
        totals_df, codes = _compute_totals_and_codes(
            apply_output_filter(cleaning.fill_missing(valid_df, medians))
        )

    cleaned_panel = regional_panel.map_rows(
        lambda df: apply_output_filter(cleaning.fill_missing(df, medians))
    )
    regional_df, crop_baselines = run_concurrently(
        spark,
        lambda: _build_regional_model_features(cleaned_panel, codes),
        lambda: features.compute_crop_baselines(totals_df, medians["yield_kgha"]),
    )
    labeled_df = (
        crop_baselines.attach(regional_df)
        .withColumn("production_area_ratio", expr("area_efficiency"))
        .transform(features.with_risk_label)
    )
    return History(
        labeled_df.selectExpr(
            *HISTORY_SCHEMA.names, *(["no_output"] if keep_zero_rows else [])
        ),
        codes,
    )


def _build_regional_model_features(
    cleaned_panel: RegionalPanel, codes: NameCodes
) -> DataFrame:
    regional_df = (
        cleaned_panel.transform(features.with_series_trends, undefined=None)
        .transform(features.with_anomaly, undefined=None)
        .with_lookup(codes.regions)
        .rows()
        .transform(codes.crops.attach)
    )
    # Ratios and the warning score compress poorly, so materialize only their inputs.
    ratio_exprs = features.model_quotients()
    required_cols = {*HISTORY_SCHEMA.names, *features.MODEL_OPERANDS} - set(ratio_exprs)
    derived_df = (
        materialize_table(regional_df.drop(*set(regional_df.columns) - required_cols))
        .withColumns(ratio_exprs)
        .withColumns(
            {
                "warning_score": features.linear_warning_score(),
                "no_output": expr(cleaning.HAS_ZERO_OUTPUT),
            }
        )
    )
    return cleaning.impute_median(
        derived_df.drop(*features.MODEL_OPERANDS), _MEDIAN_IMPUTED_COLUMNS
    )


def build_enriched_panel(
    panel_df: DataFrame, start_year: int = FIRST_YEAR
) -> DataFrame:
    """Enrich the panel with the eleven descriptive columns included in its published extracts."""
    reported_df = prepare_reported_rows(panel_df).withColumn(
        "area_was_missing", missing_flag("area_ha")
    )

    def build_trend_lookup(key: str, output_col: str) -> Lookup:
        yearly_df = features.compute_yearly_yield_trend(reported_df, key)
        return Lookup(
            yearly_df.selectExpr(key, "crop_year", f"growth_rate AS {output_col}"),
            [key, "crop_year"],
        )

    regional_panel, (codes, crop_baselines), *trend_lookups = run_concurrently(
        panel_df.sparkSession,
        lambda: RegionalPanel.of(reported_df)
        .transform(cleaning.fill_area)
        .transform(features.with_anomaly),
        lambda: _compute_codes_and_crop_baselines(reported_df),
        lambda: build_trend_lookup("region_name", "region_growth_rate"),
        lambda: build_trend_lookup("crop_type", "crop_trend"),
    )
    enriched_df = features.with_time_features(
        regional_panel.with_lookup(codes.regions).rows(), start_year
    )
    for lookup in (codes.crops, crop_baselines, *trend_lookups):
        enriched_df = lookup.attach(enriched_df)
    return enriched_df.selectExpr(
        "record_id",
        *SERIES_KEY,
        "crop_year",
        "year_since_start",
        "decade",
        "is_recent",
        "region_code",
        "regional_avg_yield",
        "region_growth_rate",
        "crop_code",
        "crop_avg_yield",
        "crop_trend",
        "area_was_missing",
        "area_ha AS area_filled",
    )


def _compute_totals_and_codes(df: DataFrame) -> tuple[DataFrame, NameCodes]:
    """Materialize the series totals and fit the category codes, so codes and crop baselines share one scan."""
    totals_df = materialize(features.compute_series_totals(df))
    return totals_df, NameCodes.fit(totals_df)


def _compute_codes_and_crop_baselines(df: DataFrame) -> tuple[NameCodes, Lookup]:
    totals_df, codes = _compute_totals_and_codes(df)
    return codes, features.compute_crop_baselines(totals_df)
