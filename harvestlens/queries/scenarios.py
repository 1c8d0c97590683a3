"""Queries that build model inputs for user requests, score them and explain the predictions."""

from pyspark.sql import DataFrame, SparkSession

from harvestlens.models.ensemble import BOOSTED, FOREST
from harvestlens.operators.cleaning import get_valid_key_rows
from harvestlens.operators.grids import compute_grid_coverage
from harvestlens.operators.requests import features_long, nearest_records
from harvestlens.plans import serving_jobs
from harvestlens.queries.inputs import (
    harvests,
    history,
    load_history_and_models,
    load_stored_models,
)
from harvestlens.sources.tables import read_table
from harvestlens.workspace import new_scratch_path


def scenario_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each region, crop and year combination has data or needs a fallback."""
    return compute_grid_coverage(get_valid_key_rows(harvests(spark, data_dir)))


def nearest_year_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the nearest record in its series, falling back to its region, then the full panel."""
    return nearest_records(
        _read_scenario_requests(spark, data_dir),
        get_valid_key_rows(harvests(spark, data_dir)),
    )


def build_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full model input for each accepted request by copying the nearest historical year."""
    output_dir = new_scratch_path(spark, "scenarios")
    return serving_jobs.build_scenarios(
        _read_scenario_requests(spark, data_dir), history(spark, data_dir), output_dir
    )


def scenario_features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted request's model inputs in long format, one feature per row."""
    return features_long(build_scenarios(spark, data_dir), "request_id")


def answer_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each region, crop and year request with both stored models."""
    history_and_models = load_history_and_models(spark, data_dir, BOOSTED, FOREST)
    predictions_df = serving_jobs.answer_scenarios(
        _read_scenario_requests(spark, data_dir),
        *history_and_models,
        new_scratch_path(spark, "scenarios")
    )
    return predictions_df.drop("source_label")


def scenario_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's prediction for each scored request, with display text, colour and marker."""
    history_and_models = load_history_and_models(spark, data_dir, BOOSTED, FOREST)
    return serving_jobs.publish_verdicts(
        _read_scenario_requests(spark, data_dir),
        *history_and_models,
        new_scratch_path(spark, "scenarios")
    )


def explain_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to each accepted request's predicted class, largest first."""
    history_and_models = load_history_and_models(spark, data_dir, BOOSTED)
    return serving_jobs.explain_scenarios(
        _read_scenario_requests(spark, data_dir),
        *history_and_models,
        new_scratch_path(spark, "scenarios")
    )


def region_crop_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of all crops for each requested region and year."""
    return serving_jobs.risk_of_all_crops(
        _read_scenario_requests(spark, data_dir),
        *load_history_and_models(spark, data_dir, BOOSTED)
    )


def scenario_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest year's labels with predictions for scenarios built only from earlier years."""
    return serving_jobs.backtest_latest_year(
        harvests(spark, data_dir), *load_stored_models(spark, data_dir, BOOSTED)
    )


def fill_whatifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full model input for each accepted what-if request, using defaults for unset features."""
    return serving_jobs.fill_whatifs(
        _read_whatif_requests(spark, data_dir),
        history(spark, data_dir),
        new_scratch_path(spark, "whatifs"),
    )


def answer_whatifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each what-if request with the stored boosted model."""
    history_and_models = load_history_and_models(spark, data_dir, BOOSTED)
    return serving_jobs.answer_whatifs(
        _read_whatif_requests(spark, data_dir),
        *history_and_models,
        new_scratch_path(spark, "whatifs")
    )


def explain_whatifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each accepted what-if's predicted class, so users can see which inputs are worth changing."""
    history_and_models = load_history_and_models(spark, data_dir, BOOSTED)
    return serving_jobs.explain_whatifs(
        _read_whatif_requests(spark, data_dir),
        *history_and_models,
        new_scratch_path(spark, "whatifs")
    )


def _read_scenario_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenario_requests")


def _read_whatif_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "whatif_requests")
