"""Risk queries by record, grid cell and region that feed the rankings, heatmaps, alerts and map."""

from pyspark.sql import DataFrame, SparkSession

from harvestlens.models import evaluation
from harvestlens.models.ensemble import BOOSTED, FOREST
from harvestlens.operators import rollups
from harvestlens.plans import report_jobs
from harvestlens.plans.feature_sets import build_labeled_anomalies
from harvestlens.queries.inputs import harvests, load_history_and_models, outlines
from harvestlens.workspace import new_scratch_path


def regional_label_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by observed yield shortfalls, without using a model."""
    return rollups.rank_regions(
        rollups.regional_risk(
            build_labeled_anomalies(harvests(spark, data_dir)), "risk_label"
        )
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a risk class for every historical record using the stored boosted model."""
    return report_jobs.score_history(*load_history_and_models(spark, data_dir, BOOSTED))


def publish_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each region's mean predicted class over all history and its risk category."""
    return report_jobs.publish_risk_map(
        *load_history_and_models(spark, data_dir, BOOSTED),
        new_scratch_path(spark, "risk-map")
    )


def high_risk_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions with high predicted risk over their full history."""
    return rollups.only_high_risk(
        report_jobs.risk_map(*load_history_and_models(spark, data_dir, BOOSTED))
    )


def risk_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each region's risk to its outline, keeping regions that have no outline."""
    risk_df = report_jobs.risk_map(*load_history_and_models(spark, data_dir, BOOSTED))
    return rollups.with_outlines(
        risk_df.drop("record_count"), outlines(spark, data_dir)
    )


def risk_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean predicted risk as a region-by-year matrix."""
    return report_jobs.year_matrix(score_history(spark, data_dir))


def score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every region, crop and year combination, including unobserved ones, with both stored models."""
    return report_jobs.publish_grid(
        *load_history_and_models(spark, data_dir, BOOSTED, FOREST),
        new_scratch_path(spark, "grid")
    )


def regional_risk_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions within each year by mean predicted risk across all crops."""
    risk_df = rollups.regional_risk(
        _score_boosted_grid(spark, data_dir), "risk_level", per=["crop_year"]
    )
    return rollups.rank_regions(
        risk_df.drop("record_count", "high_risk_records"), per=["crop_year"]
    )


def risk_by_region_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted risk as a region-by-crop matrix for each year."""
    return report_jobs.crop_matrix(_score_boosted_grid(spark, data_dir))


def high_risk_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region, crop and year combinations predicted to be high risk."""
    return report_jobs.high_risk_cells(_score_boosted_grid(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per year, how often the two stored models agree on the grid and which predicts higher risk."""
    scored_grid_df = report_jobs.score_grid(
        *load_history_and_models(spark, data_dir, BOOSTED, FOREST)
    )
    return evaluation.model_agreement(scored_grid_df, ["crop_year"])


def yearly_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest year's region ranking, crop matrix, alert list and map layer, and return the ranking."""
    history_and_models = load_history_and_models(spark, data_dir, BOOSTED)
    return report_jobs.publish_yearly_report(
        *history_and_models,
        outlines(spark, data_dir),
        new_scratch_path(spark, "yearly-report")
    )


def _score_boosted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_jobs.score_grid(*load_history_and_models(spark, data_dir, BOOSTED))
