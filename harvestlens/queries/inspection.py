"""Scoring, evaluation and explanation queries for the stored models on the feature matrix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from harvestlens.functions.risk import risk_name
from harvestlens.models import evaluation, explaining
from harvestlens.models.ensemble import BOOSTED, FOREST
from harvestlens.models.scoring import compute_class_scores, with_predictions
from harvestlens.operators.cleaning import nullify_non_finite
from harvestlens.operators.ordering import get_rows_at_positions
from harvestlens.operators.sampling import filter_labeled_rows, sample_rows
from harvestlens.queries.inputs import feature_matrix, load_matrix_and_models
from harvestlens.schema import NUMERIC_FEATURES, FEATURE_MATRIX_SCHEMA

SAMPLE_SIZE = 1000


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's class scores and predicted class with both stored models."""
    matrix_df, *models = load_matrix_and_models(spark, data_dir, BOOSTED, FOREST)
    return compute_class_scores(matrix_df, models, ["sample_id"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual versus predicted classes for both stored models."""
    matrix_df, *models = load_matrix_and_models(spark, data_dir, BOOSTED, FOREST)
    return evaluation.confusion_matrix(filter_labeled_rows(matrix_df), models)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and per-class precision, recall and F1 for both stored models."""
    return evaluation.classification_report(confusion_matrix(spark, data_dir))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored boosted model's log loss and accuracy by boosting round, to show where they plateau."""
    matrix_df, model = load_matrix_and_models(spark, data_dir, BOOSTED)
    return evaluation.boosting_curve(filter_labeled_rows(matrix_df), model)


def sample_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 1,000 rows, for explanations too expensive to run on all rows."""
    sample_df = nullify_non_finite(
        sample_rows(feature_matrix(spark, data_dir), SAMPLE_SIZE, "sample_id"),
        NUMERIC_FEATURES,
    )
    return sample_df.select(
        row_number().over(Window.orderBy("sample_id")).alias("sample_no"),
        *FEATURE_MATRIX_SCHEMA.names
    )


def matrix_row_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, middle and last matrix rows with their predicted class, as candidates for inspection."""
    matrix_df, model = load_matrix_and_models(spark, data_dir, BOOSTED)
    row_count = matrix_df.count()
    selected_df = get_rows_at_positions(
        matrix_df, "sample_id", [0, row_count // 2, row_count - 1] if row_count else []
    )
    return with_predictions(selected_df, predicted_risk=model).select(
        "row_position",
        "sample_id",
        "predicted_risk",
        risk_name("predicted_risk").alias("risk_category"),
    )


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values of the 15 features for each row and class, using the stored boosted model."""
    matrix_df, model = load_matrix_and_models(spark, data_dir, BOOSTED)
    return explaining.attributions(matrix_df, model, ["sample_id"]).drop(
        "feature_no", "margin"
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's waterfall chart steps, from the base value to the margin of its predicted class."""
    matrix_df, model = load_matrix_and_models(spark, data_dir, BOOSTED)
    return explaining.waterfall_steps(
        explaining.waterfalls(matrix_df, model, ["sample_id"]), model, ["sample_id"]
    )


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their mean absolute contribution to the stored boosted model over all rows."""
    return explaining.feature_importance(
        *load_matrix_and_models(spark, data_dir, BOOSTED)
    ).drop("row_count")


def global_importance_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the `global_importance` ranking from the rows of `sample_matrix_rows`."""
    matrix_df, model = load_matrix_and_models(spark, data_dir, BOOSTED)
    importance_df = explaining.feature_importance(
        sample_rows(matrix_df, SAMPLE_SIZE, "sample_id"), model
    )
    return importance_df.selectExpr(
        "feature", "row_count AS sample_size", "total_importance", "importance_rank"
    )
