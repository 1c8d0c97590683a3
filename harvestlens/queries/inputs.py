"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from harvestlens.models.ensemble import Ensemble, load_models
from harvestlens.operators.cleaning import fill_missing
from harvestlens.plans.feature_sets import History, build_history
from harvestlens.plans.training_jobs import compute_matrix_medians
from harvestlens.sources import boundaries
from harvestlens.sources.tables import read_table
from harvestlens.workspace import run_concurrently, repartition_if_small


def harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "harvests")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_matrix")


def history(spark: SparkSession, data_dir: str) -> History:
    return build_history(harvests(spark, data_dir))


def outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = repartition_if_small(
        read_table(spark, data_dir, "boundary_files"), "boundary_file_id"
    )
    return boundaries.extract_outlines(boundaries.parse_feature_collections(files_df))


def load_stored_models(
    spark: SparkSession, data_dir: str, *names: str
) -> list[Ensemble]:
    return load_models(read_table(spark, data_dir, "tree_nodes"), names)


def load_imputed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature matrix and impute missing numeric features with their medians."""
    matrix_df = feature_matrix(spark, data_dir)
    return fill_missing(
        repartition_if_small(matrix_df, "sample_id"), compute_matrix_medians(matrix_df)
    )


def load_history_and_models(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[History, *tuple[Ensemble, ...]]:
    feature_history, models = run_concurrently(
        spark,
        lambda: history(spark, data_dir),
        lambda: load_stored_models(spark, data_dir, *names),
    )
    return feature_history, *models


def load_matrix_and_models(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, *tuple[Ensemble, ...]]:
    imputed_df, models = run_concurrently(
        spark,
        lambda: load_imputed_matrix(spark, data_dir),
        lambda: load_stored_models(spark, data_dir, *names),
    )
    return imputed_df, *models
