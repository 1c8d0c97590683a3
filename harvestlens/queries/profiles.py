"""Data profiling queries, plus options and defaults for input forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from harvestlens.operators import profiling
from harvestlens.operators.cleaning import get_valid_key_rows, get_numeric_columns
from harvestlens.operators.ordering import top_n
from harvestlens.operators.quantiles import compute_medians
from harvestlens.plans.feature_sets import (
    build_extended_features,
    build_history_labels,
    build_labeled_anomalies,
    prepare_model_rows,
)
from harvestlens.queries.inputs import harvests, history
from harvestlens.schema import (
    NUMERIC_FEATURES,
    EXTENDED_FEATURES,
    MEASURES,
    PANEL_ORDER,
)
from harvestlens.workspace import run_concurrently

PREVIEW_ROWS = 30


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, columns, regions, crops and years in the raw panel."""
    return profiling.summarize_panel(harvests(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel column's data type and its counts of present, missing and infinite values."""
    return profiling.column_profile(harvests(spark, data_dir))


def describe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the year and each measure."""
    return profiling.describe(harvests(spark, data_dir), ["crop_year", *MEASURES])


def describe_panel_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measure by crop in a single scan, with approximate quartiles and distinct counts."""
    return profiling.describe_approx(harvests(spark, data_dir), "crop_type", MEASURES)


def describe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the 15 model features and the label."""
    history_df = history(spark, data_dir).rows.drop("record_id")
    return profiling.describe(history_df, get_numeric_columns(history_df))


def preview_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 records, ordered by region, crop and year."""
    return top_n(
        get_valid_key_rows(harvests(spark, data_dir)), PANEL_ORDER, PREVIEW_ROWS
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of the 30 published features, as a check before training."""
    labeled_df, _ = build_extended_features(harvests(spark, data_dir))
    return profiling.feature_summary(labeled_df, EXTENDED_FEATURES)


def selector_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years, regions and crops that a user can select, in display order."""
    return profiling.selector_domains(prepare_model_rows(harvests(spark, data_dir)))


def input_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year range and the default value of each numeric feature for a what-if request."""
    history_df = history(spark, data_dir).rows
    defaults = {
        name: lit(median).cast("double")
        for name, median in compute_medians(history_df, NUMERIC_FEATURES).items()
    }
    return history_df.selectExpr(
        "min(crop_year) AS min_year", "max(crop_year) AS max_year"
    ).withColumns(defaults)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the 30-feature job before and after filtering, and of the history."""
    panel_df = harvests(spark, data_dir)
    extended_labels_df, history_labels_df = run_concurrently(
        spark,
        lambda: build_labeled_anomalies(panel_df),
        lambda: build_history_labels(panel_df),
    )
    distribution_df = profiling.label_distribution(
        extended_labels_df, extended_all="true", extended_kept="production_kg > 0"
    )
    return distribution_df.union(
        profiling.label_distribution(history_labels_df, model="true")
    )
