"""Jobs that publish the labeled feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from harvestlens.operators.cleaning import get_null_key_rows
from harvestlens.operators.profiling import feature_summary, label_distribution
from harvestlens.plans.feature_sets import build_extended_features, build_history
from harvestlens.plans.ingest_jobs import ingest_workbooks
from harvestlens.schema import EXTENDED_FEATURES, RECORD_ID, SHEET_ROW_ID
from harvestlens.sources.csv_files import read_csv, write_csv
from harvestlens.sources.tables import write_table
from harvestlens.workspace import run_concurrently


def publish_extended_features(
    panel_df: DataFrame, output_dir: str, id_cols: Sequence[str] = RECORD_ID
) -> DataFrame:
    """Write the 30-feature table to `labeled`, and its category codes and label counts to `reports`.

    Rows with a null key column are written to `quarantine/rows`.
    """
    labeled_df, codes = build_extended_features(panel_df, id_cols)
    run_concurrently(
        panel_df.sparkSession,
        lambda: write_csv(labeled_df, f"{output_dir}/labeled", compress=True),
        lambda: write_csv(codes.to_table(), f"{output_dir}/reports/name_codes"),
        lambda: write_csv(
            label_distribution(labeled_df).drop("stage"),
            f"{output_dir}/reports/label_counts",
        ),
        lambda: write_table(
            get_null_key_rows(panel_df), f"{output_dir}/quarantine/rows"
        ),
    )
    return labeled_df


def label_workbooks(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Build the 30-feature CSV from a directory of workbooks and read it back.

    Writes the outputs of `ingest_workbooks` and `publish_extended_features`, plus `reports/feature_summary`.
    """
    labeled_df = publish_extended_features(
        ingest_workbooks(spark, input_dir, output_dir), output_dir, SHEET_ROW_ID
    )
    write_csv(
        feature_summary(labeled_df, EXTENDED_FEATURES),
        f"{output_dir}/reports/feature_summary",
    )
    return read_csv(spark, f"{output_dir}/labeled", labeled_df.schema)


def publish_history(
    panel_df: DataFrame, output_dir: str, keep_zero_rows: bool = False
) -> DataFrame:
    """Write the 15-feature table to `history`, and rows with a null key column to `quarantine/rows`."""

    def write_history() -> DataFrame:
        history_df = build_history(panel_df, keep_zero_rows).rows
        write_csv(history_df, f"{output_dir}/history", compress=True)
        return history_df

    published_df, _ = run_concurrently(
        panel_df.sparkSession,
        write_history,
        lambda: write_table(
            get_null_key_rows(panel_df), f"{output_dir}/quarantine/rows"
        ),
    )
    return published_df


def publish_drought_history(panel_df: DataFrame, output_dir: str) -> DataFrame:
    """Run `publish_history`, keeping zero-output years as a risk signal, and write `reports/label_counts`."""
    history_df = publish_history(panel_df, output_dir, keep_zero_rows=True)
    write_csv(
        label_distribution(history_df, all="true", no_output="no_output"),
        f"{output_dir}/reports/label_counts",
    )
    return history_df
