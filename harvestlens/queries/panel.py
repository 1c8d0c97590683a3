"""Queries that validate, clean, revise and export the raw panel."""

from pyspark.sql import DataFrame, SparkSession

from harvestlens.functions.numeric import missing_flag
from harvestlens.operators import cleaning, quality
from harvestlens.operators.profiling import SKETCH_ACCURACY
from harvestlens.operators.regional_panel import RegionalPanel
from harvestlens.operators.revisions import find_label_changes
from harvestlens.plans import ingest_jobs
from harvestlens.plans.feature_sets import prepare_model_rows, prepare_reported_rows
from harvestlens.queries.inputs import harvests
from harvestlens.schema import MEASURES, PANEL_SCHEMA
from harvestlens.sources import workbooks
from harvestlens.sources.csv_files import publish_csv
from harvestlens.sources.tables import read_table
from harvestlens.workspace import new_scratch_path, repartition_if_small


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded workbook can be loaded and how much of its data is lost."""
    return workbooks.build_audit_report(
        workbooks.parse_workbooks(
            repartition_if_small(read_table(spark, data_dir, "workbooks"), "file_id")
        )
    )


def panel_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel to CSV and read it back as a downstream job would. Only NaN and infinity change, to null."""
    panel_df = cleaning.nullify_non_finite(
        harvests(spark, data_dir).selectExpr(*PANEL_SCHEMA.names)
    )
    return publish_csv(
        repartition_if_small(panel_df, "record_id"),
        new_scratch_path(spark, "panel-csv"),
    )


def validate_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with incomplete or duplicate keys."""
    return ingest_jobs.report_key_violations(
        harvests(spark, data_dir), new_scratch_path(spark, "key-check")
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with missing, infinite or inconsistent measures in each region."""
    return quality.count_defects(harvests(spark, data_dir))


def all_zero_region_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a region reported no output, for example after a drought or conflict."""
    return quality.find_zero_output_region_years(harvests(spark, data_dir))


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the panel as the 30-feature job does: impute areas with medians and fill missing output with zero."""
    return cleaning.fill_area(
        RegionalPanel.of(prepare_reported_rows(harvests(spark, data_dir)))
    ).rows()


def clean_panel_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the panel for the models: impute measures with medians and drop zero-output rows."""
    return prepare_model_rows(harvests(spark, data_dir))


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measures with approximate medians computed in one scan, and count the imputed values per record."""
    valid_df = cleaning.get_valid_key_rows(harvests(spark, data_dir))
    measures_df = valid_df.select(
        "record_id", *MEASURES, sum(map(missing_flag, MEASURES)).alias("filled_cells")
    )
    return cleaning.impute_median(measures_df, MEASURES, SKETCH_ACCURACY)


def export_sorted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records with complete keys, sorted by region, crop and year, with a global row index."""
    return ingest_jobs.export_sorted_panel(
        harvests(spark, data_dir), new_scratch_path(spark, "export")
    )


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored panel after applying all updates, inserts and deletes."""
    revisions_df = read_table(spark, data_dir, "harvest_revisions")
    return ingest_jobs.merge_revisions(
        harvests(spark, data_dir), revisions_df, new_scratch_path(spark, "merge")
    )


def relabel_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records whose risk label changes after revisions, including through a shifted regional baseline."""
    return find_label_changes(
        harvests(spark, data_dir), read_table(spark, data_dir, "harvest_revisions")
    )
