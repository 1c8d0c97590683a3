"""Jobs for workbook and boundary ingestion, key validation, revision merges and the sorted export."""

from pyspark.sql import DataFrame, SparkSession

from harvestlens.operators.cleaning import get_valid_key_rows
from harvestlens.operators.ordering import with_position
from harvestlens.operators.quality import find_key_violations
from harvestlens.schema import PANEL_ORDER, SHEET_COLUMNS
from harvestlens.sources import boundaries, workbooks
from harvestlens.sources.csv_files import write_csv
from harvestlens.sources.folders import read_files
from harvestlens.sources.stored_panel import COMPACTION_THRESHOLD, StoredPanel
from harvestlens.sources.tables import write_table
from harvestlens.workspace import run_concurrently, materialize


def ingest_workbooks(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load a directory of workbooks into the `panel` table, and list invalid files in `quarantine/files`."""
    parsed_df = materialize(
        workbooks.parse_workbooks(read_files(spark, input_dir, "xlsx"))
    )
    panel_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            workbooks.extract_typed_rows(parsed_df), f"{output_dir}/panel"
        ),
        lambda: write_table(
            workbooks.get_invalid_workbooks(parsed_df), f"{output_dir}/quarantine/files"
        ),
    )
    return panel_df


def ingest_boundaries(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load a folder of GeoJSON into the table `outlines`, and list unusable files in `quarantine/boundary_files`."""
    collections_df = materialize(
        boundaries.parse_feature_collections(
            boundaries.read_boundary_files(spark, input_dir)
        )
    )
    outlines_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            boundaries.extract_outlines(collections_df), f"{output_dir}/outlines"
        ),
        lambda: write_table(
            boundaries.get_invalid_boundary_files(collections_df),
            f"{output_dir}/quarantine/boundary_files",
        ),
    )
    return outlines_df


def report_key_violations(panel_df: DataFrame, output_dir: str) -> DataFrame:
    """Write records with incomplete keys, and duplicates after a key's first occurrence, to `key_violations`."""
    return write_table(find_key_violations(panel_df), f"{output_dir}/key_violations")


def merge_revisions(
    panel_df: DataFrame, revisions_df: DataFrame, output_dir: str
) -> DataFrame:
    """Merge revisions into `stored_panel`, initialized from `panel_df` on the first run, and return its records."""
    stored_panel = StoredPanel.open_or_create(panel_df, f"{output_dir}/stored_panel")
    stored_panel.apply_new(revisions_df)
    stored_panel.compact(COMPACTION_THRESHOLD)
    return stored_panel.rows()


def export_sorted_panel(panel_df: DataFrame, output_dir: str) -> DataFrame:
    """Write CSV files to `sorted_panel`, globally sorted by region, crop and year when read in filename order."""
    indexed_df = with_position(
        get_valid_key_rows(panel_df), PANEL_ORDER, "row_position"
    )
    export_df = indexed_df.selectExpr("record_id", "row_position", *SHEET_COLUMNS)
    write_csv(export_df, f"{output_dir}/sorted_panel")
    return export_df
