"""Data quality checks for known defects in harvest statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, when

from harvestlens.functions.numeric import is_infinite
from harvestlens.operators.cleaning import (
    HAS_FULL_KEY,
    get_valid_key_rows,
    nullify_non_finite,
    get_null_key_rows,
    fill_missing_output_with_zero,
)
from harvestlens.operators.lookups import attach
from harvestlens.schema import MEASURES, PANEL_KEY

# The condition counted by each quality report column, evaluated after non-finite measures are set to null.
_DEFECT_CONDITIONS = {
    "record_count": "true",
    "area_missing": "area_ha IS NULL",
    "production_missing": "production_kg IS NULL",
    "yield_missing": "yield_kgha IS NULL",
    "infinite_rows": "had_infinity",
    "zero_production_with_area": "production_kg = 0 AND area_ha <> 0",
    "zero_pairs": "production_kg = 0 AND yield_kgha = 0",
    "zero_mismatches": "(production_kg = 0) <> (yield_kgha = 0)",
}


def find_key_violations(panel: DataFrame) -> DataFrame:
    """Return the records with a null or duplicate (region, crop, year) key.

    `problem` is `null_key` for an incomplete key. For a duplicate, it is `copy` if the measures match
    the key's first record and `conflict` otherwise.
    """
    valid_df = get_valid_key_rows(panel)
    duplicate_keys = (
        valid_df.groupBy(*PANEL_KEY)
        .agg(
            expr("min(record_id) AS first_record_id"),
            expr("count(*) AS key_rows"),
            *(
                expr(f"min_by({measure}, record_id) AS first_{measure}")
                for measure in MEASURES
            ),
        )
        .filter("key_rows > 1")
    )
    measures_match = " AND ".join(
        f"{measure} <=> first_{measure}" for measure in MEASURES
    )
    duplicates_df = (
        attach(valid_df, duplicate_keys, PANEL_KEY, "inner")
        .filter("record_id <> first_record_id")
        .selectExpr(
            "record_id",
            f"IF({measures_match}, 'copy', 'conflict') AS problem",
            "first_record_id",
            "key_rows",
        )
    )
    null_key_df = get_null_key_rows(panel).selectExpr(
        "record_id", "'null_key' AS problem"
    )
    return duplicates_df.unionByName(null_key_df, allowMissingColumns=True)


def count_defects(panel: DataFrame) -> DataFrame:
    """Count each defect per region among records with a complete key, without imputing missing values."""
    flagged_df = panel.filter(HAS_FULL_KEY).withColumn(
        "had_infinity", greatest(*map(is_infinite, MEASURES))
    )
    return (
        nullify_non_finite(flagged_df)
        .groupBy("region_name")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _DEFECT_CONDITIONS.items()
            )
        )
    )


def find_zero_output_region_years(panel: DataFrame) -> DataFrame:
    """Return the region-years in which every record has zero or missing production and yield."""
    is_zero_output = expr("production_kg = 0 AND yield_kgha = 0")
    # Group only zero-output records by crop, so the rest aggregate to one row per region-year before the shuffle.
    return (
        fill_missing_output_with_zero(get_valid_key_rows(panel))
        .groupBy(
            "region_name",
            "crop_year",
            when(is_zero_output, col("crop_type")).alias("failed_crop"),
        )
        .agg(expr("count(*) AS records"), expr("sum(area_ha) AS area"))
        .groupBy("region_name", "crop_year")
        .agg(
            expr("sum(records) AS record_count"),
            expr("count(*) AS crop_count"),
            expr("coalesce(sum(area), 0) AS reported_area_ha"),
            expr("every(failed_crop IS NOT NULL) AS all_failed"),
        )
        .filter("all_failed")
        .drop("all_failed")
    )
