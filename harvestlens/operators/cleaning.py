"""Data cleaning for raw statistics: type coercion, key validation and missing value imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import NumericType

from harvestlens.functions.numeric import (
    finite_or_default,
    missing_flag,
    parse_number,
    quoted,
    to_exact_int,
)
from harvestlens.operators.quantiles import compute_medians
from harvestlens.operators.regional_panel import RegionalPanel
from harvestlens.schema import (
    MEASURES,
    PANEL_KEY,
    RECORD_ID,
    build_schema,
    require_schema,
)
from harvestlens.workspace import materialize

HAS_FULL_KEY = " AND ".join(f"{column} IS NOT NULL" for column in PANEL_KEY)
HAS_ZERO_OUTPUT = "production_kg <=> 0 AND yield_kgha <=> 0"


def normalize_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Trim column names, then rename those in `aliases`. If names collide, keep the leftmost column."""
    source_columns: dict[str, str] = {}
    for name in df.columns:
        source_columns.setdefault(aliases.get(name.strip(), name.strip()), name)
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for new, old in source_columns.items())
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles. Invalid and non-finite values become null."""
    return df.withColumns({column: parse_number(quoted(column)) for column in columns})


def coerce_panel(df: DataFrame) -> DataFrame:
    """Cast the panel's year and measure columns from strings to their numeric types."""
    return coerce_numeric(df, ["crop_year", *MEASURES]).withColumn(
        "crop_year", to_exact_int("crop_year")
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinity in each given column with its fill value."""
    return df.withColumns(
        {
            column: finite_or_default(quoted(column), value)
            for column, value in fill_values.items()
        }
    )


def nullify_non_finite(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Replace NaN and infinity with null, so aggregates skip them and comparisons do not match them."""
    return fill_missing(df, dict.fromkeys(columns))


def impute_median(
    df: DataFrame, columns: Sequence[str], accuracy: int | None = None
) -> DataFrame:
    """Impute missing values with the column median, which is exact unless `accuracy` is given."""
    return fill_missing(df, compute_medians(df, columns, accuracy))


def get_valid_key_rows(
    panel: DataFrame, row_id: Sequence[str] = RECORD_ID
) -> DataFrame:
    """Validate the schema and return rows with a non-null region, crop and year. Non-finite measures become null."""
    expected_schema = build_schema(*row_id, *PANEL_KEY, *MEASURES)
    require_schema(panel, expected_schema, "the panel")
    return nullify_non_finite(
        panel.filter(HAS_FULL_KEY).selectExpr(*expected_schema.names)
    )


def get_null_key_rows(panel: DataFrame) -> DataFrame:
    """Return the rows rejected by `get_valid_key_rows`, unchanged except for an added `reason` column."""
    null_keys_sql = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)" for column in PANEL_KEY
    )
    return panel.filter(f"NOT ({HAS_FULL_KEY})").selectExpr(
        "*", f"'no ' || concat_ws(', ', {null_keys_sql}) AS reason"
    )


def fill_missing_output_with_zero(df: DataFrame) -> DataFrame:
    """Fill missing production and yield with 0, treating unreported values as no harvest."""
    return fill_missing(df, {"production_kg": 0, "yield_kgha": 0})


def drop_zero_output(df: DataFrame) -> DataFrame:
    """Drop the rows whose production and yield are both 0."""
    return df.filter(f"NOT ({HAS_ZERO_OUTPUT})")


def filter_positive_production(df: DataFrame) -> DataFrame:
    return df.filter("production_kg > 0")


def impute_series_median(panel: RegionalPanel, column: str) -> RegionalPanel:
    """Impute nulls with the series median. An all-null series stays null."""
    return panel.with_series_median(column, "_median").map_rows(
        lambda df: df.withColumn(column, coalesce(column, "_median")).drop("_median")
    )


def fill_area_from_series(
    panel: RegionalPanel, flag_before_impute: bool = False
) -> RegionalPanel:
    """Impute missing areas with the series median. Only series with no area values stay null.

    `area_missing_flag` marks rows whose area is still missing after imputation or, with
    `flag_before_impute`, all rows whose area was missing in the input.
    """
    flag = missing_flag("area_ha")
    if flag_before_impute:
        return impute_series_median(
            panel.with_columns(area_missing_flag=flag), "area_ha"
        )
    return impute_series_median(panel, "area_ha").with_columns(area_missing_flag=flag)


def fill_area(panel: RegionalPanel, flag_before_impute: bool = False) -> RegionalPanel:
    """Impute missing areas with the series median, falling back to the global median of observed and imputed areas."""
    imputed = fill_area_from_series(panel, flag_before_impute)
    global_medians = compute_medians(
        materialize(imputed.rows().select("area_ha")), ["area_ha"]
    )
    return imputed.map_rows(lambda df: fill_missing(df, global_medians))
