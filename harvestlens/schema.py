"""Column names, feature sets and table schemas shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SERIES_KEY = ("region_name", "crop_type")
PANEL_KEY = (*SERIES_KEY, "crop_year")
MEASURES = ("area_ha", "production_kg", "yield_kgha")

# Record identifiers for the stored panel and for workbooks. They also break ties between records with the same key.
RECORD_ID = ("record_id",)
SHEET_ROW_ID = ("file_id", "row_no")
PANEL_ORDER = (*PANEL_KEY, *RECORD_ID)

# Maps workbook headers to panel columns. The misspelling "Yeild" occurs in real files.
SHEET_HEADERS = {
    "Region": "region_name",
    "crop type": "crop_type",
    "Year": "crop_year",
    "Area cultivated(Ha)": "area_ha",
    "Production(kg)": "production_kg",
    "Yield (kg/ha)": "yield_kgha",
    "Yeild (kg/ha)": "yield_kgha",
}
SHEET_COLUMNS = (*PANEL_KEY, *MEASURES)

RISK_CLASSES = (0, 1, 2)

# Numeric harvest features, in model input order.
NUMERIC_FEATURES = (
    "area_ha",
    "production_kg",
    "yield_growth_rate",
    "production_growth_rate",
    "area_efficiency",
    "regional_avg_yield",
    "crop_avg_yield",
    "yield_anomaly",
    "rolling_yield_3yr",
    "yield_stability",
    "production_area_ratio",
    "warning_score",
)
MODEL_FEATURES = ("region_code", "crop_code", "crop_year", *NUMERIC_FEATURES)

# Features in the labeled table for analysts, in output column order.
EXTENDED_FEATURES = (
    "region_code",
    "crop_code",
    "crop_year",
    "area_ha",
    "production_kg",
    "year_since_start",
    "is_recent",
    "post_policy",
    "yield_anomaly",
    "yield_ratio",
    "yield_deviation_from_crop",
    "regional_avg_yield",
    "crop_avg_yield",
    "region_crop_avg_yield",
    "yield_growth_rate",
    "production_growth_rate",
    "area_growth_rate",
    "yield_trend_direction",
    "rolling_yield_3yr",
    "rolling_yield_5yr",
    "yield_stability",
    "rolling_production_3yr",
    "area_efficiency",
    "production_area_ratio",
    "relative_efficiency",
    "region_production_share",
    "crop_share_in_region",
    "productive_years",
    "warning_score",
    "area_missing_flag",
)

# A column has the same type in every table. Unlisted columns default to double.
_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys(
        (
            "record_id",
            "revision_id",
            "request_id",
            "whatif_id",
            "sample_id",
            "file_id",
            "boundary_file_id",
        ),
        LongType(),
    ),
    **dict.fromkeys(
        ("node_id", "tree_id", "left_id", "right_id", "productive_years"), LongType()
    ),
    **dict.fromkeys(
        ("crop_year", "region_code", "crop_code", "risk_label"), IntegerType()
    ),
    **dict.fromkeys(
        ("year_since_start", "is_recent", "post_policy", "area_missing_flag"),
        IntegerType(),
    ),
    **dict.fromkeys(
        ("row_no", "round_no", "feature_no", "category_code"), IntegerType()
    ),
    **dict.fromkeys(
        ("region_name", "crop_type", "risk_category", "dimension", "category_name"),
        StringType(),
    ),
    **dict.fromkeys(("file_name", "geojson", "model_name", "feature"), StringType()),
    **dict.fromkeys(
        ("received_at", "revised_at", "requested_at", "uploaded_at"), TimestampType()
    ),
    **dict.fromkeys(("withdrawn", "is_root"), BooleanType()),
    "file_bytes": BinaryType(),
}


def build_schema(*columns: str) -> StructType:
    """Build a schema from the given column names."""
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, DoubleType())) for name in columns]
    )


PANEL_SCHEMA = build_schema("record_id", *PANEL_KEY, *MEASURES)
REVISIONS_SCHEMA = build_schema(
    "revision_id", "record_id", "withdrawn", *PANEL_KEY, *MEASURES, "revised_at"
)
WORKBOOKS_SCHEMA = build_schema("file_id", "file_name", "file_bytes")
BOUNDARY_FILES_SCHEMA = build_schema("boundary_file_id", "file_name", "geojson")
SCENARIO_REQUESTS_SCHEMA = build_schema("request_id", *PANEL_KEY)
WHATIF_REQUESTS_SCHEMA = build_schema("whatif_id", *PANEL_KEY, *NUMERIC_FEATURES)
FEATURE_MATRIX_SCHEMA = build_schema("sample_id", *MODEL_FEATURES, "risk_label")
HISTORY_SCHEMA = build_schema("record_id", *SERIES_KEY, *MODEL_FEATURES, "risk_label")
NAME_CODES_SCHEMA = build_schema("dimension", "category_name", "category_code")
RISK_MAP_SCHEMA = build_schema("region_name", "predicted_risk", "risk_category")
TREE_NODES_SCHEMA = build_schema(
    "node_id",
    "model_name",
    "tree_id",
    "round_no",
    "is_root",
    "feature",
    "threshold",
    "left_id",
    "right_id",
    "cover",
    *(f"score_{risk_class}" for risk_class in RISK_CLASSES),
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Raise `SchemaError` if `df` lacks a required column. `input_name` is used in the error message."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{input_name} lacks the columns {', '.join(missing_columns)}"
        )


def require_schema(df: DataFrame, expected_schema: StructType, input_name: str) -> None:
    """Raise `SchemaError` unless `df` has the expected columns and types. Extra columns are allowed."""
    require_columns(df, expected_schema.names, input_name)
    actual_types = dict(df.dtypes)
    type_mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if type_mismatches:
        raise SchemaError(f"in {input_name}, {'; '.join(type_mismatches)}")
