"""Read region outlines from GeoJSON feature collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, from_json, inline_outer, lit

from harvestlens.schema import BOUNDARY_FILES_SCHEMA, require_schema
from harvestlens.sources.folders import read_files

# The feature property that holds the region's name.
NAME_PROPERTY = "ADM1_EN"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_boundary_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's GeoJSON files as text. `geojson` is null for files that are not valid UTF-8."""
    return read_files(spark, input_dir, "geojson").selectExpr(
        "file_id AS boundary_file_id",
        "file_name",
        "try_validate_utf8(string(file_bytes)) AS geojson",
    )


def parse_feature_collections(files_df: DataFrame) -> DataFrame:
    """Parse each file's `features` into an array of JSON strings, or null if the file is not a valid collection."""
    require_schema(files_df, BOUNDARY_FILES_SCHEMA, "the boundary files")
    # The parser stops after the first value and returns partial results for malformed JSON. Wrap the text
    # so that the trailing `closed` sentinel is only parsed if the file is exactly one complete value.
    wrapped_json = concat(lit('{"values":['), "geojson", lit('],"closed":true}'))
    parsed_json = from_json(
        wrapped_json,
        "values array<struct<features array<string>>>, closed boolean",
        _STRICT_JSON_OPTIONS,
    )
    # Use a generator to stop the optimizer from re-parsing the JSON for each referenced field.
    return files_df.select(
        "boundary_file_id", "file_name", inline_outer(array(parsed_json))
    ).selectExpr(
        "boundary_file_id",
        "file_name",
        "IF(closed AND array_size(values) = 1, values[0].features, NULL) AS features",
    )


def extract_outlines(
    collections_df: DataFrame, name_property: str = NAME_PROPERTY
) -> DataFrame:
    """Return one row per feature. Coordinates stay JSON strings so polygons and multipolygons can share a column."""
    feature_schema = f"properties struct<`{name_property}` string>, geometry struct<type string, coordinates string>"
    return (
        collections_df.selectExpr(
            "boundary_file_id", "posexplode(features) AS (feature_no, feature)"
        )
        .select(
            "boundary_file_id",
            "feature_no",
            inline_outer(array(from_json("feature", feature_schema))),
        )
        .selectExpr(
            "boundary_file_id",
            "feature_no",
            f"properties.`{name_property}` AS region_name",
            "geometry.type AS geometry_type",
            r"regexp_replace(geometry.coordinates, r'\s+', '') AS coordinates",
        )
        # A GeoJSON position is an array that starts with a number, at any nesting depth.
        .selectExpr(
            "*", r"coalesce(regexp_count(coordinates, r'\[[-0-9]'), 0) AS point_count"
        )
    )


def get_invalid_boundary_files(collections_df: DataFrame) -> DataFrame:
    return collections_df.filter("features IS NULL").selectExpr(
        "boundary_file_id",
        "file_name",
        "'not a JSON object with a list of features' AS reason",
    )
