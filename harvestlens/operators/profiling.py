"""Data profiling: row counts, missing values and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, get, lit, percentile_approx, struct

from harvestlens.functions.numeric import quoted, ratio, sql_double
from harvestlens.functions.risk import risk_name
from harvestlens.operators.cleaning import nullify_non_finite
from harvestlens.operators.ordering import with_group_position
from harvestlens.operators.quantiles import compute_exact_quantiles
from harvestlens.schema import RISK_CLASSES

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Quantile sketches have a rank error of at most 1 in 10,000; distinct counts have a standard error below 1%.
SKETCH_ACCURACY = 10_000
_DISTINCT_SKETCH_BITS = 14


def summarize_panel(panel: DataFrame) -> DataFrame:
    """Return one row with the counts of records, columns, and distinct regions, crops and years."""
    return (
        _unpivot_keys(panel)
        .groupBy("dimension", "choice")
        .count()
        .selectExpr(
            "coalesce(sum(count) FILTER (WHERE dimension = 'year'), 0) AS record_count",
            f"{len(panel.columns)} AS column_count",
            *(
                f"count(choice) FILTER (WHERE dimension = '{dim}') AS {dim}_count"
                for dim in ("region", "crop", "year")
            ),
        )
    )


def selector_domains(panel: DataFrame) -> DataFrame:
    """Return the distinct years in descending order, and the distinct regions and crops in code point order."""
    options_df = (
        _unpivot_keys(panel)
        .dropna()
        .distinct()
        .withColumn("_age", expr("IF(dimension = 'year', -bigint(choice), 0)"))
    )
    return with_group_position(
        options_df, ["dimension"], ["_age", "choice"], "display_order", start=1
    ).drop("_age")


def _unpivot_keys(panel: DataFrame) -> DataFrame:
    return panel.selectExpr(
        "stack(3, 'year', string(crop_year), 'region', region_name, 'crop', crop_type) AS (dimension, choice)"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and counts of present, missing (null or NaN) and infinite values."""

    def build_profile_exprs(name: str, data_type: str) -> list[str]:
        column = quoted(name)
        is_float = data_type in ("double", "float")
        is_missing = (
            f"{column} IS NULL OR isnan({column})" if is_float else f"{column} IS NULL"
        )
        is_infinite = f"abs({column}) = double('inf')" if is_float else "false"
        return [
            f"typeof(first({column})) AS data_type",
            f"count_if(NOT ({is_missing})) AS present_count",
            f"count_if({is_missing}) AS missing_count",
            f"count_if({is_infinite}) AS infinite_count",
        ]

    stats_df = df.agg(
        _column_stats_structs(
            {
                name: build_profile_exprs(name, data_type)
                for name, data_type in df.dtypes
            }
        )
    )
    return stats_df.selectExpr(
        "inline(lines)",
        "aggregate(lines, 0L, (total, line) -> total + line.missing_count) AS total_missing",
    )


def describe(
    df: DataFrame, columns: Sequence[str], quartiles: bool = True
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each column's finite values."""
    quantiles = (
        compute_exact_quantiles(df, columns, list(QUARTILES.values()))
        if quartiles
        else {}
    )

    def build_stat_exprs(name: str) -> list[str]:
        column = quoted(name)
        return [
            f"count({column}) AS value_count",
            f"avg({column}) AS mean_value",
            f"stddev_samp({column}) AS std_value",
            f"min({column}) AS min_value",
            *(
                f"{sql_double(value)} AS {label}"
                for label, value in zip(QUARTILES, quantiles.get(name, ()))
            ),
            f"max({column}) AS max_value",
        ]

    stats_df = nullify_non_finite(df, columns).agg(
        _column_stats_structs({name: build_stat_exprs(name) for name in columns})
    )
    return stats_df.selectExpr("inline(lines)")


def _column_stats_structs(aggregates: dict[str, list[str]]) -> Column:
    """Build an array with one struct of aggregates per column, so all columns are profiled in a single scan."""
    return array(
        *(
            struct(lit(name).alias("column_name"), *map(expr, exprs))
            for name, exprs in aggregates.items()
        )
    ).alias("lines")


def feature_summary(
    df: DataFrame, features: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Compute the mean, sample stddev, min and max of each feature, rounded half to even."""
    agg_functions = {
        "mean_value": "avg",
        "std_value": "stddev_samp",
        "min_value": "min",
        "max_value": "max",
    }
    return (
        _unpivot_columns(df, features)
        .groupBy("slot")
        .agg(
            *(
                expr(f"bround({function}(value), {decimals}) AS {name}")
                for name, function in agg_functions.items()
            )
        )
        .select(get(lit(list(features)), "slot").alias("feature"), *agg_functions)
    )


def describe_approx(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Summarize each column per non-null group: exact count, min and max; approximate quartiles and distinct count."""
    return (
        _unpivot_columns(
            nullify_non_finite(df.dropna(subset=group_col), columns), columns, group_col
        )
        .groupBy(group_col, "slot")
        .agg(
            expr("count(value) AS value_count"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            expr(
                f"hll_sketch_agg(IF(value IS NULL, NULL, xxhash64(value)), {_DISTINCT_SKETCH_BITS}) AS sketch"
            ),
        )
        .withColumn("column_name", get(lit(list(columns)), "slot"))
        .selectExpr(
            group_col,
            "column_name",
            "value_count",
            "min_value",
            *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
            "max_value",
            "hll_sketch_estimate(sketch) AS distinct_estimate",
        )
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    value_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    return df.selectExpr(*id_cols, f"posexplode(array({value_exprs})) AS (slot, value)")


def label_distribution(df: DataFrame, **stage_filters: str) -> DataFrame:
    """Compute the record count and share of each risk class, including classes with no records.

    Each keyword argument maps a `stage` name to a SQL filter. All stages are counted in a single scan.
    """
    struct_exprs = ", ".join(
        f"struct('{stage}' AS stage, {label} AS risk_label,"
        f" count_if(({condition}) AND risk_label = {label}) AS record_count, count_if({condition}) AS size)"
        for stage, condition in (stage_filters or {"all": "true"}).items()
        for label in RISK_CLASSES
    )
    return (
        df.selectExpr(f"array({struct_exprs}) AS lines")
        .selectExpr("inline(lines)")
        .select(
            "stage",
            "risk_label",
            risk_name("risk_label").alias("risk_category"),
            "record_count",
            ratio("record_count", "size", 0).alias("record_share"),
        )
    )
