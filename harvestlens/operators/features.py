"""Feature engineering for harvest records.

Region-level and series-level transformations take and return a `RegionalPanel`, so chained calls
share one shuffle. National-level transformations take a DataFrame.
All expect rows with non-null keys and measures that are finite or null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    signum,
    stddev_samp,
    try_subtract,
    when,
)

from harvestlens.functions.numeric import (
    clip,
    finite_or_default,
    growth_rate,
    ratio,
    rescale,
    sql_double,
)
from harvestlens.functions.risk import (
    ANOMALY_THRESHOLDS,
    COMPOSITE_WEIGHTS,
    LINEAR_WEIGHTS,
    risk_label,
    weighted_sum,
)
from harvestlens.functions.years import (
    POLICY_START_YEAR,
    RECENT_START_YEAR,
    decade,
    era_flag,
)
from harvestlens.operators.lookups import Lookup, build_group_lookup
from harvestlens.operators.regional_panel import (
    RegionalPanel,
    lag,
    rolling_mean,
    rolling_std,
)
from harvestlens.schema import MEASURES, SERIES_KEY

# Symmetric clipping bounds for the anomaly and growth components of the warning score.
ANOMALY_LIMIT = 3.0
GROWTH_LIMIT = 2.0

QUOTIENT_DIVISORS = (
    *(f"previous_{measure}" for measure in MEASURES),
    "regional_yield_std",
    "region_year_production",
)
MODEL_OPERANDS = (
    "yield_kgha",
    "previous_yield_kgha",
    "previous_production_kg",
    "regional_yield_std",
)


def get_min_year(rows: DataFrame) -> int | None:
    return rows.selectExpr("min(crop_year)").collect()[0][0]


def with_time_features(
    rows: DataFrame,
    start_year: int | None,
    recent_from: int = RECENT_START_YEAR,
    policy_from: int = POLICY_START_YEAR,
) -> DataFrame:
    """Add the years since `start_year`, the decade and the two era flags."""
    return rows.withColumns(
        {
            "year_since_start": try_subtract("crop_year", lit(start_year)),
            "decade": decade("crop_year"),
            "is_recent": era_flag("crop_year", recent_from),
            "post_policy": era_flag("crop_year", policy_from),
        }
    )


def yield_moments(column: str = "yield_kgha") -> dict[str, Column]:
    """Return the aggregate expressions for a regional baseline. Apply `with_spread` after aggregating."""
    return {
        "regional_avg_yield": avg(column),
        "regional_yield_std": stddev_samp(column),
        "_lowest": F.min(column),
        "_highest": F.max(column),
    }


def with_spread(rows: DataFrame) -> DataFrame:
    """Set the standard deviation to null for constant yields.

    Compares min and max, because floating-point error can leave the standard deviation just above 0.
    """
    yield_std = expr("IF(_lowest < _highest, regional_yield_std, NULL)")
    return rows.withColumn("regional_yield_std", yield_std).drop("_lowest", "_highest")


def compute_regional_baselines(
    rows: DataFrame, cuts: tuple[float, float] = ANOMALY_THRESHOLDS
) -> DataFrame:
    """Compute each region's mean yield, standard deviation, and yield thresholds for medium and high risk.

    `rows` may be a streaming DataFrame.
    """
    aggregates = {
        "record_count": count("*"),
        "latest_year": F.max("crop_year"),
        **yield_moments(),
    }
    return (
        rows.groupBy("region_name")
        .agg(*(value.alias(name) for name, value in aggregates.items()))
        .transform(with_spread)
        .withColumns(
            {
                name: col("regional_avg_yield") + threshold * col("regional_yield_std")
                for name, threshold in zip(("medium_below", "high_below"), cuts)
            }
        )
    )


def yield_anomaly(column: str = "yield_kgha", undefined: float | None = 0) -> Column:
    """Return the yield's z-score relative to its region."""
    return ratio(f"{column} - regional_avg_yield", "regional_yield_std", undefined)


def with_anomaly(
    panel: RegionalPanel,
    undefined: float | None = 0,
    column: str = "yield_kgha",
    **aggregates: Column,
) -> RegionalPanel:
    """Add the regional yield mean and standard deviation over all crops and years, and each row's anomaly and ratio.

    Additional regional `aggregates` are computed in the same pass.
    """
    return (
        panel.with_aggregates(**yield_moments(column), **aggregates)
        .map_rows(with_spread)
        .with_columns(**_relative_yield_features(column, undefined))
    )


def _relative_yield_features(column: str, undefined: float | None) -> dict[str, Column]:
    return {
        "yield_anomaly": yield_anomaly(column, undefined),
        "yield_ratio": ratio(column, "regional_avg_yield", 1),
    }


def with_risk_label(
    rows: DataFrame, cuts: tuple[float, float] = ANOMALY_THRESHOLDS
) -> DataFrame:
    return rows.withColumn("risk_label", risk_label("yield_anomaly", cuts))


def with_series_baseline(panel: RegionalPanel) -> RegionalPanel:
    return panel.with_aggregates("crop_type", region_crop_avg_yield=avg("yield_kgha"))


def compute_series_totals(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per series, a compact input for fitting label encodings and crop baselines."""
    return rows.groupBy(*SERIES_KEY).agg(
        expr("count(*) AS records"),
        expr("sum(yield_kgha) AS yield_sum"),
        expr("count_if(yield_kgha IS NULL) AS null_yields"),
    )


def compute_crop_baselines(
    series_totals: DataFrame, null_yield: float | None = 0
) -> Lookup:
    """Compute each crop's mean yield from `compute_series_totals` output, treating null yields as `null_yield`."""
    yield_sum = (
        f"coalesce(sum(yield_sum), 0) + sum(null_yields) * {sql_double(null_yield)}"
    )
    return build_group_lookup(
        series_totals, ["crop_type"], crop_avg_yield=ratio(yield_sum, "sum(records)")
    )


def with_crop_baseline(rows: DataFrame, baselines: Lookup) -> DataFrame:
    """Add the crop's mean yield from `compute_crop_baselines`, and each record's deviation from it."""
    return baselines.attach(rows).withColumn(
        "yield_deviation_from_crop", expr("yield_kgha - crop_avg_yield")
    )


def with_series_trends(
    panel: RegionalPanel, undefined: float | None = 0
) -> RegionalPanel:
    """Add growth rates, rolling means, volatility and a running count of productive years.

    `undefined` is the fallback for growth when the previous value is null or zero, and for the volatility
    of a single row. Spark computes only the windows whose columns are used.
    """
    window_features = {
        **{f"previous_{measure}": lag(measure) for measure in MEASURES},
        "rolling_yield_3yr": rolling_mean("yield_kgha", 3),
        "rolling_yield_5yr": rolling_mean("yield_kgha", 5),
        "yield_stability": rolling_std("yield_kgha", 3),
        "rolling_production_3yr": rolling_mean("production_kg", 3),
    }
    return (
        panel.with_series(
            window_features, running_counts={"productive_years": "yield_kgha > 0"}
        )
        .with_columns(
            **_growth_rates(undefined),
            yield_stability=finite_or_default("yield_stability", undefined),
        )
        .with_columns(yield_trend_direction=signum("yield_growth_rate"))
    )


def _growth_rates(undefined: float | None) -> dict[str, Column]:
    return {
        "yield_growth_rate": growth_rate(
            "yield_kgha", "previous_yield_kgha", undefined
        ),
        "production_growth_rate": growth_rate(
            "production_kg", "previous_production_kg", undefined
        ),
        "area_growth_rate": growth_rate("area_ha", "previous_area_ha", undefined),
    }


def with_efficiency(panel: RegionalPanel) -> RegionalPanel:
    """Add production per hectare, both absolute and relative to regional averages. Call after `with_anomaly`."""
    return panel.with_aggregates(**efficiency_aggregates()).map_rows(finish_efficiency)


def efficiency_aggregates() -> dict[str, Column]:
    """Return partial aggregates for a region's mean production per hectare. They can run before areas are imputed."""
    return {
        "_known_efficiency": avg(ratio("production_kg", "area_ha", 0)),
        "_output_without_area": avg(
            expr("IF(area_ha IS NULL, coalesce(production_kg, 0), 0)")
        ),
    }


def finish_efficiency(rows: DataFrame, null_area: float | None = None) -> DataFrame:
    """Derive the efficiency features from `efficiency_aggregates`, imputing null areas with `null_area`."""
    regional_mean = col("_known_efficiency") + ratio(
        "_output_without_area", sql_double(null_area), 0
    )
    return (
        rows.withColumns(
            {
                "area_ha": finite_or_default("area_ha", null_area),
                "regional_efficiency_avg": regional_mean,
            }
        )
        .withColumn("area_efficiency", ratio("production_kg", "area_ha", 0))
        .withColumn(
            "production_area_ratio",
            ratio("production_kg", "area_ha * regional_avg_yield", 0),
        )
        .withColumn(
            "relative_efficiency",
            ratio("area_efficiency", "regional_efficiency_avg", 1),
        )
        .drop(*efficiency_aggregates())
    )


def with_regional_share(panel: RegionalPanel) -> RegionalPanel:
    """Add the region's annual production and each record's share of it."""
    totals = panel.with_aggregates(
        "crop_year", region_year_production=F.sum("production_kg")
    )
    return totals.with_columns(**_regional_share())


def _regional_share() -> dict[str, Column]:
    return {"crop_share_in_region": ratio("production_kg", "region_year_production", 0)}


def regional_quotients() -> dict[str, Column]:
    """Return the regional features derived from a row's measures, its region's mean yield and `QUOTIENT_DIVISORS`."""
    return (
        _growth_rates(0) | _relative_yield_features("yield_kgha", 0) | _regional_share()
    )


def model_quotients() -> dict[str, Column]:
    """Return the model features derived from the other features and `MODEL_OPERANDS`. Undefined values are null."""
    rates = _growth_rates(None)
    return {
        **{
            name: rates[name]
            for name in ("yield_growth_rate", "production_growth_rate")
        },
        "area_efficiency": ratio("production_kg", "area_ha"),
        "yield_anomaly": yield_anomaly(undefined=None),
    }


def compute_national_production(rows: DataFrame) -> Lookup:
    return build_group_lookup(
        rows, ["crop_year"], national_production_year=F.sum("production_kg")
    )


def with_national_share(rows: DataFrame, production: Lookup) -> DataFrame:
    """Add the annual total from `compute_national_production`, and each individual record's share of it."""
    share = ratio("production_kg", "national_production_year", 0)
    return production.attach(rows).withColumn("region_production_share", share)


def minmax_scale(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Min-max scale each column to [0, 1]. `rows` is scanned twice."""
    ranges = rows.selectExpr(
        *(f"array(min({column}), max({column}))" for column in columns)
    ).collect()[0]
    return rows.withColumns(
        {column: rescale(column, *bounds) for column, bounds in zip(columns, ranges)}
    )


def with_warning_score(
    rows: DataFrame, weights: Mapping[str, float] = COMPOSITE_WEIGHTS
) -> DataFrame:
    """Add a weighted score in [0, 1] combining negative anomaly, yield decline, low rolling yield and high volatility."""
    risk_components = {
        "risk_anomaly": clip("-yield_anomaly", -ANOMALY_LIMIT, ANOMALY_LIMIT),
        "risk_growth": clip("-yield_growth_rate", -GROWTH_LIMIT, GROWTH_LIMIT),
        "risk_trend": expr("-rolling_yield_3yr"),
        "risk_stability": expr("yield_stability"),
    }
    return minmax_scale(
        rows.withColumns(risk_components), list(risk_components)
    ).withColumn("warning_score", weighted_sum(weights))


def linear_warning_score(weights: Mapping[str, float] = LINEAR_WEIGHTS) -> Column:
    """Return the unscaled score used by the models. It is null when yield grows from zero, as the rate is infinite."""
    return when(
        expr("NOT (previous_yield_kgha <=> 0 AND yield_kgha <> 0)"),
        weighted_sum(weights),
    )


def compute_yearly_yield_trend(rows: DataFrame, key: str) -> DataFrame:
    """Compute the mean yield per `key` and year, and its growth rate since the previous year with data."""
    year_window = Window.partitionBy(key).orderBy("crop_year")
    return (
        rows.groupBy(key, "crop_year")
        .agg(expr("avg(yield_kgha) AS mean_yield"))
        .withColumns(
            {
                "previous_year": F.lag("crop_year").over(year_window),
                "_before": F.lag("mean_yield").over(year_window),
            }
        )
        .withColumn("growth_rate", growth_rate("mean_yield", "_before"))
        .drop("_before")
    )
