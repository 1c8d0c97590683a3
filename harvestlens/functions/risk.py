"""Risk classification, weighted risk scores and display labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from harvestlens.functions.numeric import finite_or_default, sql_double

# Yield anomaly thresholds, in standard deviations, below which a harvest is medium risk and high risk.
ANOMALY_THRESHOLDS = (-0.5, -1.5)
# Floating-point tolerance: an anomaly this close to a threshold is treated as equal to it.
THRESHOLD_TOLERANCE = 5e-13
# Mean class thresholds at or above which a region is medium risk and high risk.
CATEGORY_THRESHOLDS = (0.5, 1.5)

# Display values for classes 0, 1 and 2.
RISK_NAMES = ("Low Risk", "Medium Risk", "High Risk")
ALERT_COLORS = ("Green", "Yellow", "Red")
HEX_COLORS = ("#28a745", "#fd7e14", "#dc3545")
MARKERS = ("🟢", "🟡", "🔴")
UNKNOWN_RISK = "Unknown Risk"
HIGH_RISK = 2

# Weights for the composite warning score (0 to 1) and for the unscaled linear score used by the models.
COMPOSITE_WEIGHTS = {
    "risk_anomaly": 0.35,
    "risk_growth": 0.25,
    "risk_trend": 0.25,
    "risk_stability": 0.15,
}
LINEAR_WEIGHTS = {
    "yield_anomaly": -0.4,
    "yield_growth_rate": -0.3,
    "rolling_yield_3yr": -0.3,
}


def risk_label(
    anomaly: str, thresholds: tuple[float, float] = ANOMALY_THRESHOLDS
) -> Column:
    """Classify a yield anomaly. A value on a threshold gets the lower risk class; null or NaN gets the highest."""
    medium, high = (
        sql_double(threshold - THRESHOLD_TOLERANCE) for threshold in thresholds
    )
    return expr(
        f"CASE WHEN isnan({anomaly}) THEN 2 WHEN {anomaly} >= {medium} THEN 0"
        f" WHEN {anomaly} >= {high} THEN 1 ELSE 2 END"
    )


def risk_category(
    mean_class: str, thresholds: tuple[float, float] = CATEGORY_THRESHOLDS
) -> Column:
    """Return the risk category name for a mean class."""
    medium, high = map(sql_double, thresholds)
    return risk_name(f"int({mean_class} >= {medium}) + int({mean_class} >= {high})")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of columns, treating nulls as 0."""
    return finite_or_default(
        " + ".join(
            f"{sql_double(weight)} * coalesce({name}, 0)"
            for name, weight in weights.items()
        )
    )


def risk_name(risk_class: str) -> Column:
    return _map_risk_class(risk_class, RISK_NAMES, UNKNOWN_RISK)


def alert_color(risk_class: str) -> Column:
    return _map_risk_class(risk_class, ALERT_COLORS, ALERT_COLORS[HIGH_RISK])


def hex_color(risk_class: str) -> Column:
    return _map_risk_class(risk_class, HEX_COLORS, HEX_COLORS[HIGH_RISK])


def risk_marker(risk_class: str) -> Column:
    return _map_risk_class(risk_class, MARKERS, MARKERS[HIGH_RISK])


def _map_risk_class(risk_class: str, labels: Sequence[str], default: str) -> Column:
    """Map a risk class to its label, using `default` for unknown classes and preserving nulls."""
    branches = " ".join(
        f"WHEN {class_id} THEN '{label}'" for class_id, label in enumerate(labels)
    )
    return expr(
        f"IF(({risk_class}) IS NULL, NULL, CASE {risk_class} {branches} ELSE '{default}' END)"
    )
