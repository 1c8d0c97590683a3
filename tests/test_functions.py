from math import inf, nan

import pytest

from harvestlens.functions import numeric, risk, years
from tests.building import table

CASES = {
    "finite": (
        lambda: numeric.finite_or_default("x"),
        "double",
        {1.5: 1.5, nan: None, inf: None, -inf: None, None: None},
    ),
    "finite with a fill": (
        lambda: numeric.finite_or_default("x", -1e-7),
        "double",
        {0.0: 0.0, nan: -1e-7, None: -1e-7},
    ),
    "missing flag": (
        lambda: numeric.missing_flag("x"),
        "double",
        {0.0: 0, nan: 1, inf: 1, None: 1},
    ),
    "ratio": (
        lambda: numeric.ratio("1e300", "x", 1),
        "double",
        {1e300: 1.0, 0.0: 1.0, 1e-300: 1.0, -2e300: -0.5},
    ),
    "growth": (
        lambda: numeric.growth_rate("6", "x"),
        "double",
        {4.0: 0.5, 6.0: 0.0, 0.0: None, None: None},
    ),
    "clip": (
        lambda: numeric.clip("x", -3, 3),
        "double",
        {-9.0: -3.0, 1.0: 1.0, 9.0: 3.0, None: None},
    ),
    "rescale": (
        lambda: numeric.rescale("x", -2, 6),
        "double",
        {-2.0: 0.0, 0.0: 0.25, 6.0: 1.0},
    ),
    "rescale a constant": (lambda: numeric.rescale("x", 4, 4), "double", {4.0: 0.5}),
    "parse number": (
        lambda: numeric.parse_number("x"),
        "string",
        {" 12 ": 12.0, "1.2e+03": 1200.0, "-.5": -0.5, "+7.": 7.0, "\xa08\t\n": 8.0}
        | dict.fromkeys(
            [
                "1,200",
                "",
                "1d",
                "inf",
                "nan",
                "1e999",
                "0x10",
                "1_0",
                "١٢",
                "2004/05",
                "1 2",
                ".",
                None,
            ]
        ),
    ),
    "whole number": (
        lambda: numeric.to_exact_int("x"),
        "double",
        {2004.0: 2004, 2004.5: None, 2.0**31: None},
    ),
    "decade": (lambda: years.decade("x"), "int", {1999: 1990, 2000: 2000, -1: -10}),
    "era": (lambda: years.era_flag("x", 2010), "int", {2009: 0, 2010: 1}),
    "label": (
        lambda: risk.risk_label("x"),
        "double",
        {-0.5: 0, -0.51: 1, -1.5: 1, -1.51: 2, None: 2, nan: 2},
    ),
    "category": (
        lambda: risk.risk_category("x"),
        "double",
        {0.49: "Low Risk", 0.5: "Medium Risk", 1.49: "Medium Risk", 1.5: "High Risk"},
    ),
    "name": (
        lambda: risk.risk_name("x"),
        "int",
        {0: "Low Risk", 7: "Unknown Risk", None: None},
    ),
    "alert colour": (
        lambda: risk.alert_color("x"),
        "int",
        {0: "Green", 1: "Yellow", 2: "Red", 7: "Red"},
    ),
    "hex colour": (
        lambda: risk.hex_color("x"),
        "int",
        {0: "#28a745", 1: "#fd7e14", 2: "#dc3545"},
    ),
    "marker": (lambda: risk.risk_marker("x"), "int", {0: "🟢", 1: "🟡", 2: "🔴"}),
}


@pytest.mark.parametrize(
    ("formula", "data_type", "expected"), CASES.values(), ids=CASES
)
def test_column_expression_returns_expected_values(spark, formula, data_type, expected):
    df = table(spark, f"x {data_type}", [(value,) for value in expected])
    assert [value for (value,) in df.select(formula()).collect()] == list(
        expected.values()
    )
