"""Test the named queries against hand-computed results, using small tables and decision stumps."""

import json
from math import log, nan
from statistics import median

import pyarrow.parquet as pq
import pytest

from harvestlens.queries import inputs
from harvestlens.queries.catalog import QUERIES
from harvestlens.schema import (
    NUMERIC_FEATURES,
    BOUNDARY_FILES_SCHEMA,
    FEATURE_MATRIX_SCHEMA,
    WHATIF_REQUESTS_SCHEMA,
)
from tests.building import make_arrow_table, collect_sorted_tuples
from tests.test_features import EXPECTED_FEATURES, EXPECTED_HISTORY
from tests.worked_tables import write_dirty_dataset, write_small_dataset

LOW = "Low Risk"
MEDIUM = "Medium Risk"
HIGH = "High Risk"
YEARS = (2001, 2002, 2004, 2005, 2010)
BOOSTED_GRID = {
    ("A", "Oats"): (2, 2, 0, 0, 0),
    ("A", "Teff"): (2, 0, 0, 0, 0),
    ("B", "Oats"): (2, 2, 2, 2, 2),
    ("B", "Teff"): (2, 2, 2, 2, 2),
}
GRID_CELLS = [
    (*series, year, risk)
    for series, risks in BOOSTED_GRID.items()
    for year, risk in zip(YEARS, risks)
]
INPUT_DEFAULTS = [median(EXPECTED_HISTORY[name]) for name in NUMERIC_FEATURES]
# (ID, year, production, label). The boosted model predicts 2, 2, 0, 0, 0 and the forest predicts 1, 0, 1, 0, 0.
SAMPLES = [
    (10, 2000, 1000, 2),
    (20, 2005, 1500, 0),
    (30, 2001, 3000, 0),
    (40, 2005, 5000, 0),
    (50, 2005, nan, None),
]
# (ID, region, crop, year, area, production).
WHATIF_ROWS = [
    (1, "A", "Teff", None, None, None),
    (2, "B", "Oats", 2003, nan, 2001),
    (3, "A", "Rye", 2011, 1, 1),
    (4, "A", "Teff", 2011, -1, 1),
    (5, "A", "Teff", 2010, -1, 1),
]


def query_case(name, expected, columns="", where="true"):
    return pytest.param(name, where, columns.split(), expected, id=name)


def get_numeric_features(record_id):
    return [
        EXPECTED_HISTORY[name][EXPECTED_HISTORY["record_id"].index(record_id)]
        for name in NUMERIC_FEATURES
    ]


DATA_QUALITY_CASES = [
    query_case("panel_overview", [(6, 7, 2, 2, 1)]),
    query_case(
        "column_profile",
        [
            ("area_ha", 5, 1, 1, 4),
            ("production_kg", 4, 2, 0, 4),
            ("yield_kgha", 6, 0, 1, 4),
        ],
        "column_name present_count missing_count infinite_count total_missing",
        where="data_type = 'double'",
    ),
    query_case(
        "describe_panel",
        [("area_ha", 4, 2, (14 / 3) ** 0.5, 0, 0.75, 1.5, 2.75, 5)],
        where="max_value = 5",
    ),
    query_case(
        "preview_panel",
        [(0, 2), (1, 3), (2, 4), (3, 1), (4, 5)],
        "row_position record_id",
    ),
    query_case(
        "clean_panel",
        [(1, 5, 0), (2, 2, 0), (3, 2, 0), (4, 2, 0), (5, 0, -1)],
        "record_id area_ha yield_kgha",
    ),
    query_case("clean_panel_median", [(5, "B", "Teff", 2000, 0, 0, -1)]),
]
PANEL_CASES = [
    query_case(
        "category_codes",
        [
            ("crop", "Oats", 0),
            ("crop", "Teff", 1),
            ("region", "A", 0),
            ("region", "B", 1),
        ],
    ),
    query_case(
        "selector_domains",
        [("year", str(year), 5 - n) for n, year in enumerate(YEARS)],
        where="dimension = 'year'",
    ),
    query_case(
        "label_distribution",
        [
            ("extended_all", 2, HIGH, 1, 1 / 8),
            ("extended_kept", 2, HIGH, 0, 0),
            ("model", 2, HIGH, 0, 0),
        ],
        where="risk_label = 2",
    ),
    query_case(
        "group_yield_trends",
        [
            (2001, 100, None),
            (2002, 125, 0.25),
            (2004, 0, -1),
            (2005, 300, None),
            (2010, 50, -5 / 6),
        ],
        "crop_year mean_yield growth_rate",
        where="category_name = 'Teff'",
    ),
    query_case(
        "enriched_panel",
        [(4, "A", "Teff", 2002, 6, 2000, 0, 0, 175, 1, 1, 700 / 6, 0.25, 1, 20)],
        where="record_id = 4",
    ),
    query_case(
        "regional_label_risk", [("A", 6, 1, 0.5, MEDIUM, 1), ("B", 2, 0, 0, LOW, 2)]
    ),
    query_case(
        "feature_summary",
        [(3071.43, 500, 12000)],
        "mean_value min_value max_value",
        "feature = 'production_kg'",
    ),
]
GRID_CASES = [
    query_case(
        "score_history",
        [(1, 2), (2, 0), (3, 2), (4, 0), (6, 0), (7, 2), (8, 2)],
        "record_id predicted_risk",
    ),
    query_case("publish_risk_map", [("A", 0.8, MEDIUM), ("B", 2, HIGH)]),
    query_case("high_risk_regions", [("B", 2, 2, HIGH)]),
    query_case(
        "risk_map_layer",
        [("A", 7, 4), ("B", None, None)],
        "region_name boundary_file_id point_count",
    ),
    query_case(
        "score_grid",
        [(*cell, int(cell[2] <= 2002)) for cell in GRID_CELLS],
        "region_name crop_type crop_year boosted_risk forest_risk",
    ),
    query_case(
        "high_risk_cells", [(*cell[:3], HIGH) for cell in GRID_CELLS if cell[3] == 2]
    ),
    query_case(
        "regional_risk_by_year",
        [
            (2001, "A", 2, HIGH, 1),
            (2001, "B", 2, HIGH, 2),
            (2002, "A", 1, MEDIUM, 2),
            (2002, "B", 2, HIGH, 1),
        ],
        where="crop_year <= 2002",
    ),
    query_case(
        "model_agreement",
        [
            (2001, 4, 0, 4, 0, 0, 0),
            (2002, 4, 0, 3, 1, 0, 0),
            *((year, 4, 2, 2, 0, 2, 0.5) for year in YEARS[2:]),
        ],
    ),
    query_case(
        "yearly_risk_report",
        [
            ("A", 2010, 0, LOW, 2, [], True),
            ("B", 2010, 2, HIGH, 1, ["Oats", "Teff"], False),
        ],
    ),
]
REQUEST_CASES = [
    query_case(
        "nearest_year_with_fallback",
        [(1, "series", 6, -25), (2, "region", 7, 12), (3, "panel", 1, 0)],
        "request_id tier source_record_id year_gap",
    ),
    query_case(
        "build_scenarios",
        [
            (1, 6, 0, 1, 2030, *get_numeric_features(6)),
            (2, 7, 1, 0, 1990, *get_numeric_features(7)),
        ],
    ),
    query_case(
        "scenario_features_long",
        list(enumerate([1, 0, 1990, *get_numeric_features(7)], 1)),
        "feature_no feature_value",
        where="request_id = 2",
    ),
    query_case(
        "answer_scenarios",
        [
            (1, "ok", 6, 0, 0, LOW, "#28a745"),
            (2, "ok", 7, 2, 1, HIGH, "#dc3545"),
            (3, "unknown_region", *[None] * 5),
            (4, "bad_year", *[None] * 5),
        ],
    ),
    query_case(
        "explain_scenarios",
        [
            (1, "production_kg", 0, 12000, 0.5, 0.5, 1, 1),
            (2, "production_kg", 2, 500, 0.5, 0.5, 1, 1),
        ],
        where="contribution <> 0",
    ),
    query_case(
        "region_crop_risk",
        [("A", 2030, "Oats", 0, LOW), ("B", 1990, "Oats", 2, HIGH)],
        where="crop_type = 'Oats'",
    ),
    query_case("input_defaults", [(2001, 2010, *INPUT_DEFAULTS)]),
    query_case(
        "fill_whatifs",
        [
            (1, 0, 1, 2010, *INPUT_DEFAULTS),
            (2, 1, 0, 2003, 10, 2001, *INPUT_DEFAULTS[2:]),
        ],
    ),
    query_case(
        "answer_whatifs",
        [
            (1, "ok", 2, HIGH, "Red"),
            (2, "ok", 0, LOW, "Green"),
            (3, "unknown_crop", None, None, None),
            (4, "bad_year", None, None, None),
            (5, "negative_amount", None, None, None),
        ],
    ),
    query_case(
        "explain_whatifs",
        [
            (1, "production_kg", 2, 2000, 0.5, 0.5, 1, 1),
            (2, "production_kg", 0, 2001, 0.5, 0.5, 1, 1),
        ],
        where="contribution <> 0",
    ),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Yield the test data directory. The history is built once and shared by all queries."""
    data_dir = tmp_path_factory.mktemp("worked")
    write_small_dataset(spark, data_dir)
    triangle = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]}
    boundary_feature = {
        "type": "Feature",
        "properties": {"ADM1_EN": "A"},
        "geometry": triangle,
    }
    geojson = json.dumps({"type": "FeatureCollection", "features": [boundary_feature]})
    samples = [
        (sample_id, 0, 0, year, 1, production, *[0] * 10, label)
        for sample_id, year, production, label in SAMPLES
    ]
    for name, schema, rows in (
        (
            "boundary_files",
            BOUNDARY_FILES_SCHEMA,
            [(8, "b.geojson", geojson), (7, "a.geojson", geojson)],
        ),
        ("feature_matrix", FEATURE_MATRIX_SCHEMA, samples),
        ("whatif_requests", WHATIF_REQUESTS_SCHEMA, WHATIF_ROWS),
    ):
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    history = inputs.history(spark, str(data_dir))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "build_history", lambda panel: history)
        yield str(data_dir)


def assert_rows(df, columns, expected):
    assert collect_sorted_tuples(df, *columns) == [
        tuple(pytest.approx(value, abs=1e-6) for value in row) for row in expected
    ]


@pytest.mark.parametrize(("name", "where", "columns", "expected"), DATA_QUALITY_CASES)
def test_query_on_dirty_dataset(spark, tmp_path, name, where, columns, expected):
    assert_rows(
        QUERIES[name](spark, write_dirty_dataset(tmp_path)).filter(where),
        columns,
        expected,
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "time_features",
            "yield_baselines",
            "anomaly_labels",
            "growth_rates",
            "rolling_trends",
        ),
        *("efficiency_features", "production_shares", "composite_warning_score"),
    ],
)
def test_feature_group_matches_full_feature_table(spark, tables, name):
    actual = QUERIES[name](spark, tables).toArrow().sort_by("record_id").to_pydict()
    expected = {
        column: pytest.approx(EXPECTED_FEATURES[column], abs=1e-6)
        for column in actual
        if column in EXPECTED_FEATURES
    }
    assert expected and {column: actual[column] for column in expected} == expected
