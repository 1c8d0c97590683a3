"""Test data quality checks, reports and scenario predictions against hand-computed results on small tables."""

import pytest

from harvestlens.queries import panel, reports, scenarios
from tests.building import collect_sorted_tuples
from tests.test_features import PANEL_ROWS
from tests.worked_tables import write_dirty_dataset, write_small_dataset


@pytest.fixture(scope="module")
def defective(tmp_path_factory):
    return write_dirty_dataset(tmp_path_factory.mktemp("defective"))


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write_small_dataset(spark, tmp_path_factory.mktemp("small"))


def test_data_quality_issues_are_counted_per_region(spark, defective):
    actual = collect_sorted_tuples(panel.data_quality_report(spark, defective))
    assert actual == [("A", 4, 2, 2, 1, 2, 2, 1, 0), ("B", 1, 0, 0, 0, 0, 0, 0, 1)]


def test_duplicate_keys_are_classified_as_copies_or_conflicts(spark, defective):
    actual = collect_sorted_tuples(panel.validate_panel_keys(spark, defective))
    assert actual == [
        (3, "copy", 2, 3),
        (4, "conflict", 2, 3),
        (6, "null_key", None, None),
    ]


def test_all_zero_check_includes_missing_values_and_excludes_negatives(
    spark, defective
):
    assert collect_sorted_tuples(panel.all_zero_region_years(spark, defective)) == [
        ("A", 2000, 4, 2, 7)
    ]


def test_revision_relabels_records_sharing_its_baseline(spark, small):
    assert collect_sorted_tuples(panel.relabel_after_revisions(spark, small)) == [
        (5, 2, None, "removed", True),
        (7, 0, 1, "raised", False),
        (8, 0, 1, "raised", False),
        (9, None, 0, "added", True),
    ]


def test_region_year_matrix_is_null_where_no_records_exist(spark, small):
    rows = sorted(reports.risk_by_region_year(spark, small).collect())
    assert [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in rows
    ] == [
        {"region_name": "A", "y2001": 2, "y2002": 1, "y2004": 0, "y2005": 0},
        {"region_name": "B", "y2002": 2, "y2010": 2},
    ]


def test_region_crop_matrix_falls_back_to_nearest_year_or_another_crop(spark, small):
    region_a_risks = {
        2001: (2, 2),
        2002: (2, 0),
        2004: (0, 0),
        2005: (0, 0),
        2010: (0, 0),
    }
    actual = collect_sorted_tuples(
        reports.risk_by_region_crop(spark, small),
        "region_name",
        "crop_year",
        "oats",
        "teff",
        "wheat",
    )
    assert actual == [
        ("A", year, *region_a_risks[year], None) for year in region_a_risks
    ] + [("B", year, 2, 2, None) for year in region_a_risks]


def test_backtest_predicts_latest_year_from_earlier_record(spark, small):
    assert collect_sorted_tuples(scenarios.scenario_backtest(spark, small)) == [
        (8, "B", "Teff", 0, 7, 2)
    ]


def test_scenarios_have_one_prediction_per_model(spark, small):
    assert collect_sorted_tuples(scenarios.scenario_verdicts(spark, small)) == [
        (1, "boosted", "A", "Teff", 2030, 0, "Low Risk", "#28a745", "\U0001f7e2"),
        (1, "forest", "A", "Teff", 2030, 0, "Low Risk", "#28a745", "\U0001f7e2"),
        (2, "boosted", "B", "Oats", 1990, 2, "High Risk", "#dc3545", "\U0001f534"),
        (2, "forest", "B", "Oats", 1990, 1, "Medium Risk", "#fd7e14", "\U0001f7e1"),
    ]


@pytest.mark.usefixtures("tight_limits")
def test_grid_coverage_has_no_limit_on_crops_or_years(spark, small):
    cells = collect_sorted_tuples(scenarios.scenario_grid_coverage(spark, small))
    assert len(cells) == 2 * 2 * 5 and [cell[:3] for cell in cells if cell[3] == 1] == [
        row[1:4] for row in PANEL_ROWS
    ]
    assert {cell[:2] for cell in cells if not cell[4]} == {("B", "Oats")}
