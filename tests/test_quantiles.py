from math import inf, isfinite, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from harvestlens.operators.profiling import describe_approx
from harvestlens.operators.quantiles import compute_exact_quantiles, compute_medians
from harvestlens.queries import panel, profiles
from harvestlens.schema import MEASURES, PANEL_KEY
from harvestlens.sources.tables import read_table
from tests.building import table, collect_sorted_tuples

PROBABILITIES = [0, 0.25, 0.5, 0.75, 1]


def compute_quantiles(spark, values):
    return compute_exact_quantiles(
        table(spark, "`a b` double", [(value,) for value in values]),
        ["a b"],
        PROBABILITIES,
    )["a b"]


def test_quartiles_are_interpolated(spark):
    assert compute_quantiles(spark, [4.0, None, 1.0, nan, 3.0, inf, 2.0, -inf]) == [
        1,
        1.75,
        2.5,
        3.25,
        4,
    ]


@pytest.mark.parametrize("accuracy", [None, 100])
@pytest.mark.parametrize("values", [[], [None, nan]])
def test_median_is_none_without_finite_values(spark, values, accuracy):
    assert compute_medians(
        table(spark, "x double", [(value,) for value in values]), ["x"], accuracy
    ) == {"x": None}


def test_exact_quantiles_distinguish_adjacent_floats(spark):
    adjacent_floats = [1 + step * 2.0**-52 for step in range(997)]
    values = [*adjacent_floats, 1 + 1e-11, 1 + 1e-7, 1.001, 1.01]
    assert compute_quantiles(spark, values) == [
        values[rank] for rank in (0, 250, 500, 750, 1000)
    ]


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(
        st.floats(-1e300, 1e300)
        | st.floats(1, 1.01)
        | st.sampled_from([0.0, -0.0, 5e-324, 7.0, nan]),
        min_size=1,
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    finite = [value for value in values if isfinite(value)] + [1.0]
    tolerance = 1e-15 * np.maximum(
        *(
            abs(np.quantile(finite, PROBABILITIES, method=method))
            for method in ("lower", "higher")
        )
    )
    assert (
        abs(
            compute_quantiles(spark, [*values, 1.0])
            - np.quantile(finite, PROBABILITIES)
        )
        <= tolerance + 5e-324
    ).all()


def test_describe_approx_is_within_tolerance(spark, medium_dir):
    harvests_pdf = read_table(spark, medium_dir, "harvests").toArrow().to_pandas()
    summary_rows = profiles.describe_panel_approx(spark, medium_dir).collect()
    assert len(summary_rows) == harvests_pdf.crop_type.nunique() * len(MEASURES)
    for row in summary_rows:
        values = harvests_pdf.loc[
            harvests_pdf.crop_type == row.crop_type, row.column_name
        ].loc[np.isfinite]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for probability, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_describe_approx_keeps_groups_without_finite_values(spark):
    values = [
        ("", nan),
        ("", None),
        ("Teff", 0.0),
        ("Teff", -0.0),
        ("Teff", -inf),
        (None, 5.0),
    ]
    assert collect_sorted_tuples(
        describe_approx(table(spark, "crop string, x double", values), "crop", ["x"])
    ) == [
        ("", "x", 0, None, None, None, None, None, 0),
        ("Teff", "x", 2, 0, 0, 0, 0, 0, 1),
    ]


def test_approx_median_imputes_only_non_finite_values(spark, medium_dir):
    raw_pdf = (
        read_table(spark, medium_dir, "harvests")
        .dropna(subset=PANEL_KEY)
        .toArrow()
        .sort_by("record_id")
        .to_pandas()
    )
    imputed_pdf = (
        panel.impute_median_approx(spark, medium_dir)
        .toArrow()
        .sort_by("record_id")
        .to_pandas()
    )
    finite_mask = np.isfinite(raw_pdf[list(MEASURES)])
    assert imputed_pdf.filled_cells.tolist() == (~finite_mask).sum(axis=1).tolist()
    for measure in MEASURES:
        values = raw_pdf[measure][finite_mask[measure]]
        (median,) = set(imputed_pdf[measure][~finite_mask[measure]])
        assert imputed_pdf[measure][finite_mask[measure]].equals(values)
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.501 * len(values) + 1
        )
