from harvestlens.operators.nearest_year import match_nearest_year
from harvestlens.operators.year_index import YearIndex
from harvestlens.schema import PANEL_SCHEMA, PANEL_KEY, build_schema
from tests.building import table, collect_sorted_tuples
from tests.test_features import PANEL_ROWS

EXPECTED_MATCHES = {
    ("A", "Teff", 2005): ("series", 6),
    ("A", "Teff", 2003): ("series", 4),
    ("A", "Oats", 2001): ("series", 1),
    ("A", "Rye", 2004): ("region", 2),
    ("B", "Oats", 2009): ("region", 8),
    ("B", None, 2006): ("region", 7),
    ("C", "Teff", 2004): ("panel", 2),
    (None, None, 3000): ("panel", 8),
}


def collect_matches(spark, history_rows, anywhere):
    requests_df = table(
        spark, build_schema(*PANEL_KEY), [*EXPECTED_MATCHES, ("A", "Teff", None)]
    )
    matched_df = match_nearest_year(
        requests_df, table(spark, PANEL_SCHEMA, history_rows), anywhere=anywhere
    )
    return {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            matched_df, *PANEL_KEY, "tier", "source_record_id"
        )
    }


def test_ranks_matches_by_tier_then_distance_then_earlier_year(spark):
    duplicate_key_row = (99, "A", "Teff", 2005, 1, 1, 1)
    assert (
        collect_matches(spark, [duplicate_key_row, *PANEL_ROWS], anywhere=True)
        == EXPECTED_MATCHES
    )


def test_drops_unknown_regions_without_panel_fallback(spark):
    assert collect_matches(spark, PANEL_ROWS, anywhere=False) == {
        key: match for key, match in EXPECTED_MATCHES.items() if match[0] != "panel"
    }


def test_empty_history_returns_no_matches(spark):
    assert collect_matches(spark, [], anywhere=True) == {}


def test_year_index_handles_high_cardinality(spark):
    years = [-(2**31), *range(1, 140_000, 2), 10**9]
    index = YearIndex.of(table(spark, "crop_year int", zip([None, *years])))
    requested_years = [
        -(2**31),
        -(10**9),
        2000,
        65_535,
        65_536,
        65_537,
        4 * 10**8,
        6 * 10**8,
        2**31 - 1,
    ]
    expected_nearest = [
        (year, min(years, key=lambda candidate: abs(candidate - year)))
        for year in requested_years
    ]
    assert (
        collect_sorted_tuples(
            index.closest_to(table(spark, "crop_year int", zip(requested_years)))
        )
        == expected_nearest
    )

    year_ranges = [(-(2**31), 2**31), (65_535, 65_537), (139_000, 10**9)]
    covered_df = index.covering(
        table(spark, "low bigint, high bigint", year_ranges), "low", "high"
    )
    year_counts_df = covered_df.selectExpr(
        "low",
        "size(filter(known_years, year -> year >= low AND year <= high)) AS years",
    )
    expected_counts = [
        (low, sum(low <= year <= high for year in years)) for low, high in year_ranges
    ]
    assert (
        collect_sorted_tuples(year_counts_df.groupBy("low").sum("years"))
        == expected_counts
    )
