"""Cartesian product of regions, crops and years, including unobserved combinations.

Each region's rows are exploded over crop and year codes, which are then joined to lookup tables by key. This
avoids a physical cross join and places no limit on the number of crops or years.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lag, lead, lit

from harvestlens.operators.encoding import NameCodes
from harvestlens.operators.lookups import Lookup
from harvestlens.operators.nearest_year import prepare_match_candidates
from harvestlens.operators.ordering import with_position
from harvestlens.operators.year_index import YearIndex
from harvestlens.schema import MODEL_FEATURES, PANEL_KEY, RECORD_ID, SERIES_KEY
from harvestlens.workspace import run_concurrently, materialize


def compute_grid_coverage(df: DataFrame) -> DataFrame:
    """Return the `record_count` for every region, crop and year, and whether the region grew the crop in any year."""
    counts = materialize(df.groupBy(*PANEL_KEY).count())
    crops, years = run_concurrently(
        df.sparkSession,
        lambda: _build_code_lookup(counts, "crop_type"),
        lambda: _build_code_lookup(counts, "crop_year"),
    )
    series = counts.groupBy(*SERIES_KEY).agg(
        expr("map_from_entries(collect_list((crop_year, count))) AS by_year")
    )
    pairs = _cross_join_values(counts.select("region_name").distinct(), crops).join(
        series, list(SERIES_KEY), "left"
    )
    return _cross_join_values(pairs, years).selectExpr(
        *PANEL_KEY,
        "coalesce(by_year[crop_year], 0) AS record_count",
        "by_year IS NOT NULL AS pair_observed",
    )


def _build_code_lookup(df: DataFrame, column: str) -> Lookup:
    return Lookup(
        with_position(df.select(column).distinct(), [column], "_code"), ["_code"]
    )


def _cross_join_values(df: DataFrame, lookup: Lookup) -> DataFrame:
    exploded_df = df.selectExpr(
        "*", f"explode(sequence(0L, {max(lookup.row_count - 1, 0)}L)) AS _code"
    )
    return lookup.attach(exploded_df, "inner").drop("_code")


def cross_join_crops(
    df: DataFrame, codes: NameCodes, except_codes: str = "array()"
) -> DataFrame:
    """Repeat each row for every known crop, excluding those in the SQL array expression `except_codes`."""
    crop_codes = f"array_except(sequence(0, {max(codes.crops.row_count - 1, 0)}), {except_codes})"
    exploded_df = df.selectExpr("*", f"explode({crop_codes}) AS crop_code")
    return codes.crops.keyed_by("crop_code").attach(exploded_df, "inner")


def build_grid_inputs(
    history: DataFrame, codes: NameCodes, years: Sequence[int] | None = None
) -> DataFrame:
    """Build model inputs for every region and crop in `history` for each of `years` (default: all observed years).

    As with scenario requests, feature values come from the nearest year in the series, falling back to
    the nearest year in the region for crops that the region never grew.
    """
    (candidates, num_partitions), year_index = run_concurrently(
        history.sparkSession,
        lambda: prepare_match_candidates(
            history.selectExpr("record_id", *SERIES_KEY, *MODEL_FEATURES)
        ),
        lambda: YearIndex.of(history) if years is None else None,
    )
    records = candidates.repartition(num_partitions, "region_name")
    observed_crops = collect_set("crop_code").over(Window.partitionBy("region_name"))
    regional_ranges = _compute_nearest_year_ranges(
        records, ["region_name"], grown=observed_crops
    ).drop("crop_type", "crop_code")
    fallback_ranges = cross_join_crops(
        regional_ranges, codes, except_codes="grown"
    ).drop("grown")
    year_ranges = _compute_nearest_year_ranges(records, SERIES_KEY).unionByName(
        fallback_ranges
    )
    if years is None:
        year_ranges = year_index.covering(year_ranges, "from_year", "to_year")
    else:
        year_ranges = year_ranges.withColumn(
            "known_years", lit(list(years)).cast("array<int>")
        )
    years_in_range = F.filter(
        "known_years", lambda year: year.between(col("from_year"), col("to_year"))
    )
    return year_ranges.withColumn("crop_year", explode(years_in_range)).selectExpr(
        *SERIES_KEY, *MODEL_FEATURES
    )


def _compute_nearest_year_ranges(
    records: DataFrame, keys: Sequence[str], **pre_dedup_columns: Column
) -> DataFrame:
    """Return the first record per key and year, with the range `from_year` to `to_year` for which it is the nearest.

    A year equidistant from two observed years is assigned to the earlier one.
    """
    tie_breakers = [
        column for column in (*SERIES_KEY, *RECORD_ID) if column not in keys
    ]
    year_window = Window.partitionBy(*keys).orderBy("crop_year", *tie_breakers)
    return (
        records.withColumn("_before", lag("crop_year").over(year_window))
        .withColumns(pre_dedup_columns)
        .filter("_before IS DISTINCT FROM crop_year")
        .withColumn("_after", lead("crop_year").over(year_window))
        .selectExpr(
            "*",
            f"coalesce(shiftright(bigint(_before) + crop_year, 1) + 1, {-(2**31)}) AS from_year",
            f"coalesce(shiftright(bigint(_after) + crop_year, 1), {2**31}) AS to_year",
        )
        .drop("_before", "_after")
    )
