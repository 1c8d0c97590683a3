"""Bidirectional as-of join on crop year, with fallback from a series to its region.

The search runs on arrays of the distinct years in each series, so a region has at most one entry per
crop and year regardless of its record count. Only the matched records are then
fetched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
)

from harvestlens.operators.lookups import HeavyKeys, Lookup, attach
from harvestlens.operators.ordering import top_n_per_key
from harvestlens.operators.year_index import YearIndex
from harvestlens.schema import PANEL_KEY, RECORD_ID, SERIES_KEY
from harvestlens.workspace import compute_task_count

SOURCE_KEY = ("source_region", "source_crop", "source_year")

_SERIES_YEARS_SCHEMA = (
    "array<struct<region_name string, crop_type string, years array<int>>>"
)


def match_nearest_year(
    queries: DataFrame,
    history: DataFrame,
    columns: Sequence[str] = (),
    anywhere: bool = False,
) -> DataFrame:
    """Match distinct (region, crop, year) queries to the historical record with the nearest year.

    The search `tier` is the query's series, falling back to its region and then, if `anywhere` is set, the
    whole panel. Ties are broken by year, region, crop and record ID, all ascending. Adds the matched record's
    `source_record_id`, `source_region`, `source_crop`, `source_year` and `columns`. Unmatched queries
    are dropped.
    """
    resolved = Lookup(
        _resolve_source_keys(
            queries.filter("crop_year IS NOT NULL"), history, anywhere
        ),
        SOURCE_KEY,
    )
    source_df = history.select("record_id", *PANEL_KEY, *columns).toDF(
        "source_record_id", *SOURCE_KEY, *columns
    )
    matched_df = top_n_per_key(
        resolved.attach(source_df, "left_semi"), SOURCE_KEY, ["source_record_id"]
    )
    # This join can be skewed: many queries may resolve to one record, such as those for unknown regions.
    return attach(resolved.table, matched_df, SOURCE_KEY, "inner")


def prepare_match_candidates(history: DataFrame) -> tuple[DataFrame, int]:
    """Return the history prepared for a shuffle by region, and the number of partitions to use.

    Only the first record per key can match, so oversized regions are deduplicated to limit skew.
    """
    hot_keys = HeavyKeys.find(history, ["region_name"])
    if hot_keys:
        ordinary_df, oversized_df = hot_keys.split(history)
        history = ordinary_df.union(top_n_per_key(oversized_df, PANEL_KEY, RECORD_ID))
    return history, compute_task_count(
        history.sparkSession, hot_keys.row_count - hot_keys.heavy_rows
    )


def _resolve_source_keys(
    queries: DataFrame, history: DataFrame, anywhere: bool
) -> DataFrame:
    """Add the match tier and the source region, crop and year to each query."""
    series_years = history.groupBy(*SERIES_KEY).agg(
        collect_set("crop_year").alias("years")
    )
    regions_df = series_years.groupBy("region_name").agg(
        sort_array(collect_list(struct("*"))).alias("_region")
    )
    if anywhere:
        queries_with_fallback = attach(
            queries, _get_fallback_candidates(queries, history), ["crop_year"]
        )
    else:
        queries_with_fallback = queries.withColumn(
            "_panel", lit(None).cast(_SERIES_YEARS_SCHEMA)
        )
    candidates_df = (
        attach(queries_with_fallback, regions_df, ["region_name"])
        .withColumn(
            "_own", expr("filter(_region, series -> series.crop_type = crop_type)")
        )
        .selectExpr(
            *queries.columns,
            "CASE WHEN _region IS NULL THEN 'panel' WHEN size(_own) = 0 THEN 'region' ELSE 'series' END AS tier",
            "IF(size(_own) > 0, _own, coalesce(_region, _panel)) AS _candidates",
        )
    )
    source_series = expr(
        "get(filter(_candidates, series -> array_contains(series.years, source_year)), 0)"
    )
    return (
        _with_closest_year(candidates_df, "flatten(_candidates.years)")
        .withColumn("_source", source_series)
        .selectExpr(
            *queries.columns,
            "tier",
            "_source.region_name AS source_region",
            "_source.crop_type AS source_crop",
            "source_year",
        )
    )


def _with_closest_year(queries: DataFrame, years_expr: str) -> DataFrame:
    """Add `source_year` by inserting the query year into the sorted candidate years and taking its nearest neighbour."""
    prev_year = "get(_years, _place - 1)"
    next_year = "get(_years, _place + 1)"
    use_prev_year = f"{next_year} IS NULL OR bigint(crop_year) - {prev_year} <= {next_year} - bigint(crop_year)"
    return (
        queries.selectExpr(
            "*", f"sort_array(array_append({years_expr}, crop_year)) AS _years"
        )
        .selectExpr("*", "int(array_position(_years, crop_year)) - 1 AS _place")
        .selectExpr(
            *queries.columns,
            f"IF({use_prev_year}, {prev_year}, {next_year}) AS source_year",
        )
    )


def _get_fallback_candidates(queries: DataFrame, history: DataFrame) -> DataFrame:
    """Return the panel-wide fallback for each query year: the first series in the nearest available year."""
    first_series = Lookup(
        history.groupBy("crop_year").agg(F.min(struct(*SERIES_KEY)).alias("first")),
        ["crop_year"],
    )
    nearest_df = first_series.attach(
        YearIndex.of(first_series.table)
        .closest_to(queries)
        .toDF("asked_year", "crop_year")
    )
    candidate = struct("first.region_name", "first.crop_type", array("crop_year"))
    return nearest_df.select(
        col("asked_year").alias("crop_year"),
        array(candidate).cast(_SERIES_YEARS_SCHEMA).alias("_panel"),
    )
