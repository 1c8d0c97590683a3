"""Skew-tolerant statistics over regions and their crop time series.

Ordinary regions are repartitioned once by name, and all regional window functions reuse that
partitioning. Regions too large for one task get the same results from aggregations joined back to
the rows, and from windows over blocks of each series.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, median, stddev_samp

from harvestlens.operators.lookups import HeavyKeys, Lookup, attach, build_group_lookup
from harvestlens.operators.ordering import with_position
from harvestlens.schema import RECORD_ID, SERIES_KEY
from harvestlens.session import max_group_rows
from harvestlens.workspace import materialize_table, compute_task_count


@dataclass(frozen=True)
class TrailingWindowExpr:
    """A window expression over the current row and up to `lookback` preceding rows in its series."""

    lookback: int
    over: Callable[[WindowSpec], Column]


def lag(column: str) -> TrailingWindowExpr:
    return TrailingWindowExpr(1, F.lag(column).over)


def rolling_mean(column: str, window_size: int) -> TrailingWindowExpr:
    return TrailingWindowExpr(
        window_size - 1, lambda w: avg(column).over(w.rowsBetween(1 - window_size, 0))
    )


def rolling_std(column: str, window_size: int) -> TrailingWindowExpr:
    """Return the rolling sample standard deviation, which is null for the first row of a series."""
    return TrailingWindowExpr(
        window_size - 1,
        lambda w: stddev_samp(column).over(w.rowsBetween(1 - window_size, 0)),
    )


@dataclass(frozen=True)
class RegionalPanel:
    """Panel rows with complete keys, split into ordinary and oversized regions.

    A series is one region and crop, ordered by year and then `row_id`. Window frames count rows, not years.
    """

    ordinary: DataFrame
    oversized: DataFrame | None
    ordinary_tasks: int
    oversized_tasks: int
    row_id: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, row_id: Sequence[str] = RECORD_ID) -> "RegionalPanel":
        hot_keys = HeavyKeys.find(df, ["region_name"])
        ordinary_tasks = compute_task_count(
            df.sparkSession, hot_keys.row_count - hot_keys.heavy_rows
        )
        ordinary_df, oversized_df = hot_keys.split(df)
        oversized_tasks = compute_task_count(df.sparkSession, hot_keys.heavy_rows)
        return cls(
            ordinary_df.repartition(ordinary_tasks, "region_name"),
            oversized_df,
            ordinary_tasks,
            oversized_tasks,
            row_id,
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.oversized is None
            else self.ordinary.unionByName(self.oversized)
        )

    def transform(
        self, func: Callable[..., "RegionalPanel"], *args, **kwargs
    ) -> "RegionalPanel":
        """Chain a custom transformation, like `DataFrame.transform`."""
        return func(self, *args, **kwargs)

    def map_rows(self, func: Callable[[DataFrame], DataFrame]) -> "RegionalPanel":
        """Apply a row-wise projection or filter."""
        return self._routed(func, func)

    def with_columns(self, **columns: Column) -> "RegionalPanel":
        return self.map_rows(lambda df: df.withColumns(columns))

    def with_lookup(self, lookup: Lookup) -> "RegionalPanel":
        """Left-join a lookup with one row per region. For ordinary regions, only the lookup is shuffled."""
        return self._routed(
            lambda df: lookup.attach_in_place(df, self.ordinary_tasks), lookup.attach
        )

    def with_aggregates(
        self, *subgroup_cols: str, **aggregates: Column
    ) -> "RegionalPanel":
        """Add aggregate columns to every row, grouped by region and any `subgroup_cols`."""
        keys = ["region_name", *subgroup_cols]
        window = Window.partitionBy(*keys)
        return self._routed(
            lambda df: df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            ),
            lambda df: build_group_lookup(df, keys, **aggregates).attach(
                df.drop(*aggregates)
            ),
        )

    def with_series_median(self, column: str, output_col: str) -> "RegionalPanel":
        """Add the exact per-series median of `column`, ignoring nulls."""
        return self._routed(
            lambda df: df.withColumn(
                output_col, median(column).over(Window.partitionBy(*SERIES_KEY))
            ),
            lambda df: _distributed_median(df, self.row_id, column, output_col),
        )

    def with_series(
        self,
        window_exprs: Mapping[str, TrailingWindowExpr],
        running_counts: Mapping[str, str] | None = None,
    ) -> "RegionalPanel":
        """Add per-series trailing window columns and running counts of rows matching SQL conditions."""
        order_by = ["crop_year", *self.row_id]
        counts = running_counts or {}
        return self._routed(
            lambda df: _with_window_columns(
                df,
                Window.partitionBy(*SERIES_KEY).orderBy(*order_by),
                window_exprs,
                counts,
            ),
            # Materialize so that downstream aggregations do not each recompute the shuffle and windows.
            lambda df: materialize_table(
                _with_window_columns_by_block(
                    df, order_by, window_exprs, counts, self.oversized_tasks
                )
            ),
        )

    def _routed(
        self,
        ordinary_func: Callable[[DataFrame], DataFrame],
        oversized_func: Callable[[DataFrame], DataFrame],
    ) -> "RegionalPanel":
        return replace(
            self,
            ordinary=ordinary_func(self.ordinary),
            oversized=(
                None if self.oversized is None else oversized_func(self.oversized)
            ),
        )


def _with_window_columns(
    df: DataFrame,
    window: WindowSpec,
    window_exprs: Mapping[str, TrailingWindowExpr],
    counts: Mapping[str, str],
) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
        | {
            name: count_if(F.expr(condition)).over(cumulative_window)
            for name, condition in counts.items()
        }
    )


def _with_window_columns_by_block(
    df: DataFrame,
    order_by: Sequence[str],
    window_exprs: Mapping[str, TrailingWindowExpr],
    counts: Mapping[str, str],
    num_partitions: int,
) -> DataFrame:
    """Compute window columns in blocks, replicating the preceding rows each block needs for its lookback."""
    block_size = max(1, max_group_rows(df.sparkSession) // 16)
    lookback = max((expr.lookback for expr in window_exprs.values()), default=0)
    numbered_df = with_position(df, [*SERIES_KEY, *order_by], "_position").withColumn(
        "_home", F.expr(f"_position DIV {block_size}")
    )
    target_blocks = F.expr(
        f"explode(sequence(_home, (_position + {lookback}) DIV {block_size}))"
    )
    result = _with_window_columns(
        numbered_df.withColumn("_block", target_blocks).repartition(
            num_partitions, "_block"
        ),
        Window.partitionBy("_block", *SERIES_KEY).orderBy("_position"),
        window_exprs,
        {
            name: f"_block = _home AND ({condition})"
            for name, condition in counts.items()
        },
    ).filter("_block = _home")
    if counts:
        preceding_blocks = (
            Window.partitionBy(*SERIES_KEY)
            .orderBy("_home")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        count_offsets = (
            numbered_df.groupBy(*SERIES_KEY, "_home")
            .agg(
                *(
                    F.expr(f"count_if({condition}) AS _carried_{name}")
                    for name, condition in counts.items()
                )
            )
            .withColumns(
                {
                    f"_carried_{name}": F.sum(f"_carried_{name}").over(preceding_blocks)
                    for name in counts
                }
            )
        )
        result = (
            attach(result, count_offsets, [*SERIES_KEY, "_home"])
            .withColumns(
                {
                    name: F.expr(f"{name} + coalesce(_carried_{name}, 0)")
                    for name in counts
                }
            )
            .drop(*(f"_carried_{name}" for name in counts))
        )
    return result.drop("_position", "_home", "_block")


def _distributed_median(
    df: DataFrame, row_id: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add each series' median by sorting across partitions and averaging the middle one or two values."""
    order_by = [*SERIES_KEY, column, *row_id]
    numbered_df = with_position(
        df.select(*order_by).filter(f"{column} IS NOT NULL"), order_by, "_position"
    )
    series_bounds = build_group_lookup(
        numbered_df, SERIES_KEY, _first=F.min("_position"), _last=F.max("_position")
    )
    middle_df = series_bounds.attach(numbered_df).filter(
        "abs(2 * _position - _first - _last) <= 1"
    )
    return build_group_lookup(
        middle_df, SERIES_KEY, **{output_col: avg(column)}
    ).attach(df)
