"""Exact column quantiles by iterative histogram refinement, without sorting or collecting the values.

Spark's built-in `percentile` merges all distinct values of a column in one task. Here each scan only
builds histograms of bounded size, and the next scan refines the bucket containing the target
rank. Two scans usually suffice, and a double's 52-bit mantissa limits the worst case to five.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx

from harvestlens.functions.numeric import finite_or_default, quoted, sql_double

# The value range is unknown on the first scan, so use logarithmic buckets (32 per power of two).
_MAGNITUDE_BUCKET = (
    "coalesce(bigint(signum(value)) * floor(32 * (log2(abs(value)) + 1100)), 0)"
)
_LINEAR_BUCKETS = 2**15


class _RankQuery(NamedTuple):
    """A query for the value at zero-based `rank` among the values of `column` between `low` and `high`."""

    column: str
    low: float
    high: float
    rank: int


class _Histogram(NamedTuple):
    """The count, min and max of each non-empty bucket, in ascending order."""

    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def narrow(self, column: str, rank: int) -> _RankQuery:
        cumulative_counts = np.cumsum(self.sizes)
        bucket = np.searchsorted(cumulative_counts, rank, side="right")
        size = int(self.sizes[bucket])
        low = float(self.lows[bucket])
        high = float(self.highs[bucket])
        rank -= int(cumulative_counts[bucket]) - size
        if rank == 0:
            high = low
        elif rank == size - 1:
            low = high
        return _RankQuery(column, low, high, rank)


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles of each column's finite values. Quantiles are None if it has none.

    `df` is scanned several times, so it should be a table or a materialized result.
    """
    histograms = _compute_histograms(
        df, [quoted(column) for column in columns], _MAGNITUDE_BUCKET
    )
    positions, queries = {}, {}
    for column, histogram in zip(columns, histograms):
        value_count = int(histogram.sizes.sum())
        positions[column] = [
            probability * (value_count - 1)
            for probability in probabilities
            if value_count
        ]
        for position in positions[column]:
            for rank in (math.floor(position), math.ceil(position)):
                queries[column, rank] = histogram.narrow(column, rank)
    values = dict(zip(queries, _resolve_quantile_searches(df, list(queries.values()))))

    def interpolate(column: str, position: float) -> float:
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        weight = position % 1
        return lower if lower == upper else (1 - weight) * lower + weight * upper

    return {
        column: [interpolate(column, position) for position in positions[column]]
        or [None] * len(probabilities)
        for column in columns
    }


def compute_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int | None = None
) -> dict[str, float | None]:
    """Compute the median of each column's finite values.

    Medians are exact by default. If `accuracy` is set, they are approximated in a single scan with a
    relative rank error of at most 1/`accuracy`.
    """
    if accuracy is None:
        return {
            column: value
            for column, (value,) in compute_exact_quantiles(df, columns, [0.5]).items()
        }
    median_exprs = [
        percentile_approx(finite_or_default(quoted(column)), 0.5, accuracy)
        for column in columns
    ]
    return dict(zip(columns, df.agg(*median_exprs).collect()[0]))


def _resolve_quantile_searches(df: DataFrame, queries: list[_RankQuery]) -> list[float]:
    """Refine all queries, sharing one scan per iteration, until each converges to a single value."""
    while intervals := sorted(
        {(column, low, high) for column, low, high, _ in queries if low < high}
    ):
        value_exprs = [
            f"IF({quoted(column)} BETWEEN {sql_double(low)} AND {sql_double(high)}, {quoted(column)}, NULL)"
            for column, low, high in intervals
        ]
        lows = ", ".join(sql_double(low) for _, low, _ in intervals)
        widths = ", ".join(sql_double(high - low) for _, low, high in intervals)
        bucket_expr = f"floor((value - array({lows})[slot]) / array({widths})[slot] * {_LINEAR_BUCKETS})"
        histograms = dict(
            zip(intervals, _compute_histograms(df, value_exprs, bucket_expr))
        )
        queries = [
            (
                histograms[query[:3]].narrow(query.column, query.rank)
                if query.low < query.high
                else query
            )
            for query in queries
        ]
    return [query.low for query in queries]


def _compute_histograms(
    df: DataFrame, value_exprs: Sequence[str], bucket_expr: str
) -> list[_Histogram]:
    """Compute one histogram per expression in a single scan. `bucket_expr` must be non-decreasing in `value`."""
    buckets = (
        df.selectExpr(
            f"posexplode(array({', '.join(f'double({expr})' for expr in value_exprs)})) AS (slot, value)"
        )
        .filter("abs(value) < double('inf')")
        .groupBy("slot", F.expr(f"{bucket_expr} AS bucket"))
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .toArrow()
        .sort_by("bucket")
    )
    slots, sizes, lows, highs = (
        buckets[name].to_numpy() for name in ("slot", "size", "low", "high")
    )
    return [
        _Histogram(sizes[mask], lows[mask], highs[mask])
        for mask in (slots == i for i in range(len(value_exprs)))
    ]
