"""Distributed row numbering and top-N selection for tables and groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from harvestlens.operators.lookups import attach, build_group_lookup
from harvestlens.workspace import materialize

SortOrder = Sequence[str | Column]


def with_position(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Sort by `order_by`, which must have no ties, and add consecutive row numbers from `start`.

    Rows are range-partitioned and numbered within each partition. Only each partition's first ID and
    row count are collected to the driver, to compute its global offset.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - first_id
        start += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.withColumn(output_col, expr(f"_serial + {offset_expr}")).drop(
        "_range", "_serial"
    )


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Number rows per group like `row_number`, but let a group span partitions. `keys` must be non-null."""
    numbered_df = with_position(df, [*keys, *order_by], output_col)
    group_starts = build_group_lookup(numbered_df, keys, _first=F.min(output_col))
    return (
        group_starts.attach(numbered_df)
        .withColumn(output_col, expr(f"{output_col} - _first + {start}"))
        .drop("_first")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key. Spark applies the limit before the shuffle, which avoids skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with a zero-based `row_position` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("long") - 1
    return df.orderBy(*order_by).limit(n).select(position.alias("row_position"), "*")


def get_rows_at_positions(
    df: DataFrame, key: str, positions: Sequence[int]
) -> DataFrame:
    """Return the rows at zero-based `positions` in ascending order of the unique `key`, adding `row_position`."""
    numbered_df = with_position(df.select(key), [key], "row_position")
    row_count = numbered_df.count()
    out_of_range = [position for position in positions if not 0 <= position < row_count]
    if out_of_range:
        raise IndexError(f"a table of {row_count} rows has no row at {out_of_range}")
    return attach(
        df,
        numbered_df.filter(col("row_position").isin(list(positions))),
        [key],
        "inner",
    )
