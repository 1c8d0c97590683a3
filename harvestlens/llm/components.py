"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from harvestlens.llm.frames import Store, stored
from harvestlens.llm.lanes import Lanes
from harvestlens.workspace import compute_task_count


def find_connected_components(
    input_edges: DataFrame, store: Store = stored
) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to its `root`, the smallest node in its component.

    The iteration count is roughly logarithmic in the longest path, and the edge count never grows. Each step is
    a partial aggregation and a salted join, so no task has to collect all of a node's neighbours.
    """
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "root"
    )
    edges = store(
        input_edges.filter("node != other").select(*endpoints, lit(True).alias("moved"))
    )
    n_partitions = compute_task_count(input_edges.sparkSession, edges.count())
    while not edges.filter("moved").isEmpty():
        large_star_edges = store(_large_star(edges).coalesce(n_partitions))
        edges = store(_small_star(large_star_edges).coalesce(n_partitions))
    return edges.select("node", "root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = Lanes.counted(edges, "root").join(
        edges, min_neighbours, "node", how="left"
    )
    return joined_df.select(
        "node",
        coalesce("lowest", "root").alias("root"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    needs_update = col("root") != col("lowest")
    updated_edges = (
        Lanes.counted(edges, "node")
        .join(edges, _get_min_neighbours(edges), "root")
        .select(
            when(needs_update, col("root")).otherwise(col("node")).alias("node"),
            col("lowest").alias("root"),
            (needs_update | col("moved")).alias("moved"),
        )
    )
    return updated_edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
