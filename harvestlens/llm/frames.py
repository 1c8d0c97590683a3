"""Shared DataFrame helpers for row keys, chunked kernel execution and materializing intermediate tables."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from harvestlens.llm.kernels.batches import (
    CHUNK_BYTES,
    chunk_slices,
    iter_chunks,
    rebatch_by_key,
)
from harvestlens.workspace import resolve_hadoop_path, new_scratch_path

Kernel = Callable[[pa.RecordBatch], pa.RecordBatch]
Store = Callable[[DataFrame], DataFrame]

# The text hash distinguishes rows with a null or duplicate id.
ROW_KEY = ["doc_id", "text_key"]
ROW_KEY_SCHEMA = "doc_id long, text_key long"
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Buffers grow by doubling, so leave headroom for a batch that overshoots by one row to still fit in 4 MB.
_BATCH_BYTES = 3 << 20


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _text_key(doc_id: Column) -> Column:
    """Hash the text to 64 bits if the id is null, as any number of rows may be, or else to 32 to shrink shuffles."""
    text = text_or_empty()
    return when(doc_id.isNull(), xxhash64(text)).otherwise(
        F.hash(text).cast("long").bitwiseAND(2**32 - 1)
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and text of each document."""
    doc_id = col("doc_id")
    return docs.select(
        doc_id.cast("long"),
        _text_key(doc_id).alias("text_key"),
        text_or_empty().alias("text"),
    )


def join_on_row_key(
    rows: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `results` to their source rows on the row key, with a null-safe comparison of `doc_id`."""
    results = results.withColumnsRenamed(
        {"doc_id": "found_id", "text_key": "found_key"}
    )
    join_condition = col("doc_id").eqNullSafe(col("found_id")) & (
        col("text_key") == col("found_key")
    )
    return rows.join(results, join_condition, how).drop("found_id", "found_key")


def anti_join_on_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in `excluded_keys`, preserving all columns."""
    excluded_keys = excluded_keys.select(*ROW_KEY).alias("unwanted")
    same_id = col("docs.doc_id").eqNullSafe(col("unwanted.doc_id"))
    same_text = _text_key(col("docs.doc_id")) == col("unwanted.text_key")
    return docs.alias("docs").join(excluded_keys, same_id & same_text, "left_anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it throughout `body`, including inside higher-order array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def consecutive_spans(numbers: Column) -> Column:
    """Collapse runs of consecutive numbers in a sorted array into spans with a `start` and an exclusive `end`."""
    run_starts = F.filter(numbers, lambda x, i: ~get(numbers, i - 1).eqNullSafe(x - 1))
    run_ends = F.filter(numbers, lambda x, i: ~get(numbers, i + 1).eqNullSafe(x + 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    Spark's default is 10,000 rows or 64 MB, and each task holds several off-heap copies of a batch.
    The limit is read at execution time, so it must stay set until the result is computed.
    """
    if MAX_BATCH_BYTES_CONF not in spark.conf.getAll:
        spark.conf.set(MAX_BATCH_BYTES_CONF, _BATCH_BYTES)


@contextmanager
def limited_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `limit_arrow_batch_size` only to actions that run inside the `with` block."""
    was_configured = MAX_BATCH_BYTES_CONF in spark.conf.getAll
    limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        if not was_configured:
            spark.conf.unset(MAX_BATCH_BYTES_CONF)


def map_chunks(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    sized_by: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a kernel to all rows, in chunks of about `limit` bytes of the `sized_by` column."""
    return rows.mapInArrow(
        lambda batches: map(kernel, iter_chunks(batches, sized_by, limit)), schema
    )


def map_groups(
    rows: DataFrame, key: str, kernel: Kernel, schema: str, sized_by: str = "text"
) -> DataFrame:
    """Apply a kernel to complete groups, batching small groups together. The caller must bound the group size."""
    grouped = rows.repartition(key).sortWithinPartitions(key)
    return grouped.mapInArrow(
        lambda batches: map(
            kernel, rebatch_by_key(iter_chunks(batches, sized_by), key)
        ),
        schema,
    )


def chunked_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a kernel in a chunked Arrow UDF, marked nondeterministic so that the optimizer never duplicates it."""

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(column[row_slice])
            for column in columns
            for row_slice in chunk_slices(column)
        )

    return arrow_udf(apply, return_type).asNondeterministic()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage. The table survives executor loss and is deleted on process exit."""
    table_dir = new_scratch_path(rows.sparkSession, "table")
    table = _materialize(rows, table_dir)
    file_system, path = resolve_hadoop_path(rows.sparkSession, table_dir)
    file_system.deleteOnExit(path)
    return table


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` that writes to a temporary directory, which is deleted when the block exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda rows: _materialize(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        file_system, path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to Parquet and read them back. This truncates the lineage, so shuffle file cleanup is enabled."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
