"""Helpers for streaming sources, deduplication and micro-batch sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rows of Parquet files as they arrive in a directory."""
    # By default, Spark skips files more than a week older than the newest file, so raise maxFileAge.
    return spark.readStream.load(
        input_dir,
        "parquet",
        schema,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. The query must be run with `start`.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily duplicated
    row does not cause skew. State is kept for every distinct row, since a duplicate can arrive at any time.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from `checkpoint_dir`.

    With a `trigger_interval` such as "1 minute", the query runs until it is stopped. Otherwise, it
    processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def write_batch(batch_df: DataFrame, table_path: str, batch_id: int) -> str:
    """Write a micro-batch to its own table partition and return that path. Replays overwrite the partition."""
    partition_path = f"{table_path}/batch_id={batch_id}"
    batch_df.write.parquet(partition_path, mode="overwrite")
    return partition_path


def read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all rows written to a table by `write_batch`."""
    return spark.read.parquet(table_path).drop("batch_id")
