"""Helpers for materializing intermediate results, sizing partitions and running steps concurrently."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

MIN_TASK_ROWS = 4_000
MAX_TASK_ROWS = 500_000

# Measure columns have high cardinality, so Parquet should fall back from dictionary encoding early.
_SMALL_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": "65536"}
_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = (
            spark.conf.get(CHECKPOINT_DIR, None)
            or checkpoint_dir
            or _create_temp_dir(sc.master)
        )
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="harvestlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `materialize` for wide tables that benefit from column pruning.

    Each call writes to a new directory, which is deleted when the process exits.
    """
    spark = df.sparkSession
    table_dir = new_scratch_path(spark, "table")
    df.write.options(**_SMALL_DICTIONARY_OPTIONS).parquet(table_dir, compression="zstd")
    file_system, path = resolve_hadoop_path(spark, table_dir)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(table_dir)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def compute_task_count(
    spark: SparkSession, row_count: int, max_task_rows: int = MAX_TASK_ROWS
) -> int:
    """Return the task count for an expensive stage, targeting full waves of at most `max_task_rows` rows per task."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        cores * (1 + row_count // (cores * max_task_rows)),
        2 + row_count // MIN_TASK_ROWS,
    )


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > cores
        else df.repartition(cores, *partition_cols)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple:
    """Run independent steps concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return tuple(future.result() for future in futures)
