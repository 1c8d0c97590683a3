"""Spark session setup, tuning defaults and library-specific configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.harvestlens.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.harvestlens.maxBroadcastBytes"
MAX_MODEL_NODES = "spark.harvestlens.maxModelNodes"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# These can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job runs dozens of stages in one session; these two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# These apply only if not already set in the cluster configuration.
_TUNING_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with every region and request, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Uploads are many small files and scoring is expensive per byte, so even small inputs benefit from more partitions.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "25000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under `spark-submit`; `settings` override all defaults.

    The jobs also run in any other session, but less efficiently.
    """
    builder = SparkSession.builder.appName("harvestlens").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in _TUNING_DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task may process before the key is split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a lookup table is broadcast rather than shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_max_model_nodes(spark: SparkSession) -> int:
    """Return the node limit for models sent to every task. 200 trees of depth 10 have at most 409,400 nodes."""
    return int(spark.conf.get(MAX_MODEL_NODES, "2000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
