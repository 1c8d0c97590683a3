"""Read and write Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory `<table_name>.parquet` under `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` and read it back, so downstream steps do not recompute it."""
    # Rebalance to avoid every task writing a small file to every partition.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
