"""A keyed table updated by a stream, stored as a per-batch changelog with periodic snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from harvestlens.operators.ordering import top_n_per_key
from harvestlens.sources.folders import OwnFolders, entries, is_complete

SNAPSHOT_EVERY = 20

_BATCH_PARTITION_PREFIX = "batch_id="


class UpdateLog:
    """A changelog with a full snapshot every `SNAPSHOT_EVERY` batches, so readers can skip earlier batches.

    A writer expires the batches it created once two newer snapshots exist.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._spark = spark
        self._path = path
        self._key = key
        self._made = OwnFolders(spark)

    def append(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a batch's updates, or a full snapshot if one is due. Replays overwrite the batch's partition."""
        is_snapshot = batch_id % SNAPSHOT_EVERY == 0
        if is_snapshot and (
            previous_batch_ids := self._since_snapshot(before=batch_id)
        ):
            updates_df = self._newest(
                updates_df.withColumn("batch_id", lit(batch_id)).unionByName(
                    self._read(previous_batch_ids)
                )
            )
        self._made.claim(self._folder(batch_id), batch_id)
        updates_df.write.parquet(self._folder(batch_id), mode="overwrite")
        if is_snapshot:
            self._made.expire(below=batch_id - SNAPSHOT_EVERY)

    def rows(self) -> DataFrame:
        if not (batch_ids := self._since_snapshot()):
            raise FileNotFoundError(f"no batch has been written to {self._path}")
        return self._newest(self._read(batch_ids))

    def _since_snapshot(self, before: float = float("inf")) -> list[int]:
        partition_names = (
            name
            for name in entries(self._spark, self._path)
            if name.startswith(_BATCH_PARTITION_PREFIX)
        )
        batch_ids = []
        for batch_id in sorted(
            (
                int(name.removeprefix(_BATCH_PARTITION_PREFIX))
                for name in partition_names
            ),
            reverse=True,
        ):
            if batch_id < before and is_complete(self._spark, self._folder(batch_id)):
                batch_ids.append(batch_id)
                if batch_id % SNAPSHOT_EVERY == 0:
                    break
        return batch_ids

    def _read(self, batch_ids: list[int]) -> DataFrame:
        return self._spark.read.option("basePath", self._path).parquet(
            *map(self._folder, batch_ids)
        )

    def _newest(self, updates_df: DataFrame) -> DataFrame:
        return top_n_per_key(updates_df, [self._key], [desc("batch_id")]).drop(
            "batch_id"
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{_BATCH_PARTITION_PREFIX}{batch_id}"
