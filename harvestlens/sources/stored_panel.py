"""Merge-on-read storage for the panel and its revisions.

Rewriting the whole panel for each batch would be too expensive, so revisions are appended alongside
a snapshot and merged on read until `compact` writes them into the next snapshot. The merge is
idempotent, so a batch can safely be replayed after a failure. Concurrent writers are not supported.
A writer expires only the generations it created, retaining the latest two; generations from earlier
runs are left for the directory's owner to clean up.
"""

from pyspark.sql import DataFrame, SparkSession

from harvestlens.operators.revisions import (
    get_active_records,
    upsert_versions,
    get_latest_versions,
    to_initial_versions,
    get_newer_revisions,
)
from harvestlens.schema import REVISIONS_SCHEMA
from harvestlens.sources.folders import OwnFolders, entries, is_complete, size_in_bytes
from harvestlens.workspace import materialize

# Jobs compact a snapshot once its appended revisions exceed this fraction of its size.
COMPACTION_THRESHOLD = 0.2

_GENERATION_PREFIX = "generation-"


class StoredPanel:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._made = OwnFolders(spark)

    @classmethod
    def open_or_create(cls, panel_df: DataFrame, path: str) -> "StoredPanel":
        """Open the table at `path`, initializing it from `panel_df` if it does not exist."""
        stored_panel = cls(panel_df.sparkSession, path)
        if not stored_panel.exists():
            stored_panel._write_snapshot(to_initial_versions(panel_df), 0)
        return stored_panel

    def exists(self) -> bool:
        return self._newest_generation() is not None

    def rows(self) -> DataFrame:
        """Return the active records, each with the `revision_id` of its current version."""
        return get_active_records(self._versions(self._current()))

    def apply(self, revisions_df: DataFrame) -> None:
        """Upsert and withdraw records. Revisions older than a record's current version have no effect."""
        get_latest_versions(revisions_df).write.parquet(
            self._folder(self._current(), "revisions"), mode="append"
        )

    def apply_new(self, revisions_df: DataFrame) -> None:
        """Like `apply`, but look up the current versions first and write only newer revisions."""
        newer_revisions_df = materialize(
            get_newer_revisions(self._versions(self._current()), revisions_df)
        )
        if not newer_revisions_df.isEmpty():
            newer_revisions_df.write.parquet(
                self._folder(self._current(), "revisions"), mode="append"
            )

    def compact(self, threshold: float = 0.0) -> None:
        """Write a new snapshot if the appended revisions exceed `threshold` times the current snapshot's size."""
        generation = self._current()
        if self._size(generation, "revisions") > threshold * self._size(
            generation, "snapshot"
        ):
            self._write_snapshot(self._versions(generation), generation + 1)
            self._made.expire(below=generation)

    def _write_snapshot(self, versions_df: DataFrame, generation: int) -> None:
        self._made.claim(self._folder(generation, ""), generation)
        versions_df.write.parquet(
            self._folder(generation, "snapshot"), mode="overwrite"
        )

    def _versions(self, generation: int) -> DataFrame:
        snapshot_df = self._read(generation, "snapshot")
        if not self._size(generation, "revisions"):
            return snapshot_df
        return upsert_versions(snapshot_df, self._read(generation, "revisions"))

    def _current(self) -> int:
        generation = self._newest_generation()
        if generation is None:
            raise FileNotFoundError(f"no stored panel at {self.path}")
        return generation

    def _newest_generation(self) -> int | None:
        dir_names = (
            name
            for name in entries(self.spark, self.path)
            if name.startswith(_GENERATION_PREFIX)
        )
        for generation in sorted(
            (int(name.removeprefix(_GENERATION_PREFIX)) for name in dir_names),
            reverse=True,
        ):
            if is_complete(self.spark, self._folder(generation, "snapshot")):
                return generation
        return None

    def _read(self, generation: int, subdir: str) -> DataFrame:
        return self.spark.read.schema(REVISIONS_SCHEMA).parquet(
            self._folder(generation, subdir)
        )

    def _size(self, generation: int, subdir: str) -> int:
        return size_in_bytes(self.spark, self._folder(generation, subdir))

    def _folder(self, generation: int, subdir: str) -> str:
        return f"{self.path}/{_GENERATION_PREFIX}{generation:06d}/{subdir}"
