"""A static table sharded by region, so each micro-batch reads only the shards it needs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from harvestlens.workspace import materialize_table


class RegionShards:
    """Stores rows sorted by region hash within each file, so Parquet reads can skip other shards' pages."""

    def __init__(self, rows: DataFrame, num_shards: int):
        self._shard = expr(f"pmod(hash(region_name), {num_shards}) AS shard")
        self._table = materialize_table(
            rows.select("*", self._shard).sortWithinPartitions("shard")
        )

    def covering(self, asked: DataFrame) -> DataFrame:
        """Return all rows for the regions in `asked`, plus any other regions in the same shards."""
        shard_ids_sql = ", ".join(
            str(shard_id)
            for (shard_id,) in asked.select(self._shard).distinct().collect()
        )
        return self._table.filter(
            f"shard IN ({shard_ids_sql})" if shard_ids_sql else "false"
        ).drop("shard")
