"""Lookup joins that handle lookup tables of any size and skewed join keys."""

import copy
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

from harvestlens.functions.numeric import quoted
from harvestlens.session import (
    max_broadcast_bytes,
    max_group_rows,
    get_shuffle_partitions,
)
from harvestlens.workspace import materialize

_HOT_KEY_BYTES = 32
_BLOOM_WORD_BYTES = 32
_KEYS_PER_BLOOM_WORD = 4


@dataclass(frozen=True)
class HeavyKeys:
    """Hashes and row count statistics of hot keys, which have too many rows for a single task.

    Hash collisions are harmless: a key that collides with a hot key is also treated as hot.
    """

    keys: Sequence[str]
    table: DataFrame
    key_count: int
    heavy_rows: int
    largest: int
    row_count: int

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HeavyKeys":
        key_counts = rows.groupBy(xxhash64(*keys).alias("_key_hash")).agg(
            count("*").alias("_key_rows")
        )
        is_hot = f"_key_rows > {max_group_rows(rows.sparkSession)}"
        stat_exprs = (
            f"count_if({is_hot})",
            f"sum(_key_rows) FILTER (WHERE {is_hot})",
            "max(_key_rows)",
            "sum(_key_rows)",
        )
        stats = [stat or 0 for stat in key_counts.selectExpr(*stat_exprs).collect()[0]]
        return cls(
            keys,
            materialize(key_counts.filter(is_hot)) if stats[0] else key_counts.limit(0),
            *stats,
        )

    def __bool__(self) -> bool:
        return self.key_count > 0

    @property
    def salts(self) -> int:
        """The number of salt buckets to use for the largest key."""
        spark = self.table.sparkSession
        return min(
            math.ceil(4 * self.largest / max_group_rows(spark)),
            4 * get_shuffle_partitions(spark),
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `rows` into regular-key and hot-key rows. The latter is None if there are no hot keys."""
        return (
            (self.join(rows, "left_anti"), self.join(rows, "left_semi"))
            if self
            else (rows, None)
        )

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Join the hot key counts (`_key_rows`) to `rows`, broadcasting them if small and otherwise salting every key."""
        hashed_df = rows.withColumn("_key_hash", xxhash64(*self.keys))
        if self.key_count * _HOT_KEY_BYTES <= max_broadcast_bytes(rows.sparkSession):
            return hashed_df.join(broadcast(self.table), "_key_hash", how).drop(
                "_key_hash"
            )
        return _salted_join(
            hashed_df, self.table, ["_key_hash"], lit(self.salts), how
        ).drop("_key_hash")


class Lookup:
    """A materialized lookup table with size statistics for choosing a join strategy.

    Keys must be unique unless the table is only used in semi and anti joins.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        row_bytes = " + ".join(
            _size_estimate_expr(quoted(field.name), field.dataType)
            for field in table.schema
        )
        metrics = ("count(*) AS rows", f"coalesce(sum(16L + {row_bytes}), 0) AS bytes")
        observation = Observation()
        self.table = materialize(table.observe(observation, *map(F.expr, metrics)))
        self.row_count = observation.get["rows"]
        self.size_bytes = observation.get["bytes"]

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= max_broadcast_bytes(self.table.sparkSession)

    def keyed_by(self, *keys: str) -> "Lookup":
        """Return a lookup over the same table that joins on a different unique key."""
        other = copy.copy(self)
        other.keys = list(keys)
        return other

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the table to `rows`, using a broadcast join if small and otherwise a shuffle join with hot keys salted.

        `how` is `left`, `inner`, `left_semi` or `left_anti`. Null keys never match.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        if how in ("inner", "left_semi"):
            rows = self.sift(rows)
        hot_keys = HeavyKeys.find(rows, self.keys)
        if not hot_keys:
            return _shuffle_join(rows, self.table, self.keys, how)
        return self._attach_salted(rows, hot_keys, how)

    def sift(self, rows: DataFrame) -> DataFrame:
        """Prefilter `rows` with a Bloom filter of the table's keys, without shuffling `rows`.

        Each key sets three bits in one word of the filter. The filter size is capped at the broadcast limit, so
        a very large table only raises the false positive rate.
        """
        max_words = max_broadcast_bytes(rows.sparkSession) // _BLOOM_WORD_BYTES
        if not (
            num_words := min(1 + self.row_count // _KEYS_PER_BLOOM_WORD, max_words)
        ):
            return rows
        key_hash = f"xxhash64({', '.join(map(quoted, self.keys))})"
        word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        keys_df = self.table.select(
            *(
                col(key).try_cast(rows.schema[key].dataType).alias(key)
                for key in self.keys
            )
        )
        bloom_filter = materialize(
            keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
        might_contain = (col("_word") == word_index) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(broadcast(bloom_filter), might_contain, "left_semi")

    def attach_in_place(self, rows: DataFrame, num_partitions: int) -> DataFrame:
        """Left-join without reshuffling `rows`, which must already be partitioned by the keys into `num_partitions`."""
        table = (
            broadcast(self.table)
            if self.is_small
            else self.table.repartition(num_partitions, *self.keys).hint("merge")
        )
        return rows.join(table, self.keys, "left")

    def _attach_salted(
        self, rows: DataFrame, hot_keys: HeavyKeys, how: str
    ) -> DataFrame:
        """Join with hot keys salted, replicating their lookup rows to every salt bucket."""
        # Cast the keys, since equal values only have equal hashes if their types match.
        table = self.table.withColumns(
            {key: col(key).cast(rows.schema[key].dataType) for key in self.keys}
        )
        num_salts = when(isnotnull("_key_rows"), hot_keys.salts).otherwise(1)
        joined_df = _salted_join(
            hot_keys.join(rows, "left"),
            hot_keys.join(table, "left"),
            self.keys,
            num_salts,
            how,
        )
        return joined_df.drop("_key_rows")


def attach(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a table with one row per key to `rows`; see `Lookup.attach`."""
    return Lookup(table, keys).attach(rows, how)


def build_group_lookup(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> Lookup:
    """Aggregate `rows` by `keys` into a `Lookup` that can be joined back."""
    return Lookup(
        rows.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ),
        keys,
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], num_salts: Column, how: str
) -> DataFrame:
    # The salt must be deterministic across task retries, and floating-point sums can vary between runs.
    stable_cols = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*keys, *stable_cols), num_salts))
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return _shuffle_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _shuffle_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Sort-merge join `table`, deduplicating its keys so Spark can eliminate the join if its columns are unused."""
    return rows.join(table.dropDuplicates(keys).hint("merge"), keys, how)


def _size_estimate_expr(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, AtomicType):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({column}), 0)"
    return f"24 + 8 * coalesce(octet_length(string({column})), 0)"
