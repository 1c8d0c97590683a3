"""Salted joins for potentially skewed keys, such as a bucket, hub, component, phrase or shingle.

Spark splits a skewed join only if both sides come directly from a shuffle, which is never the case when an aggregate
is joined back to its input. Instead, rows with a hot key are salted and the other side is replicated per salt value.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from harvestlens.operators.lookups import Lookup
from harvestlens.session import max_group_rows


class Lanes:
    """Salts hot keys with one value (lane) per `spark.harvestlens.maxGroupRows` rows. The setting never affects results."""

    def __init__(self, counts_df: DataFrame, key: str, size: str):
        """`counts_df` has one row per `key`, with its row count in the `size` column."""
        num_salts = ceil(col(size) / max_group_rows(counts_df.sparkSession)).alias(
            "lanes"
        )
        self._key = key
        self._large = Lookup(
            counts_df.select(key, num_salts).filter("lanes > 1"), [key]
        )

    @classmethod
    def counted(cls, df: DataFrame, key: str) -> "Lanes":
        return cls(df.groupBy(key).count(), key, "count")

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        *salt_cols: str,
        how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner or left join on the key. `salt_cols` distinguish rows that share a key."""
        if not self._large.row_count:
            return skewed_df.join(other_df, self._key, how)
        num_salts = coalesce("lanes", lit(1))
        salted_df = self._large.attach(skewed_df).withColumn(
            "lane", pmod(xxhash64(self._key, *salt_cols), num_salts)
        )
        replicated_df = self._large.attach(other_df).withColumn(
            "lane", explode(sequence(lit(0), num_salts - 1))
        )
        return (
            salted_df.drop("lanes")
            .join(replicated_df.drop("lanes"), [self._key, "lane"], how)
            .drop("lane")
        )
