"""A bucketed index of a table's distinct years, for range and nearest-year lookups at any cardinality."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    collect_set,
    explode,
    expr,
    lit,
    shiftright,
)

from harvestlens.operators.lookups import Lookup, build_group_lookup

# Years are 32-bit integers, so there are at most 65,536 buckets of at most 65,536 years each.
_YEAR_BUCKET_BITS = 16


@dataclass(frozen=True)
class YearIndex:
    """A lookup of years by bucket, plus the non-empty bucket IDs (`eras`). Realistic years all share one bucket."""

    years: Lookup
    eras: Column

    @classmethod
    def of(cls, df: DataFrame) -> "YearIndex":
        bucketed_df = df.select(
            "crop_year", _year_bucket("crop_year").alias("_era")
        ).dropna()
        years = build_group_lookup(
            bucketed_df, ["_era"], known_years=collect_set("crop_year")
        )
        return cls(
            years,
            lit([bucket for (bucket,) in years.table.select("_era").collect()]).cast(
                "array<int>"
            ),
        )

    def covering(self, df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Explode each row into one per bucket overlapping its year range, with that bucket's `known_years`."""
        return self._with_years(
            df,
            F.filter(
                self.eras,
                lambda bucket: bucket.between(
                    _year_bucket(start_col), _year_bucket(end_col)
                ),
            ),
        )

    def closest_to(self, df: DataFrame) -> DataFrame:
        """Return the `closest_year` in the index for each distinct `crop_year`. Ties go to the earlier year."""
        current_bucket = _year_bucket("crop_year")
        previous_bucket = array_max(
            F.filter(self.eras, lambda bucket: bucket < current_bucket)
        )
        next_bucket = array_min(
            F.filter(self.eras, lambda bucket: bucket > current_bucket)
        )
        candidates_df = self._with_years(
            df.select("crop_year").distinct(),
            array(previous_bucket, current_bucket, next_bucket),
        )
        closest_expr = "array_min(transform(known_years, year -> struct(abs(bigint(year) - crop_year), year AS year)))"
        return candidates_df.groupBy("crop_year").agg(
            F.min(expr(closest_expr))["year"].alias("closest_year")
        )

    def _with_years(self, df: DataFrame, buckets: Column) -> DataFrame:
        return self.years.attach(df.withColumn("_era", explode(buckets)), "inner").drop(
            "_era"
        )


def _year_bucket(year_col: str) -> Column:
    return shiftright(year_col, _YEAR_BUCKET_BITS)
