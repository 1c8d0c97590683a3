"""Label encoding for region and crop names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from harvestlens.operators.lookups import Lookup
from harvestlens.operators.ordering import with_position
from harvestlens.workspace import run_concurrently


def dictionary(df: DataFrame, column: str, code_column: str) -> DataFrame:
    """Return the distinct non-null values of `column`, with zero-based codes assigned in code point order."""
    categories = df.select(column).dropna().distinct()
    return with_position(categories, [column], code_column).selectExpr(
        column, f"int({code_column}) AS {code_column}"
    )


@dataclass(frozen=True)
class NameCodes:
    """Label encodings for regions and crops, stored as lookup tables because region cardinality grows with the data."""

    regions: Lookup
    crops: Lookup

    @classmethod
    def fit(cls, df: DataFrame) -> "NameCodes":
        return cls(
            *run_concurrently(
                df.sparkSession,
                lambda: Lookup(
                    dictionary(df, "region_name", "region_code"), ["region_name"]
                ),
                lambda: Lookup(dictionary(df, "crop_type", "crop_code"), ["crop_type"]),
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "NameCodes":
        """Load the encodings from a table produced by `to_table`."""

        def build_lookup(dimension: str, name_column: str) -> Lookup:
            dimension_df = table.filter(f"dimension = '{dimension}'")
            return Lookup(
                dimension_df.selectExpr(
                    f"category_name AS {name_column}",
                    f"category_code AS {dimension}_code",
                ),
                [name_column],
            )

        return cls(
            build_lookup("region", "region_name"), build_lookup("crop", "crop_type")
        )

    def to_table(self) -> DataFrame:
        """Return both encodings as one table with `dimension`, `category_name` and `category_code` columns."""
        regions = self.regions.table.selectExpr(
            "'region'", "region_name", "region_code"
        )
        crops = self.crops.table.selectExpr("'crop'", "crop_type", "crop_code")
        return regions.union(crops).toDF("dimension", "category_name", "category_code")

    def encode(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add `region_code` and `crop_code`. Unknown names are encoded as null, or fail the job if `strict` is set."""
        encoded_df = self.crops.attach(self.regions.attach(df))
        if not strict:
            return encoded_df
        return encoded_df.withColumns(
            {
                code_column: expr(
                    f"coalesce({code_column}, raise_error(concat_ws(' ', 'unknown {name_column}', {name_column})))"
                )
                for name_column, code_column in (
                    ("region_name", "region_code"),
                    ("crop_type", "crop_code"),
                )
            }
        )
