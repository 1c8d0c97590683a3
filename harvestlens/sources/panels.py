"""Read the panel from any supported storage format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from harvestlens.operators.ordering import with_position
from harvestlens.schema import SHEET_ROW_ID
from harvestlens.sources.csv_files import read_sheet_csv
from harvestlens.sources.stored_panel import StoredPanel
from harvestlens.workspace import materialize


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet panel, a stored panel, ingested workbooks, or a `.csv` with workbook headers.

    If the source has no `record_id`, one is generated that preserves row order within each file.
    """
    if path.lower().endswith(".csv"):
        return materialize(
            read_sheet_csv(spark, path).withColumn(
                "record_id", monotonically_increasing_id()
            )
        )
    if (stored_panel := StoredPanel(spark, path)).exists():
        return stored_panel.rows()
    df = spark.read.parquet(path)
    return (
        df
        if "record_id" in df.columns
        else with_position(df, SHEET_ROW_ID, "record_id")
    )
