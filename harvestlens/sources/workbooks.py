"""Parse harvest statistics from Excel workbooks.

Python tasks only extract each file's cells as strings. Casting, counting and quarantining are Spark
expressions over those strings, so the same logic applies to a directory, a table of uploads or a stream.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from harvestlens.functions.numeric import parse_number
from harvestlens.operators.cleaning import HAS_FULL_KEY, coerce_panel
from harvestlens.schema import (
    MEASURES,
    SHEET_COLUMNS,
    SHEET_HEADERS,
    SHEET_ROW_ID,
    WORKBOOKS_SCHEMA,
    require_schema,
)
from harvestlens.sources.xlsx import READ_ERRORS, iter_first_sheet_rows

_RAW_SHEET_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "status": pa.string(),
        "missing_columns": pa.list_(pa.string()),
        "detail": pa.string(),
        "row_no": pa.int32(),
        **dict.fromkeys(SHEET_COLUMNS, pa.string()),
    }
)
_ROWS_PER_BATCH = 10_000


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse each file into one `status` row plus one row of raw strings per data row."""
    require_schema(files_df, WORKBOOKS_SCHEMA, "the workbooks")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_records = (
            [value.as_py() for value in file]
            for batch in batches
            for file in zip(*batch.columns)
        )
        for rows in batched(
            (row for file in file_records for row in _parse_workbook(*file)),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(rows, _RAW_SHEET_SCHEMA)

    return files_df.select(*WORKBOOKS_SCHEMA.names).mapInArrow(
        parse_batches, from_arrow_schema(_RAW_SHEET_SCHEMA)
    )


def _parse_workbook(file_id: int, file_name: str, content: bytes | None) -> list[dict]:
    """Parse one workbook, buffering its rows so that a truncated file produces no partial data."""
    status_row = {
        "file_id": file_id,
        "file_name": file_name,
        "status": "ok",
        "missing_columns": [],
    }
    column_positions: dict[str, int] = {}
    rows = []
    try:
        for row_no, cells in iter_first_sheet_rows(content or b""):
            if row_no == 1:
                for position, cell in sorted(cells.items()):
                    if column := SHEET_HEADERS.get(cell.text.strip()):
                        column_positions.setdefault(column, position)
            elif cells_by_column := {
                column: cells[position]
                for column, position in column_positions.items()
                if position in cells
            }:
                # Keep the text of error cells in measure columns so they are counted as unparsed numbers.
                values = {
                    column: cell.text
                    for column, cell in cells_by_column.items()
                    if column in MEASURES or not cell.is_error
                }
                rows.append({"file_id": file_id, "row_no": row_no, **values})
    except READ_ERRORS as error:
        return [status_row | {"status": "unreadable", "detail": repr(error)}]
    if missing_columns := sorted(set(SHEET_COLUMNS) - set(column_positions)):
        return [
            status_row
            | {"status": "missing_header", "missing_columns": missing_columns}
        ]
    return [status_row, *rows]


def extract_typed_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed panel rows from all valid files, keyed by `file_id` and `row_no`."""
    return coerce_panel(
        parsed_df.where("row_no IS NOT NULL").selectExpr(*SHEET_ROW_ID, *SHEET_COLUMNS)
    )


def get_invalid_workbooks(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("status <> 'ok'").select(
        "file_id", "file_name", "status", "missing_columns", "detail"
    )


def build_audit_report(parsed_df: DataFrame) -> DataFrame:
    """Report each file's load status and its counts of data rows, incomplete keys and unparsed cells."""
    unparsed_count = sum(
        (isnotnull(measure) & isnull(parse_number(measure))).cast("int")
        for measure in MEASURES
    )
    return (
        coerce_panel(parsed_df.withColumn("unparsed", unparsed_count))
        .groupBy("file_id")
        .agg(
            expr("max(status) AS status"),
            expr("max(missing_columns) AS missing_columns"),
            expr("count(row_no) AS data_rows"),
            expr(
                f"count_if(row_no IS NOT NULL AND NOT ({HAS_FULL_KEY})) AS rows_without_key"
            ),
            expr("sum(unparsed) AS unparsed_cells"),
        )
    )
