"""Builders for small test inputs: tables, workbooks and models."""

import io
from collections.abc import Iterable, Sequence
from xml.sax.saxutils import escape
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from harvestlens.models.ensemble import LEAF, Ensemble, Tree

HEADERS = [
    "Region",
    "crop type",
    "Year",
    "Area cultivated(Ha)",
    "Production(kg)",
    "Yield (kg/ha)",
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(parsed_schema, rows), parsed_schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    selected_cols = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*selected_cols).orderBy(*selected_cols).collect()
    ]


class RawCell(str):
    """Raw XML for a cell's attributes and content, written without escaping."""


def make_sheet(rows: dict[int, Sequence]) -> str:
    """Build worksheet XML from a mapping of row numbers to cell values. None values are omitted."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, row: Sequence) -> str:
        cells = (
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip("ABCDEFGHIJ", row)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    row_elements = (render_row(row_number, row) for row_number, row in rows.items())
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def make_workbook(first_sheet_xml: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml, so tab order differs from file order."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": make_sheet(
            {1: HEADERS, 2: ["Wrong tab", "Teff", 2000, 1, 1, 1]}
        ),
        "xl/worksheets/sheet2.xml": first_sheet_xml,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_simple_workbook(rows: Iterable[Sequence]) -> bytes:
    return make_workbook(make_sheet(dict(enumerate([HEADERS, *rows], 1))))


def make_random_model(
    seed: int,
    features: Sequence[str],
    num_trees: int,
    max_depth: int,
    split_probability: float,
) -> Ensemble:
    """Build a random ensemble with integer thresholds from 0 to 4. A path may split on the same feature repeatedly."""
    rng = np.random.default_rng(seed)

    def make_random_tree() -> Tree:
        tree = Tree([], [], [], [])
        covers = [1000.0]
        depths = [0]
        for node, depth in enumerate(depths):
            is_split = depth < max_depth and rng.random() < split_probability
            tree.feature.append(int(rng.integers(len(features))) if is_split else LEAF)
            tree.threshold.append(float(rng.integers(5)))
            tree.left.append(len(depths) if is_split else node)
            tree.right.append(len(depths) + 1 if is_split else node)
            if is_split:
                left_fraction = rng.uniform(0.05, 0.95)
                covers += [
                    covers[node] * left_fraction,
                    covers[node] * (1 - left_fraction),
                ]
                depths += [depth + 1, depth + 1]
        tree.cover = np.array(covers)
        tree.scores = (
            rng.normal(size=(len(covers), 3)) * np.equal(tree.feature, LEAF)[:, None]
        )
        return tree

    return Ensemble(
        "random", tuple(features), tuple(make_random_tree() for _ in range(num_trees))
    )
