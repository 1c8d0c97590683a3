"""Read the cells of an XLSX workbook's first sheet as text."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

# Exceptions that can be raised when reading a truncated, corrupt, encrypted or non-XLSX file.
READ_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)

_ESCAPED_CONTROL = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class Cell(NamedTuple):
    text: str
    is_error: bool


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and its non-empty cells, keyed by column number. Formulas use their cached value."""
    with ZipFile(io.BytesIO(content)) as archive:
        (workbook_path,) = (
            target
            for rel_type, target in _read_relationships(archive, "").values()
            if rel_type == "officeDocument"
        )
        relationships = _read_relationships(archive, workbook_path)
        first_sheet = fromstring(archive.read(workbook_path)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        shared_strings = [
            _parse_rich_text(item)
            for rel_type, target in relationships.values()
            if rel_type == "sharedStrings"
            for item in _iter_elements(archive, target, "}si")
        ]
        row_no = 0
        for row in _iter_elements(archive, relationships[rel_id][1], "}row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"no sheet has a row {row_no}")
            yield row_no, dict(_iter_cells(row, shared_strings))


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each of a part's relationships, keyed by relationship ID."""
    part_dir, part_name = posixpath.split(part_path)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(part_dir, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in fromstring(
            archive.read(posixpath.join(part_dir, "_rels", f"{part_name}.rels"))
        )
    }


def _iter_elements(
    archive: ZipFile, part_path: str, tag_suffix: str
) -> Iterator[Element]:
    """Stream the elements whose tag ends with `tag_suffix`, without loading the whole document into memory."""
    with archive.open(part_path) as document:
        for _, element in iterparse(document):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _iter_cells(row: Element, shared_strings: list[str]) -> Iterator[tuple[int, Cell]]:
    namespace = row.tag.removesuffix("row")
    column_no = 0
    for cell in row.findall(f"{namespace}c"):
        column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
        cell_type = cell.get("t")
        text = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            text = "".join(map(_parse_rich_text, cell.findall(f"{namespace}is")))
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "b" and text:
            text = "FALSE" if text == "0" else "TRUE"
        if text:
            yield column_no, Cell(text, cell_type == "e")


def _parse_column_number(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = 26 * column_no + ord(letter) - ord("A") + 1
    return column_no


def _parse_rich_text(item: Element) -> str:
    """Concatenate a string item's text runs, excluding phonetic runs."""
    runs = (
        run for child in item if not child.tag.endswith("}rPh") for run in child.iter()
    )
    text = "".join(run.text or "" for run in runs if run.tag.endswith("}t"))
    return _ESCAPED_CONTROL.sub(lambda match: chr(int(match[1], 16)), text)
