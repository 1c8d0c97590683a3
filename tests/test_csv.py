import pytest
from hypothesis import strategies as st

from harvestlens.schema import SHEET_COLUMNS, build_schema
from harvestlens.sources.panels import read_panel
from tests.awkward_rows import EDGE_CASE_NAMES
from tests.building import table

SCHEMA = build_schema("region_name", "area_ha", "crop_type", "record_id")
TEXT_STRATEGY = (
    st.none()
    | st.sampled_from(EDGE_CASE_NAMES)
    | st.text("\",\\\n\r\t #'a\x00\ufeff")
    | st.text()
)


def test_reads_workbook_csv_export_as_panel(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_bytes(
        b" crop type ,Region,Year,Yeild (kg/ha),Production(kg),Area cultivated(Ha),Yield (kg/ha),No.\r\n"
        b'Teff,A ,2004, 12 ,"1,200",1e3,99,1\r\n'
        b"Oats,,2004/05,,,,,2\r\n"
    )
    rows = (
        read_panel(spark, str(csv_path))
        .orderBy("record_id")
        .select(*SHEET_COLUMNS)
        .collect()
    )
    assert list(map(tuple, rows)) == [
        ("A ", "Teff", 2004, 1000.0, None, 12.0),
        (None, "Oats", None, None, None, None),
    ]
