"""Test workbook parsing and ingestion. All workbooks are synthetic, including the deliberately corrupted ones."""

import pytest
from pyspark.errors import StreamingQueryException

from harvestlens.plans.feature_jobs import label_workbooks
from harvestlens.plans.ingest_jobs import ingest_workbooks
from harvestlens.queries import panel, sql
from harvestlens.schema import WORKBOOKS_SCHEMA
from harvestlens.sources import workbooks
from harvestlens.streaming import feeds, jobs
from tests.building import (
    HEADERS,
    RawCell,
    make_simple_workbook,
    make_sheet,
    table,
    collect_sorted_tuples,
    make_workbook,
)

ERROR_CELL = RawCell('t="e"><f>1/0</f><v>#DIV/0!</v>')
MESSY_WORKBOOK = make_workbook(
    make_sheet(
        {
            1: [
                "Remarks",
                " Yeild (kg/ha) ",
                "Year\t",
                "crop type",
                "Region",
                "Production(kg)",
                "Area cultivated(Ha)",
                "Year",
            ],
            2: [
                "fine",
                RawCell("><f>F2/G2</f><v>5</v>"),
                2004,
                RawCell('t="s"><v>0</v>'),
                " A & B ",
                50,
                " 10 ",
                1111,
            ],
            3: ["only a remark"],
            5: [
                None,
                ERROR_CELL,
                "2004/05",
                "",
                "two\nlines_x000D_",
                "1,200",
                "1.2e+03",
            ],
            6: [
                None,
                "inf",
                2004.5,
                ERROR_CELL,
                17,
                RawCell('t="b"><v>1</v>'),
                RawCell(">"),
            ],
            9: [None, None, "2.005e3"],
        }
    ),
    shared_strings="<si><r><t>Te</t></r><r><rPr><b/></rPr><t>ff</t></r><rPh><t>guide</t></rPh></si>",
)
EXPECTED_MESSY_ROWS = [
    (1, 2, " A & B ", "Teff", 2004, 10.0, 50.0, 5.0),
    (1, 5, "two\nlines\r", None, None, 1200.0, None, None),
    (1, 6, "17", None, None, None, None, None),
    (1, 9, None, None, 2005, None, None, None),
]
VALID_ROW = ["A", "Teff", 2000, 1, 1, 1]
FILES = {
    1: MESSY_WORKBOOK,
    2: make_simple_workbook([]),
    3: make_workbook(make_sheet({1: ["region", *HEADERS[1:5]], 2: VALID_ROW})),
    4: make_workbook(
        make_sheet({1: HEADERS, **dict.fromkeys(range(2, 2000), VALID_ROW)})[:-30]
    ),
    5: MESSY_WORKBOOK[:-40],
    6: b"Region;crop type",
    7: b"",
}


@pytest.fixture(scope="module")
def unpacked(spark):
    return workbooks.parse_workbooks(
        table(
            spark,
            WORKBOOKS_SCHEMA,
            [(file_id, "upload", content) for file_id, content in FILES.items()],
        )
    )


def test_cells_are_cast_by_column_header(unpacked):
    assert (
        collect_sorted_tuples(workbooks.extract_typed_rows(unpacked))
        == EXPECTED_MESSY_ROWS
    )


def test_audit_reports_parse_failures_per_file(unpacked):
    assert collect_sorted_tuples(workbooks.build_audit_report(unpacked)) == [
        (1, "ok", [], 4, 3, 4),
        (2, "ok", [], 0, 0, 0),
        (3, "missing_header", ["region_name", "yield_kgha"], 0, 0, 0),
        *((file_id, "unreadable", [], 0, 0, 0) for file_id in (4, 5, 6, 7)),
    ]


def test_audit_reports_upload_without_content_as_unreadable(spark, data_dir):
    assert collect_sorted_tuples(panel.audit_workbooks(spark, data_dir))[0] == (
        1,
        "unreadable",
        [],
        0,
        0,
        0,
    )


def test_batch_ingestion_loads_directory_and_quarantines_invalid_files(spark, tmp_path):
    upload_dir = tmp_path / "up loads"
    upload_dir.mkdir()
    for file_id, content in FILES.items():
        (upload_dir / f"{file_id}.xlsx").write_bytes(content)
    (upload_dir / "crop + area 100% (é).xlsx").write_bytes(make_simple_workbook([]))

    assert (
        collect_sorted_tuples(
            ingest_workbooks(spark, str(upload_dir), str(tmp_path / "out"))
        )
        == EXPECTED_MESSY_ROWS
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/files"))
    assert collect_sorted_tuples(quarantined_df, "file_name") == [
        (f"{file_id}.xlsx",) for file_id in (3, 4, 5, 6, 7)
    ]


def write_uploads(upload_dir, files):
    for name, content in files.items():
        (upload_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (upload_dir / name).write_bytes(content)


EDGE_CASE_FILE_NAMES = [
    "_b.xlsx",
    ".c.xlsx",
    "north/_far/d.xlsx",
    "day=1/x.xlsx",
    "day=2/x.xlsx",
    "7.xlsx",
    "old/7.xlsx",
]
EDGE_CASE_UPLOADS = {
    name: make_simple_workbook([[name, *VALID_ROW[1:]]])
    for name in EDGE_CASE_FILE_NAMES
}


def assert_each_file_counts_once(spark, output_dir, expected_quarantined):
    loaded_rows = collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/panel"), "region_name", "file_id"
    )
    assert [name for name, _ in loaded_rows] == sorted(EDGE_CASE_FILE_NAMES)
    assert len({file_id for _, file_id in loaded_rows}) == len(EDGE_CASE_FILE_NAMES)
    assert [
        name
        for (name,) in collect_sorted_tuples(
            spark.read.parquet(f"{output_dir}/quarantine/files"), "file_name"
        )
    ] == expected_quarantined


def test_batch_ingestion_discovers_hidden_nested_and_empty_files(spark, tmp_path):
    write_uploads(tmp_path / "in", EDGE_CASE_UPLOADS | {"north/_empty.xlsx": b""})
    ingest_workbooks(spark, str(tmp_path / "in"), str(tmp_path))
    assert_each_file_counts_once(spark, tmp_path, ["north/_empty.xlsx"])


def test_streaming_ingestion_discovers_all_files_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        jobs.ingest_workbook_folder(
            spark, str(tmp_path / "in"), str(tmp_path)
        ).awaitTermination()

    def write_and_fail(df, table_path, batch_id):
        feeds.write_batch(df, table_path, batch_id)
        if table_path.endswith("seen_files"):
            raise RuntimeError("stopped before the batch was committed")

    write_uploads(
        tmp_path / "in", dict(list(EDGE_CASE_UPLOADS.items())[:4]) | {"empty.xlsx": b""}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(jobs, "write_batch", write_and_fail)
        run_stream()
    run_stream()
    write_uploads(tmp_path / "in", EDGE_CASE_UPLOADS | {"north/_empty.xlsx": b""})
    for _ in range(2):
        run_stream()
    assert_each_file_counts_once(spark, tmp_path, ["empty.xlsx", "north/_empty.xlsx"])
