"""Tests for GeoJSON boundary ingestion. All documents are synthetic, including the deliberately malformed ones."""

import json

from harvestlens.plans.ingest_jobs import ingest_boundaries
from tests.building import collect_sorted_tuples

RING = [[0, 0], [1e-7, -0.5, 12], [-1, 1], [0, 0]]
POLYGON = {"type": "Polygon", "coordinates": [RING, RING]}
MULTIPOLYGON = {"coordinates": [[RING], [RING, RING]], "type": "MultiPolygon"}
COLLECTION = {
    "features": [
        {"properties": {"ADM1_EN": ' Ψ "a"\n', "Shape_Area": 1.5}, "geometry": POLYGON},
        {"properties": None, "geometry": MULTIPOLYGON},
        None,
        {"properties": {"ADM1_EN": "", "adm1_en": "other"}, "geometry": None},
    ]
}
COLLECTION_JSON = json.dumps(COLLECTION)
VALID_GEOJSON = [
    COLLECTION_JSON,
    json.dumps(COLLECTION, indent=2, ensure_ascii=False) + "\n",
    '{"features": []}',
]
INVALID_GEOJSON = [
    COLLECTION_JSON[:-1],
    COLLECTION_JSON[:-2],
    COLLECTION_JSON + " x",
    f"{COLLECTION_JSON},{COLLECTION_JSON}",
    f"[{COLLECTION_JSON}]",
    "{'features': []}",
    '{"features": 3}',
    "{}",
    "",
]


def test_loads_valid_geojson_and_quarantines_invalid_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for index, text in enumerate(VALID_GEOJSON + INVALID_GEOJSON):
        (tmp_path / "in" / f"{index}.geojson").write_text(text, encoding="utf-8")
    (tmp_path / "in" / "99.geojson").write_bytes(b"\xff\xfe")

    boundaries = collect_sorted_tuples(
        ingest_boundaries(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    )

    expected_features = [
        (0, ' Ψ "a"\n', "Polygon", POLYGON["coordinates"], 8),
        (1, None, "MultiPolygon", MULTIPOLYGON["coordinates"], 12),
        (2, None, None, None, 0),
        (3, "", None, None, 0),
    ]
    parsed_rows = [
        (*row[:4], row[4] and json.loads(row[4]), row[5]) for row in boundaries
    ]
    assert parsed_rows == [
        (file_id, *feature) for file_id in (0, 1) for feature in expected_features
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/boundary_files"))
    assert collect_sorted_tuples(quarantined_df, "boundary_file_id") == [
        (n,)
        for n in (*range(len(VALID_GEOJSON), len(VALID_GEOJSON + INVALID_GEOJSON)), 99)
    ]
