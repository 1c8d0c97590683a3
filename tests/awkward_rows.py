"""Synthetic rows covering edge cases that are missing from the standard test tables."""

import json
from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_NAMES = [
    "",
    " ",
    " padded ",
    'a "quoted", name',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#hash",
    "null",
    "ﬀ",
    "🌾",
    "\xe9",
    "e\u0301",
]

_NOON, _EVENING = (datetime(2024, 1, 1, hour, tzinfo=UTC) for hour in (12, 18))

_HARVESTS = [
    *(
        (name, "Teff", 2001 + i, 5.0, 500.0 + i, 100.0 + i)
        for i, name in enumerate(EDGE_CASE_NAMES)
    ),
    *(("Constant", "Oats", year, 1.0, 0.1, 0.1) for year in range(2004, 2011)),
    *(
        ("No area", "Oats", year, None, 900.0, year % 7 * 31.0)
        for year in range(2004, 2011)
    ),
    *(
        ("Crowded", "Teff", 2010, i % 9 or None, i * 7.0, i % 13 * 11.0)
        for i in range(400)
    ),
    ("Barren", "Teff", 2005, 3.0, 0.0, 0.0),
    ("Barren", "Oats", 2005, nan, -0.0, 0.0),
    ("Cancelling", "Teff", 2005, 2.0, -99.0, -1.0),
    ("Cancelling", "Oats", 2005, 2.0, 99.0, 1.0),
    ("From zero", "", 2000, 0.0, 10.0, 0.0),
    ("From zero", "", 2002, 4.0, 10.0, 0.0),
    ("From zero", "", 2003, -inf, inf, 5.0),
    ("Latecomer", "Teff", 2022, 1.0, 7.0, 7.0),
    (None, None, None, None, None, None),
    ("Undated", "Teff", None, 1.0, 1.0, 1.0),
]
_REQUESTS = [
    *((name, "Oats", 2015) for name in EDGE_CASE_NAMES),
    *(
        ("From zero", crop, year)
        for crop in ("", "Teff")
        for year in (-(2**31), 2001, 2**31 - 1)
    ),
    *[("Crowded", "Teff", 2010)] * 200,
    ("Barren", "Teff", 2005),
    ("Constant", None, 2005),
    ("Constant", "Oats", None),
    (None, None, 1900),
]
_SQUARE = {
    "type": "Polygon",
    "coordinates": [[[0.5, 0.5], [1.5, 0.5], [1.5, 1.5], [0.5, 0.5]]],
}
_OUTLINES = [
    {"properties": {"ADM1_EN": name}, "geometry": geometry}
    for name in EDGE_CASE_NAMES
    for geometry in (None, _SQUARE)
]

_EXTRA_ROWS_BY_TABLE = {
    "harvests": [(row_id, *row, _NOON) for row_id, row in enumerate(_HARVESTS, -3)],
    "tracked_harvests": [(row_id, *row) for row_id, row in enumerate(_HARVESTS, -3)],
    "harvest_revisions": [
        (1, 0, True, None, None, None, None, None, None, _NOON),
        (2, 0, False, "Constant", "Oats", 2011, 1.0, 1.0, 0.5, _NOON),
        (4, 1, False, "Crowded", "Teff", 2011, 1.0, inf, nan, _NOON),
        (3, 1, True, "Crowded", "Teff", 2011, 1.0, 1.0, 1.0, _EVENING),
        (5, 2, False, None, "Teff", 2011, 1.0, 1.0, 1.0, _NOON),
        *[(6, 999_999, True, None, None, None, None, None, None, _NOON)] * 2,
    ],
    "scenario_requests": [(row_id, *row, _NOON) for row_id, row in enumerate(_REQUESTS)]
    * 2,
    "whatif_requests": [
        (row_id, "Constant", "Teff", year, area, *[fill_value] * 11, _NOON)
        for row_id, (year, area, fill_value) in enumerate(
            [
                (None, None, None),
                (1995, -1.0, 0.0),
                (2003, -inf, nan),
                (2022, -0.0, 1e308),
                (1996, 1.0, -1.0),
            ]
        )
    ]
    * 2,
    "feature_matrix": [
        *((row_id, 1, 1, 2000, *[1.0] * 12, 1) for row_id in range(-5, 5)),
        (2**62, 0, 0, 2000, *[None, nan, inf, -inf] * 3, 2),
        (2**62 + 1, 0, 0, 2000, *[0.0] * 12, 7),
    ],
    "boundary_files": [
        (1, "awkward.geojson", json.dumps({"features": _OUTLINES})),
        (2, "none.geojson", None),
    ],
    "workbooks": [(1, "none.xlsx", _NOON, None)],
    "tree_nodes": [],
}


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    for name, rows in _EXTRA_ROWS_BY_TABLE.items():
        base_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(base_table.column_names, row, strict=True)) for row in rows],
            base_table.schema,
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), target_dir / f"{name}.parquet"
        )
