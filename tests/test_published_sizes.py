"""Tests for the on-disk size of the labeled tables, which are the largest job outputs."""

import gzip
from pathlib import Path
from urllib.parse import unquote, urlparse
from harvestlens.plans.feature_sets import build_history


def test_history_backing_table_is_smaller_than_fully_materialized_history(
    spark, tmp_path
):
    panel_df = spark.range(40_000).selectExpr(
        "id AS record_id",
        "concat('region ', id DIV 200) AS region_name",
        "concat('crop ', id DIV 25 % 8) AS crop_type",
        "int(1996 + id % 25) AS crop_year",
        "(1 + pmod(xxhash64(id, 1), 500000)) / 100 AS area_ha",
        "double(1 + pmod(xxhash64(id, 2), 9000000)) AS production_kg",
        "(1 + pmod(xxhash64(id, 3), 300000)) / 100 AS yield_kgha",
    )
    history_df = build_history(panel_df).rows
    history_df.write.parquet(str(tmp_path / "whole"), compression="zstd")
    materialized_bytes = sum(
        file.stat().st_size for file in (tmp_path / "whole").glob("part-*")
    )
    backing_table_bytes = sum(
        Path(unquote(urlparse(file).path)).stat().st_size
        for file in history_df.inputFiles()
    )
    assert 0 < backing_table_bytes < 0.7 * materialized_bytes
