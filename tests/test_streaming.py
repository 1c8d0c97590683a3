"""Test streaming jobs with randomly ordered input split across two files and one failure injected after a batch write."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from harvestlens.queries import sql
from harvestlens.schema import WORKBOOKS_SCHEMA
from harvestlens.sources import workbooks
from harvestlens.sources.tables import read_table
from harvestlens.streaming import feeds, jobs, update_log
from harvestlens.streaming.shards import RegionShards
from tests.building import collect_sorted_tuples
from tests.comparing import run_sql


@pytest.fixture
def deliver(spark, data_dir, tmp_path, monkeypatch):
    def start_and_fail(stream_df, process_batch, *args):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was committed")

        return feeds.start(stream_df, process_batch_and_fail, *args)

    def run_stream(table_name, schema, start_job, overlap=0):
        arrow_table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
        arrow_table, midpoint = (
            arrow_table.take(np.random.default_rng(0).permutation(len(arrow_table))),
            len(arrow_table) // 2,
        )
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        pq.write_table(arrow_table[:midpoint], input_dir / "first.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(jobs, "start", start_and_fail)
            start_job(
                feeds.read_parquet_stream(spark, str(input_dir), schema)
            ).awaitTermination()
        pq.write_table(arrow_table[midpoint - overlap :], input_dir / "second.parquet")
        for _ in range(2):
            start_job(
                feeds.read_parquet_stream(spark, str(input_dir), schema)
            ).awaitTermination()

    return run_stream


def run_reference_query(name, data_dir):
    return run_sql(sql.load_statements()[name], data_dir)


def test_workbooks_are_ingested_exactly_once(spark, data_dir, tmp_path, deliver):
    deliver(
        "workbooks",
        WORKBOOKS_SCHEMA,
        lambda stream_df: jobs.ingest_workbooks(stream_df, str(tmp_path)),
    )
    parsed_df = workbooks.parse_workbooks(read_table(spark, data_dir, "workbooks"))
    assert collect_sorted_tuples(
        feeds.read_batches(spark, f"{tmp_path}/panel")
    ) == collect_sorted_tuples(workbooks.extract_typed_rows(parsed_df))
    quarantined_df = feeds.read_batches(spark, f"{tmp_path}/quarantine/files")
    assert (
        collect_sorted_tuples(quarantined_df)
        == collect_sorted_tuples(workbooks.get_invalid_workbooks(parsed_df))
        != []
    )


def test_batch_reads_only_shards_for_its_regions(spark):
    df = spark.range(1000).selectExpr("string(id % 100) AS region_name", "id")
    shards = RegionShards(df, 20)
    batch_df = df.filter("region_name IN ('7', '8')")
    assert set(collect_sorted_tuples(batch_df)) <= set(
        collect_sorted_tuples(shards.covering(batch_df))
    )
    assert shards.covering(batch_df).count() < 300
    assert shards.covering(df.limit(0)).isEmpty()


def test_update_log_compacts_and_deletes_only_its_own_batches(
    spark, tmp_path, monkeypatch
):
    def append_batches(log, *batch_ids):
        for batch_id in batch_ids:
            log.append(
                spark.range(batch_id, batch_id + 2).selectExpr(
                    "id", f"{batch_id} AS written_by"
                ),
                batch_id,
            )

    monkeypatch.setattr(update_log, "SNAPSHOT_EVERY", 2)
    append_batches(update_log.UpdateLog(spark, str(tmp_path), "id"), 0)
    resumed_log = update_log.UpdateLog(spark, str(tmp_path), "id")
    append_batches(resumed_log, 0, 1, 2, 2, 3, 4, 5, 6, 7)
    assert collect_sorted_tuples(resumed_log.rows()) == [
        (key, min(key, 7)) for key in range(9)
    ]
    assert {Path(file).parent.name for file in resumed_log.rows().inputFiles()} == {
        "batch_id=6",
        "batch_id=7",
    }
    assert {batch_dir.name for batch_dir in tmp_path.iterdir()} == {
        f"batch_id={number}" for number in (0, 4, 5, 6, 7)
    }
