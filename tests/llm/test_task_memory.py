"""Tests for off-heap memory usage during and after task execution."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from harvestlens.llm.frames import MAX_BATCH_BYTES_CONF, limited_batches
from harvestlens.llm.kernels.batches import release_memory_after


@pytest.fixture
def untuned(spark):
    spark.conf.unset(MAX_BATCH_BYTES_CONF)
    yield spark
    spark.conf.unset(MAX_BATCH_BYTES_CONF)


def get_anon_rss_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_arrow_batch_size_is_bounded_for_long_texts(untuned):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    docs_df = untuned.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('plain words ', 1000) AS text"
    )
    batch_sizes = (
        corpus_pipeline.redact_secrets(untuned, docs_df, "")
        .mapInArrow(get_batch_sizes, "rows long, bytes long")
        .collect()
    )
    assert sum(batch.rows for batch in batch_sizes) == 1000
    assert max(batch.bytes for batch in batch_sizes) < 4 << 20


def test_limited_batches_preserves_original_config(untuned):
    with limited_batches(untuned):
        assert MAX_BATCH_BYTES_CONF in untuned.conf.getAll
    assert MAX_BATCH_BYTES_CONF not in untuned.conf.getAll

    untuned.conf.set(MAX_BATCH_BYTES_CONF, "12345678")
    with limited_batches(untuned):
        assert untuned.conf.get(MAX_BATCH_BYTES_CONF) == "12345678"
    assert untuned.conf.get(MAX_BATCH_BYTES_CONF) == "12345678"


def test_releases_memory_after_task_completes():
    retained_buffers = []

    def run_task():
        buffers = [b"x" * size for size in [60_000] * 2000]
        retained_buffers.extend(buffers[::50])
        yield pa.record_batch({"peak_mb": [get_anon_rss_mb()]})

    (batch,) = release_memory_after(run_task())
    assert get_anon_rss_mb() < batch["peak_mb"][0].as_py() - 80
