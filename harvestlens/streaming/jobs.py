"""Streaming jobs. Each takes a stream and an output directory and returns the running query.

A job restarted on the same directory resumes from its checkpoint without losing or duplicating rows.
No job sets a watermark, because reports can arrive years late and must still be processed. `every` is
the trigger interval; see `feeds.start`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from harvestlens.models.ensemble import Ensemble
from harvestlens.operators.features import compute_regional_baselines
from harvestlens.operators.nearest_year import prepare_match_candidates
from harvestlens.operators.requests import accepted, screen_scenarios
from harvestlens.operators.revisions import (
    compute_alert_baselines,
    extract_harvest_reports,
    detect_shortfalls,
)
from harvestlens.plans.feature_sets import History, prepare_reported_rows
from harvestlens.plans.serving_jobs import scenario_answers
from harvestlens.schema import SCENARIO_REQUESTS_SCHEMA
from harvestlens.sources import workbooks
from harvestlens.sources.folders import entries, list_files, load_files
from harvestlens.sources.stored_panel import COMPACTION_THRESHOLD, StoredPanel
from harvestlens.streaming.feeds import (
    deduplicate_stream,
    start,
    create_trigger_stream,
    write_batch,
)
from harvestlens.streaming.shards import RegionShards
from harvestlens.streaming.update_log import UpdateLog
from harvestlens.workspace import run_concurrently, materialize


def ingest_workbooks(
    uploads: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the typed rows of uploaded workbooks to `panel`, and invalid files to `quarantine/files`."""
    return start(
        uploads,
        partial(_append_workbooks, output_dir),
        f"{output_dir}/progress/panel",
        every,
    )


def ingest_workbook_folder(
    spark: SparkSession, inbox: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Like `ingest_workbooks`, but poll `inbox` recursively. Processed file names are logged in `seen_files`."""
    seen_files_path = f"{output_dir}/seen_files"

    def ingest_new_files(_trigger_df: DataFrame, batch_id: int) -> None:
        file_names_df = list_files(spark, inbox)
        if entries(spark, seen_files_path):
            seen_files_df = spark.read.schema(
                "file_name string, batch_id bigint"
            ).parquet(seen_files_path)
            file_names_df = file_names_df.join(
                seen_files_df.filter(f"batch_id < {batch_id}"), "file_name", "left_anti"
            )
        if not (new_files_df := materialize(file_names_df)).isEmpty():
            _append_workbooks(
                output_dir, load_files(new_files_df, inbox, "xlsx"), batch_id
            )
            write_batch(new_files_df, seen_files_path, batch_id)

    return start(
        create_trigger_stream(spark),
        ingest_new_files,
        f"{output_dir}/progress/folder",
        every,
    )


def _append_workbooks(output_dir: str, files: DataFrame, batch_id: int) -> None:
    parsed_df = materialize(workbooks.parse_workbooks(files))
    run_concurrently(
        files.sparkSession,
        lambda: write_batch(
            workbooks.extract_typed_rows(parsed_df), f"{output_dir}/panel", batch_id
        ),
        lambda: write_batch(
            workbooks.get_invalid_workbooks(parsed_df),
            f"{output_dir}/quarantine/files",
            batch_id,
        ),
    )


def merge_revisions(
    revisions: DataFrame, stored_panel: StoredPanel, every: str | None = None
) -> StreamingQuery:
    """Merge revisions into the stored panel, handling late, duplicate and out-of-order arrivals."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        stored_panel.apply(batch_df)
        stored_panel.compact(COMPACTION_THRESHOLD)

    return start(revisions, merge_batch, f"{stored_panel.path}/progress", every)


def track_baselines(
    reports: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each region's yield baseline and risk thresholds. Read them with `read_current_baselines`.

    The state holds a few numbers per region, and each batch writes only the regions that changed.
    """
    baseline_log = _get_baseline_log(reports.sparkSession, output_dir)
    return start(
        compute_regional_baselines(prepare_reported_rows(reports)),
        baseline_log.append,
        f"{output_dir}/progress/baselines",
        every,
    )


def read_current_baselines(spark: SparkSession, output_dir: str) -> DataFrame:
    return _get_baseline_log(spark, output_dir).rows()


def _get_baseline_log(spark: SparkSession, output_dir: str) -> UpdateLog:
    return UpdateLog(spark, f"{output_dir}/baselines", "region_name")


def alert_shortfalls(
    revisions: DataFrame, panel: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append to `alerts` each distinct revision whose yield is well below its region's baseline in `panel`."""
    baselines = compute_alert_baselines(panel)

    def write_alerts(reports_df: DataFrame, batch_id: int) -> None:
        write_batch(
            detect_shortfalls(materialize(reports_df), baselines),
            f"{output_dir}/alerts",
            batch_id,
        )

    return start(
        deduplicate_stream(extract_harvest_reports(revisions)),
        write_alerts,
        f"{output_dir}/progress/alerts",
        every,
    )


def answer_scenarios(
    requests: DataFrame,
    history: History,
    boosted_model: Ensemble,
    forest_model: Ensemble,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score each request and append the result to `answers`, dropping duplicates however late they arrive.

    The deduplicated requests are logged in the `requests` table.
    """
    spark = requests.sparkSession
    shards = RegionShards(*prepare_match_candidates(history.rows))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in the stream's session, so read the batch back in the caller's session.
        batch_path = write_batch(batch_df, f"{output_dir}/requests", batch_id)
        screened_df = screen_scenarios(
            spark.read.schema(SCENARIO_REQUESTS_SCHEMA).parquet(batch_path),
            history.codes,
        )
        candidates_df = shards.covering(accepted(screened_df))
        write_batch(
            scenario_answers(screened_df, candidates_df, boosted_model, forest_model),
            f"{output_dir}/answers",
            batch_id,
        )

    deduplicated_df = deduplicate_stream(
        requests.select(*SCENARIO_REQUESTS_SCHEMA.names)
    )
    return start(deduplicated_df, score_batch, f"{output_dir}/progress/answers", every)
