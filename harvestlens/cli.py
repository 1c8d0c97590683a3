"""Command-line interface for the jobs: `python -m harvestlens <command> --help`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from harvestlens.models.ensemble import load_models
from harvestlens.plans import (
    feature_jobs,
    forecast_job,
    ingest_jobs,
    inspection_jobs,
    report_jobs,
    serving_jobs,
    training_jobs,
)
from harvestlens.plans.feature_sets import build_history
from harvestlens.plans.publication import Inspection, Publication
from harvestlens.queries.catalog import QUERIES
from harvestlens.schema import PANEL_SCHEMA, REVISIONS_SCHEMA, SCENARIO_REQUESTS_SCHEMA
from harvestlens.session import build_session
from harvestlens.sources.panels import read_panel
from harvestlens.sources.stored_panel import StoredPanel
from harvestlens.sources.tables import write_table
from harvestlens.streaming import jobs as streams
from harvestlens.streaming.feeds import read_parquet_stream

_OPTIONS = {
    "output": {"help": "folder below which the results are written"},
    "workbooks": {"help": "folder of .xlsx files"},
    "boundaries": {"help": "folder of GeoJSON files"},
    "outlines": {"help": "table that ingest-boundaries wrote"},
    "panel": {
        "help": "harvest records: a Parquet table, a stored panel, ingested workbooks or a .csv"
    },
    "revisions": {"help": "Parquet table of revisions"},
    "requests": {"help": "Parquet table of requests"},
    "models": {
        "help": "folder that train wrote or, together with --panel, a Parquet table of tree nodes"
    },
    "year": {"type": int, "help": "year to report on (default: the latest)"},
    "position": {"type": int, "help": "number of the test row, from 0"},
    "inbox": {"help": "folder in which new files arrive"},
    "every": {
        "help": "interval such as '1 minute' (default: handle what has arrived, then end)"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder of the standard Parquet tables"},
}


def ingest_workbooks(spark: SparkSession, workbooks: str, output: str) -> None:
    """Load a folder of workbooks into one typed panel."""
    ingest_jobs.ingest_workbooks(spark, workbooks, output)


def ingest_boundaries(spark: SparkSession, boundaries: str, output: str) -> None:
    """Load a folder of GeoJSON files into one table of region boundaries."""
    ingest_jobs.ingest_boundaries(spark, boundaries, output)


def label_workbooks(spark: SparkSession, workbooks: str, output: str) -> None:
    """Convert a folder of workbooks to the labeled 30-feature CSV."""
    feature_jobs.label_workbooks(spark, workbooks, output)


def merge(spark: SparkSession, panel: str, revisions: str, output: str) -> None:
    """Merge updates, inserts and deletes into the stored panel."""
    ingest_jobs.merge_revisions(
        read_panel(spark, panel), spark.read.parquet(revisions), output
    )


def features(spark: SparkSession, panel: str, output: str) -> None:
    """Publish the labeled 30-feature table."""
    feature_jobs.publish_extended_features(read_panel(spark, panel), output)


def history(spark: SparkSession, panel: str, output: str) -> None:
    """Publish the labeled 15-feature history."""
    feature_jobs.publish_history(read_panel(spark, panel), output)


def drought_history(spark: SparkSession, panel: str, output: str) -> None:
    """Publish the labeled 15-feature history, including zero-production years."""
    feature_jobs.publish_drought_history(read_panel(spark, panel), output)


def train(spark: SparkSession, panel: str, output: str) -> None:
    """Train and evaluate both models, and publish the serving artifacts."""
    training_jobs.train_and_publish(read_panel(spark, panel), output).show()


def forecast(spark: SparkSession, panel: str, output: str) -> None:
    """Predict each series' risk one season ahead."""
    forecast_job.forecast_next_season(read_panel(spark, panel), output)


def answer(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    panel: str | None = None,
) -> None:
    """Score (region, crop, year) requests with both models."""
    artifacts = _load_publication(spark, models, panel)
    serving_jobs.answer_scenarios(
        spark.read.parquet(requests),
        artifacts.history,
        artifacts.boosted,
        artifacts.forest,
        output,
    )


def explain(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    panel: str | None = None,
) -> None:
    """Explain the predicted class for each (region, crop, year) request."""
    artifacts = _load_publication(spark, models, panel)
    serving_jobs.explain_scenarios(
        spark.read.parquet(requests), artifacts.history, artifacts.boosted, output
    )


def verdicts(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    panel: str | None = None,
) -> None:
    """Publish each model's prediction for (region, crop, year) requests as a label, color and marker."""
    artifacts = _load_publication(spark, models, panel)
    serving_jobs.publish_verdicts(
        spark.read.parquet(requests),
        artifacts.history,
        artifacts.boosted,
        artifacts.forest,
        output,
    )


def explain_test_rows(spark: SparkSession, models: str, output: str) -> None:
    """Explain the trained boosted model's prediction for each test row."""
    inspection_jobs.explain_test_rows(Inspection.load(spark, models), output)


def show_test_row(spark: SparkSession, models: str, position: int) -> None:
    """Show the explanation for one test row."""
    inspection_jobs.explain_test_row(Inspection.load(spark, models), position).show(
        truncate=False
    )


def whatif(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    panel: str | None = None,
) -> None:
    """Score what-if requests with manually specified feature values."""
    artifacts = _load_publication(spark, models, panel, store_history=False)
    serving_jobs.answer_whatifs(
        spark.read.parquet(requests),
        artifacts.history,
        artifacts.boosted,
        output,
        artifacts.defaults,
    )


def risk_map(
    spark: SparkSession, models: str, output: str, panel: str | None = None
) -> None:
    """Publish each region's mean predicted risk over the full history."""
    artifacts = _load_publication(spark, models, panel)
    report_jobs.publish_risk_map(artifacts.history, artifacts.boosted, output)


def grid(
    spark: SparkSession, models: str, output: str, panel: str | None = None
) -> None:
    """Predict risk for every combination of region, crop and year."""
    artifacts = _load_publication(spark, models, panel)
    report_jobs.publish_grid(
        artifacts.history, artifacts.boosted, artifacts.forest, output
    )


def report(
    spark: SparkSession,
    models: str,
    outlines: str,
    output: str,
    panel: str | None = None,
    year: int | None = None,
) -> None:
    """Publish one year's ranking, crop matrix, high-risk list and map layer."""
    artifacts = _load_publication(spark, models, panel)
    report_jobs.publish_yearly_report(
        artifacts.history, artifacts.boosted, spark.read.parquet(outlines), output, year
    )


def watch_workbooks(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> None:
    """Ingest workbooks as they are uploaded."""
    streams.ingest_workbook_folder(spark, inbox, output, every).awaitTermination()


def watch_revisions(
    spark: SparkSession, inbox: str, panel: str, output: str, every: str | None = None
) -> None:
    """Merge a stream of revisions into the stored panel."""
    stored_panel = StoredPanel.open_or_create(
        read_panel(spark, panel), f"{output}/stored_panel"
    )
    streams.merge_revisions(
        read_parquet_stream(spark, inbox, REVISIONS_SCHEMA), stored_panel, every
    ).awaitTermination()


def watch_baselines(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> None:
    """Update the regional yield baselines from a stream of harvest reports."""
    streams.track_baselines(
        read_parquet_stream(spark, inbox, PANEL_SCHEMA), output, every
    ).awaitTermination()


def watch_shortfalls(
    spark: SparkSession, inbox: str, panel: str, output: str, every: str | None = None
) -> None:
    """Raise alerts for incoming revisions whose yield is well below the regional baseline."""
    revisions = read_parquet_stream(spark, inbox, REVISIONS_SCHEMA)
    streams.alert_shortfalls(
        revisions, read_panel(spark, panel), output, every
    ).awaitTermination()


def watch_requests(
    spark: SparkSession,
    inbox: str,
    models: str,
    output: str,
    panel: str | None = None,
    every: str | None = None,
) -> None:
    """Score a stream of (region, crop, year) requests."""
    artifacts = _load_publication(spark, models, panel)
    requests = read_parquet_stream(spark, inbox, SCENARIO_REQUESTS_SCHEMA)
    streams.answer_scenarios(
        requests, artifacts.history, artifacts.boosted, artifacts.forest, output, every
    ).awaitTermination()


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query and write the result, or show its first rows if --output is omitted."""
    result = QUERIES[name](spark, data)
    if output:
        write_table(result, f"{output}/{name}")
    else:
        result.show()


def _load_publication(
    spark: SparkSession, models: str, panel: str | None, store_history: bool = True
) -> Publication:
    if panel is None:
        return Publication.load(spark, models, store_history)
    return Publication(
        build_history(read_panel(spark, panel)),
        *load_models(spark.read.parquet(models)),
    )


COMMANDS: tuple[Callable[..., None], ...] = (
    *(
        ingest_workbooks,
        ingest_boundaries,
        label_workbooks,
        merge,
        features,
        history,
        train,
        forecast,
    ),
    *(drought_history, explain_test_rows, show_test_row),
    *(answer, verdicts, explain, whatif, risk_map, grid, report, query),
    *(
        watch_workbooks,
        watch_revisions,
        watch_baselines,
        watch_shortfalls,
        watch_requests,
    ),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Its options are derived from its function's parameters; those without a default are required."""
    parser = argparse.ArgumentParser(
        prog="harvestlens", description="Crop-yield risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            subparser.add_argument(
                f"--{name}",
                required=parameter.default is parameter.empty,
                **_OPTIONS[name],
            )
    args = vars(parser.parse_args(argv))
    args.pop("command")(build_session(), **args)
