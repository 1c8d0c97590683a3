"""Merge revisions (corrections, new records and withdrawals) into the panel.

A record's state depends only on its latest version. Merging is therefore order-independent and
idempotent, provided that withdrawn records are retained as tombstones.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, isnotnull, lit, when

from harvestlens.functions.risk import risk_label
from harvestlens.operators import cleaning, features
from harvestlens.operators.lookups import Lookup
from harvestlens.operators.ordering import top_n_per_key
from harvestlens.operators.regional_panel import RegionalPanel
from harvestlens.schema import PANEL_SCHEMA, PANEL_KEY, REVISIONS_SCHEMA, require_schema
from harvestlens.workspace import materialize_table


def to_initial_versions(panel: DataFrame) -> DataFrame:
    """Convert panel records to initial versions, which any revision supersedes."""
    require_schema(panel, PANEL_SCHEMA, "the panel")
    initial_df = panel.selectExpr(
        *PANEL_SCHEMA.names,
        "bigint(NULL) AS revision_id",
        "false AS withdrawn",
        "timestamp(NULL) AS revised_at",
    )
    return cleaning.nullify_non_finite(initial_df).selectExpr(*REVISIONS_SCHEMA.names)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record by `revised_at`, breaking ties by highest `revision_id`."""
    require_schema(versions, REVISIONS_SCHEMA, "the revisions")
    cleaned_df = cleaning.nullify_non_finite(
        versions.selectExpr(*REVISIONS_SCHEMA.names)
    )
    return top_n_per_key(
        cleaned_df, ["record_id"], [desc("revised_at"), desc("revision_id")]
    )


def upsert_versions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert `revisions` into `stored`, keeping one version per record. Only revised records are compared and sorted."""
    revised_ids = revisions.select("record_id").distinct()
    candidates_df = stored.join(revised_ids, "record_id", "left_semi").unionByName(
        revisions.selectExpr(*REVISIONS_SCHEMA.names)
    )
    return get_latest_versions(candidates_df).unionByName(
        stored.join(revised_ids, "record_id", "left_anti")
    )


def get_newer_revisions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each record, unless the stored version is at least as recent."""
    version_key = "struct(revised_at, revision_id)"
    stored_keys = stored.filter("revision_id IS NOT NULL").selectExpr(
        "record_id", f"{version_key} AS _held"
    )
    candidates_df = get_latest_versions(revisions).join(
        stored_keys, "record_id", "left"
    )
    return candidates_df.filter(f"_held IS NULL OR {version_key} > _held").selectExpr(
        *REVISIONS_SCHEMA.names
    )


def get_active_records(versions: DataFrame) -> DataFrame:
    """Return the records that are not withdrawn, with their current `revision_id`."""
    return versions.filter("NOT withdrawn").selectExpr(
        *PANEL_SCHEMA.names, "revision_id"
    )


def find_label_changes(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the records whose risk label the revisions change, directly or through the regional baseline.

    Old and new labels share one shuffle: each row holds its yield before and after the merge, with null
    on the side where the row does not exist.
    """
    latest_df = get_latest_versions(revisions).withColumn("was_revised", lit(True))
    initial_df = to_initial_versions(panel).join(
        latest_df.select("record_id", "was_revised"), "record_id", "left"
    )

    def select_active_yields(
        versions: DataFrame, old_yield_expr: str, new_yield_expr: str
    ) -> DataFrame:
        return cleaning.fill_missing_output_with_zero(
            versions.filter(f"NOT withdrawn AND {cleaning.HAS_FULL_KEY}")
        ).selectExpr(
            "record_id",
            "region_name",
            "was_revised IS NOT NULL AS was_revised",
            f"{old_yield_expr} AS old_yield",
            f"{new_yield_expr} AS new_yield",
        )

    original_yields = select_active_yields(
        initial_df, "yield_kgha", "IF(was_revised, NULL, yield_kgha)"
    )
    # Materialize so that skew detection and each oversized-region baseline do not recompute the join.
    combined = RegionalPanel.of(
        materialize_table(
            original_yields.union(select_active_yields(latest_df, "NULL", "yield_kgha"))
        )
    )
    for side in ("old", "new"):
        label = when(isnotnull(f"{side}_yield"), risk_label("yield_anomaly"))
        combined = features.with_anomaly(combined, column=f"{side}_yield").with_columns(
            **{f"{side}_label": label}
        )
    change_kind_expr = """CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed'
                   WHEN new_label > old_label THEN 'raised' ELSE 'lowered' END AS change_kind"""
    label_changed = "old_label IS DISTINCT FROM new_label"
    return (
        combined.rows()
        .filter(label_changed)
        .groupBy("record_id", "was_revised")
        .agg(expr("max(old_label) AS old_label"), expr("max(new_label) AS new_label"))
        .filter(label_changed)
        .selectExpr(
            "record_id", "old_label", "new_label", change_kind_expr, "was_revised"
        )
    )


def compute_alert_baselines(panel: DataFrame) -> Lookup:
    """Return a lookup of yield mean and standard deviation for each region with non-zero yield variance."""
    baselines = features.compute_regional_baselines(
        cleaning.fill_missing_output_with_zero(cleaning.get_valid_key_rows(panel))
    )
    valid_baselines = baselines.filter("regional_yield_std IS NOT NULL")
    return Lookup(
        valid_baselines.select(
            "region_name", "regional_avg_yield", "regional_yield_std"
        ),
        ["region_name"],
    )


def extract_harvest_reports(revisions: DataFrame) -> DataFrame:
    """Return the non-withdrawn revisions with a complete key, filling missing output with zero."""
    require_schema(revisions, REVISIONS_SCHEMA, "the revisions")
    valid_df = cleaning.get_valid_key_rows(
        revisions.filter("NOT withdrawn"), row_id=["revision_id", "record_id"]
    )
    return cleaning.fill_missing_output_with_zero(valid_df)


def detect_shortfalls(reports: DataFrame, baselines: Lookup) -> DataFrame:
    """Return the `extract_harvest_reports` rows at medium or high yield risk relative to `compute_alert_baselines`."""
    return (
        baselines.attach(reports, "inner")
        .withColumn("yield_anomaly", features.yield_anomaly())
        .transform(features.with_risk_label)
        .filter("risk_label > 0")
        .selectExpr(
            "revision_id", "record_id", *PANEL_KEY, "yield_anomaly", "risk_label"
        )
    )
