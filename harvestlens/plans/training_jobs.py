"""Jobs that train one model from a prepared feature matrix, or both models from the raw panel."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from harvestlens.models.boosting import BoostingSettings, fit_boosted
from harvestlens.models.ensemble import Ensemble
from harvestlens.models.evaluation import class_scores, confusion_matrix
from harvestlens.models.explaining import feature_importance
from harvestlens.models.forest import ForestSettings, fit_forest
from harvestlens.operators.balancing import class_balance, oversample
from harvestlens.operators.cleaning import fill_missing, get_null_key_rows
from harvestlens.operators.quantiles import compute_medians
from harvestlens.operators.sampling import (
    IS_LABELED,
    count_by_class,
    held_out,
    map_class_values,
    stratified_split,
)
from harvestlens.plans.feature_sets import build_history
from harvestlens.plans.publication import Publication
from harvestlens.plans.report_jobs import publish_risk_map
from harvestlens.schema import NUMERIC_FEATURES, FEATURE_MATRIX_SCHEMA, require_schema
from harvestlens.sources.csv_files import publish_csv, read_csv, write_csv
from harvestlens.sources.model_files import SavedModel, load_saved_model, save_model
from harvestlens.sources.tables import write_table
from harvestlens.workspace import run_concurrently, materialize

_CLASS_SCORES_SCHEMA = """
    model_name string, risk_class int, train_rows bigint, support bigint, predicted_rows bigint, correct_rows bigint,
    precision_score double, recall_score double, f1_score double, accuracy double"""


def compute_matrix_medians(matrix_df: DataFrame) -> dict[str, float]:
    """Return the imputation value for each numeric feature: its median, or 0 if it has none."""
    require_schema(matrix_df, FEATURE_MATRIX_SCHEMA, "the feature matrix")
    return {
        name: median or 0.0
        for name, median in compute_medians(matrix_df, NUMERIC_FEATURES).items()
    }


def train_on_matrix(
    matrix_df: DataFrame, fit: Callable[[DataFrame], Ensemble], output_dir: str
) -> tuple[SavedModel, DataFrame]:
    """Fit one model on the training rows of a feature matrix and save it to `model`.

    Returns the reloaded model and all rows after imputation, with their `subset`: train, test or unlabeled.
    """
    spark = matrix_df.sparkSession
    fill_values = compute_matrix_medians(matrix_df)
    imputed_df = fill_missing(matrix_df, fill_values)
    split_df = stratified_split(imputed_df).drop("class_test_rows")
    save_model(
        spark,
        fit(split_df.filter("subset = 'train'")),
        f"{output_dir}/model",
        fill_values,
    )
    unlabeled_df = imputed_df.filter(f"NOT {IS_LABELED}").withColumn(
        "subset", lit("unlabeled")
    )
    return load_saved_model(spark, f"{output_dir}/model"), split_df.unionByName(
        unlabeled_df
    )


def train_and_publish(
    panel_df: DataFrame,
    output_dir: str,
    forest_settings: ForestSettings = ForestSettings(),
    boosting_settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train both models on the balanced training split of the history, and publish the serving artifacts.

    Writes `models`, `name_codes`, `input_defaults`, `history`, `test_matrix`, `risk_map` and `reports`.
    Returns each model's per-class metrics on the test set. The label is a threshold on one of the features
    (target leakage), so these metrics show that training works, not that the models can forecast.
    """
    spark = panel_df.sparkSession
    history = build_history(panel_df)
    # Numeric values are still missing only if the whole column is. Filling with 0 is safe: no tree splits on a constant.
    samples_df = fill_missing(
        history.rows, dict.fromkeys(NUMERIC_FEATURES, 0)
    ).withColumnRenamed("record_id", "sample_id")
    split_df = stratified_split(samples_df.selectExpr(*FEATURE_MATRIX_SCHEMA.names))
    train_df = split_df.filter("subset = 'train'")
    test_df = held_out(split_df).selectExpr(*FEATURE_MATRIX_SCHEMA.names)
    balanced_df = materialize(
        oversample(train_df, approximate=True).drop("base_id", "neighbour_id", "gap")
    )
    forest_model, boosted_model = run_concurrently(
        spark,
        lambda: fit_forest(balanced_df, settings=forest_settings),
        lambda: fit_boosted(balanced_df, settings=boosting_settings),
    )

    reports_dir = f"{output_dir}/reports"
    Publication(history, boosted_model, forest_model).save(
        output_dir,
        lambda: _write_score_reports(
            confusion_matrix(test_df, [forest_model, boosted_model]),
            count_by_class(balanced_df),
            reports_dir,
        ),
        lambda: write_csv(
            feature_importance(test_df, boosted_model),
            f"{reports_dir}/feature_importance",
        ),
        lambda: write_csv(class_balance(split_df), f"{reports_dir}/class_balance"),
        lambda: write_csv(test_df, f"{output_dir}/test_matrix"),
        lambda: publish_risk_map(history, boosted_model, output_dir),
        lambda: write_table(
            get_null_key_rows(panel_df), f"{output_dir}/quarantine/rows"
        ),
    )
    return read_csv(
        spark, f"{reports_dir}/class_scores", StructType.fromDDL(_CLASS_SCORES_SCHEMA)
    )


def _write_score_reports(
    confusion_df: DataFrame, train_counts: Mapping[int, int], reports_dir: str
) -> None:
    scores_df = class_scores(
        publish_csv(confusion_df, f"{reports_dir}/confusion_matrices")
    )
    report_df = scores_df.withColumn(
        "train_rows", map_class_values(train_counts, "risk_class")
    ).to(StructType.fromDDL(_CLASS_SCORES_SCHEMA))
    write_csv(
        report_df.orderBy("model_name", "risk_class"), f"{reports_dir}/class_scores"
    )
