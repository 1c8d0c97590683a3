"""Batch inference for tree ensembles in a single pass over Arrow batches, without a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct

from harvestlens.functions.arrays import batch_udf, to_columns, to_lists
from harvestlens.models.ensemble import Ensemble, ModelError
from harvestlens.schema import RISK_CLASSES, require_columns


def with_predictions(df: DataFrame, **models: Ensemble) -> DataFrame:
    """Add a predicted class column per model, named by its keyword. Features are serialized to Python only once."""
    ensembles = list(models.values())

    @batch_udf("array<int>")
    def predict(*features: pa.Array) -> pa.Array:
        columns = to_columns(features)
        return to_lists(
            np.stack(
                [model.totals(columns).argmax(axis=0) for model in ensembles],
                1,
                dtype=np.int32,
            )
        )

    return (
        df.withColumn("_classes", predict(*get_feature_columns(df, *ensembles)))
        .withColumns(
            {name: expr(f"_classes[{index}]") for index, name in enumerate(models)}
        )
        .drop("_classes")
    )


def compute_class_scores(
    df: DataFrame, models: Sequence[Ensemble], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with the total score for each class and the predicted class."""

    @batch_udf("array<double>")
    def score(*features: pa.Array) -> pa.Array:
        columns = to_columns(features)
        return to_lists(np.concatenate([model.totals(columns) for model in models]).T)

    class_count = len(RISK_CLASSES)
    model_scores = [
        struct(
            lit(model.name).alias("model_name"),
            F.slice("_totals", class_count * index + 1, class_count).alias("totals"),
        )
        for index, model in enumerate(models)
    ]
    return (
        df.select(
            *passthrough_columns,
            score(*get_feature_columns(df, *models)).alias("_totals"),
        )
        .select(*passthrough_columns, inline(array(*model_scores)))
        .selectExpr(
            *passthrough_columns,
            "model_name",
            *(
                f"totals[{risk_class}] AS total_{risk_class}"
                for risk_class in RISK_CLASSES
            ),
            "int(array_position(totals, array_max(totals))) - 1 AS predicted_risk",
        )
    )


def class_probability(risk_class: int) -> Column:
    """Return the softmax probability of a class from a boosted model's `compute_class_scores` output."""
    return expr(
        f"1 / ({' + '.join(f'exp(total_{other} - total_{risk_class})' for other in RISK_CLASSES)})"
    )


def get_feature_columns(df: DataFrame, *models: Ensemble) -> list[str]:
    """Return the feature columns, validating that all models share them and that `df` contains them."""
    if len({model.features for model in models}) != 1:
        raise ModelError("models that are applied together must take the same features")
    require_columns(df, models[0].features, f"the input of model {models[0].name}")
    return list(models[0].features)
