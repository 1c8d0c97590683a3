"""Tests for model scoring and feature attribution against brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import expr
from harvestlens.models.ensemble import LEAF, ModelError, load_models
from harvestlens.models.scoring import with_predictions
from harvestlens.queries import inspection
from harvestlens.schema import SchemaError
from harvestlens.sources.tables import read_table
from tests.building import make_random_model, table, collect_sorted_tuples

FEATURES = ("a", "b", "c", "d", "e")


def make_random_rows(seed, num_rows):
    values = (
        np.random.default_rng(seed)
        .integers(0, 6, (len(FEATURES), num_rows))
        .astype(float)
    )
    values[0, 0] = np.nan
    return values


def expected_scores(tree, row, coalition, node=0):
    if tree.feature[node] == LEAF:
        return tree.scores[node]
    left, right = tree.left[node], tree.right[node]
    if tree.feature[node] in coalition:
        return expected_scores(
            tree,
            row,
            coalition,
            left if row[tree.feature[node]] <= tree.threshold[node] else right,
        )
    return sum(
        tree.cover[child]
        / tree.cover[node]
        * expected_scores(tree, row, coalition, child)
        for child in (left, right)
    )


def coalition_value(model, row, coalition):
    return sum(expected_scores(tree, row, coalition) for tree in model.trees)


@pytest.mark.parametrize(
    ("depth", "split_chance"), [(0, 0), (6, 0.7), (7, 1), (10, 0.95)]
)
def test_ensemble_scores_match_recursive_tree_traversal(depth, split_chance):
    model = make_random_model(depth, FEATURES, 4, depth, split_chance)
    feature_matrix = make_random_rows(1, 50)
    expected = [
        coalition_value(model, row, range(len(FEATURES))) for row in feature_matrix.T
    ]
    np.testing.assert_allclose(model.totals(feature_matrix).T, expected)


def test_rejects_unknown_model_and_missing_features(
    spark, data_dir, history, stored_models
):
    nodes_df = read_table(spark, data_dir, "tree_nodes")
    with pytest.raises(ModelError, match="no model named linear"):
        load_models(nodes_df, ["linear"])
    with pytest.raises(ModelError, match="features that its input lacks"):
        load_models(nodes_df, features=["crop_year"])
    with pytest.raises(SchemaError, match="lacks the columns yield_anomaly"):
        with_predictions(history.rows.drop("yield_anomaly"), risk=stored_models[0])


def test_sampled_importance_matches_shap_values_of_sampled_rows(spark, medium_dir):
    sample_ids_df = inspection.sample_matrix_rows(spark, medium_dir).select("sample_id")
    attributions_df = inspection.shapley_attributions(spark, medium_dir).join(
        sample_ids_df, "sample_id"
    )
    expected = dict(
        attributions_df.groupBy("feature")
        .agg(expr("sum(abs(contribution)) / 1000"))
        .collect()
    )
    actual = (
        inspection.global_importance_sampled(spark, medium_dir)
        .orderBy("importance_rank")
        .collect()
    )
    assert {row.feature: row.total_importance for row in actual} == pytest.approx(
        expected
    )
    assert [row.feature for row in actual] == sorted(
        expected, key=expected.get, reverse=True
    )
    assert {row.sample_size for row in actual} == {1000}
