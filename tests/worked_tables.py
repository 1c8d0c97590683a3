"""Test datasets and models small enough to compute the expected results by hand."""

from datetime import UTC, datetime
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq

from harvestlens.models.ensemble import BOOSTED, FOREST, LEAF, Ensemble, Tree
from harvestlens.schema import (
    MODEL_FEATURES,
    PANEL_SCHEMA,
    REVISIONS_SCHEMA,
    SCENARIO_REQUESTS_SCHEMA,
)
from tests.building import make_arrow_table
from tests.test_features import PANEL_ROWS

DIRTY_ROWS = [
    (1, "A", "Teff", 2000, 5, 0, 0),
    (2, "A", "Oats", 2000, nan, None, 0),
    (3, "A", "Oats", 2000, inf, nan, 0),
    (4, "A", "Oats", 2000, 2, 0, -inf),
    (5, "B", "Teff", 2000, 0, 0, -1),
    (6, None, "Teff", 2000, 1, 0, 0),
]


def make_stump(name, feature, threshold, left_class):
    """Build a decision stump that predicts `left_class` at or below the threshold and low risk above it."""
    feature_index = MODEL_FEATURES.index(feature)
    scores = np.vstack([np.zeros(3), np.eye(3)[[left_class, 0]]])
    tree = Tree(
        [feature_index, LEAF, LEAF],
        [threshold, 0, 0],
        [1, 1, 2],
        [2, 1, 2],
        np.array([2.0, 1.0, 1.0]),
        scores,
    )
    return Ensemble(name, MODEL_FEATURES, (tree,))


def write_dirty_dataset(data_dir):
    pq.write_table(
        make_arrow_table(PANEL_SCHEMA, DIRTY_ROWS), data_dir / "harvests.parquet"
    )
    return str(data_dir)


def write_small_dataset(spark, data_dir):
    """Write the harvest, revision, scenario request and model tables, and return the directory path.

    The boosted model predicts high risk for records 1, 3, 7 and 8. The forest predicts medium risk through 2002.
    """
    revised_at = datetime(2024, 1, 1, 12, tzinfo=UTC)
    revisions = [
        (1, 5, True, *[None] * 6, revised_at),
        (2, 9, False, "B", "Teff", 2011, 1, 80, 80, revised_at),
    ]
    requests = [
        (1, "A", "Teff", 2030),
        *[(2, "B", "Oats", 1990)] * 2,
        (3, "C", "Teff", 2002),
        (4, "A", "Teff", None),
    ]
    pq.write_table(
        make_arrow_table(PANEL_SCHEMA, PANEL_ROWS), data_dir / "harvests.parquet"
    )
    pq.write_table(
        make_arrow_table(REVISIONS_SCHEMA, revisions),
        data_dir / "harvest_revisions.parquet",
    )
    pq.write_table(
        make_arrow_table(SCENARIO_REQUESTS_SCHEMA, requests),
        data_dir / "scenario_requests.parquet",
    )
    boosted = make_stump(BOOSTED, "production_kg", 2000, 2)
    forest = make_stump(FOREST, "crop_year", 2002, 1)
    forest_nodes_df = forest.to_nodes(spark).replace(
        {0: 3, 1: 4, 2: 5}, subset=["node_id", "left_id", "right_id", "tree_id"]
    )
    pq.write_table(
        boosted.to_nodes(spark).union(forest_nodes_df).toArrow(),
        data_dir / "tree_nodes.parquet",
    )
    return str(data_dir)
