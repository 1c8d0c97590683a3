"""Common tree ensemble representation for stored, random forest and boosted classifiers."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from harvestlens.schema import (
    MODEL_FEATURES,
    RISK_CLASSES,
    TREE_NODES_SCHEMA,
    require_schema,
)
from harvestlens.session import MAX_MODEL_NODES, get_max_model_nodes

BOOSTED = "boosted"
FOREST = "forest"
LEAF = -1

_SMALL_TREE_NODES = 256
_SCORE_COLUMNS = [f"score_{risk_class}" for risk_class in RISK_CLASSES]


class ModelError(ValueError):
    """Raised when a node table does not contain a usable model."""


@dataclass
class Tree:
    """A binary tree stored as parallel lists indexed by node, with the root at index 0.

    A row goes left when its value of `feature` is at most `threshold`, and right otherwise.
    """

    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    cover: np.ndarray | None = None
    scores: np.ndarray | None = None
    round_no: int = 1

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row. `columns` has shape (n_features, n_rows)."""
        if len(self.feature) <= _SMALL_TREE_NODES:
            return np.full(
                columns.shape[1], self._leaves_by_node(columns, 0), dtype=np.intp
            )
        return self._leaves_by_level(columns)

    def _leaves_by_node(self, columns: np.ndarray, node: int) -> np.ndarray:
        """Evaluate every split on every row. For small trees, this is faster than looking up each row's next split."""
        if self.feature[node] == LEAF:
            return np.uint8(node)
        goes_left = (columns[self.feature[node]] <= self.threshold[node]).view(np.uint8)
        left = self._leaves_by_node(columns, self.left[node])
        right = self._leaves_by_node(columns, self.right[node])
        # A branchless select on uint8 is several times faster than `np.where`.
        return right ^ ((left ^ right) * goes_left)

    def _leaves_by_level(self, columns: np.ndarray) -> np.ndarray:
        """Traverse the tree level by level for all rows. Leaves point to themselves, so finished rows do not move."""
        row_count = columns.shape[1]
        feature_offsets = np.maximum(self.feature, 0) * row_count
        thresholds = np.array(self.threshold)
        children = np.column_stack([self.right, self.left])
        row_indices = np.arange(row_count)
        nodes = np.zeros(row_count, np.intp)
        while True:
            values = columns.take(
                feature_offsets.take(nodes, mode="clip") + row_indices, mode="clip"
            )
            next_nodes = children.take(
                2 * nodes + (values <= thresholds.take(nodes, mode="clip")), mode="clip"
            )
            if np.array_equal(next_nodes, nodes):
                return nodes
            nodes = next_nodes

    def add_scores(self, columns: np.ndarray, totals: np.ndarray) -> None:
        """Add each row's leaf scores in place to `totals`, which has shape (n_classes, n_rows)."""
        leaf_indices = self.leaves(columns)
        for risk_class in np.flatnonzero(self.scores.any(axis=0)):
            totals[risk_class] += self.scores[:, risk_class].take(
                leaf_indices, mode="clip"
            )


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble. Predicts the class with the highest total score; ties go to the lowest class."""

    name: str
    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    def totals(self, columns: np.ndarray) -> np.ndarray:
        """Return the summed leaf scores, with shape (n_classes, n_rows)."""
        totals = np.zeros((len(RISK_CLASSES), len(columns[0])))
        for tree in self.trees:
            tree.add_scores(columns, totals)
        return totals

    def base_values(self) -> np.ndarray:
        """Return each class's mean total score over the training rows."""
        weighted_scores = [
            tree.scores.T * tree.cover / tree.cover[0] * np.equal(tree.feature, LEAF)
            for tree in self.trees
        ]
        return np.array(
            [math.fsum(class_scores) for class_scores in np.hstack(weighted_scores)]
        )

    def to_nodes(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a node table that `load_models` can read."""
        feature_names = np.array([*self.features, "leaf"])
        frames, id_offset = [], 0
        for tree_id, tree in enumerate(self.trees):
            node_indices = np.arange(len(tree.feature))
            nodes = {
                "node_id": id_offset + node_indices,
                "model_name": self.name,
                "tree_id": tree_id,
                "round_no": tree.round_no,
                "is_root": node_indices == 0,
                "feature": feature_names[tree.feature],
                "threshold": np.asarray(tree.threshold, dtype=float),
                "left_id": np.add(tree.left, id_offset),
                "right_id": np.add(tree.right, id_offset),
                "cover": tree.cover,
            }
            frames.append(
                pd.DataFrame(nodes | dict(zip(_SCORE_COLUMNS, tree.scores.T)))
            )
            id_offset += len(node_indices)
        return spark.createDataFrame(
            pa.Table.from_pandas(pd.concat(frames), preserve_index=False),
            TREE_NODES_SCHEMA,
        )


def load_models(
    nodes: DataFrame,
    names: Sequence[str] = (BOOSTED, FOREST),
    features: Sequence[str] = MODEL_FEATURES,
) -> list[Ensemble]:
    """Load the named models from a node table, with their trees in boosting order."""
    require_schema(nodes, TREE_NODES_SCHEMA, "the node table")
    selected_nodes = nodes.where(col("model_name").isin(list(names))).selectExpr(
        *TREE_NODES_SCHEMA.names
    )
    limit = get_max_model_nodes(nodes.sparkSession)
    table = selected_nodes.limit(limit + 1).toArrow().to_pandas()
    if len(table) > limit:
        raise ModelError(
            f"the models have more than {limit} nodes to send to every task; see {MAX_MODEL_NODES}"
        )
    if missing_models := set(names) - set(table.model_name):
        raise ModelError(
            f"the node table holds no model named {', '.join(sorted(missing_models))}"
        )
    feature_indices = {"leaf": LEAF} | {
        feature: index for index, feature in enumerate(features)
    }
    if unknown_features := set(table.feature) - set(feature_indices):
        raise ModelError(
            f"the model tests features that its input lacks: {', '.join(sorted(unknown_features))}"
        )

    table = table.sort_values(
        ["round_no", "tree_id", "is_root", "node_id"],
        ascending=[True, True, False, True],
    )
    index_in_tree = (
        table.groupby(["model_name", "tree_id"]).cumcount().set_axis(table.node_id)
    )
    table = table.assign(
        feature=table.feature.map(feature_indices),
        left=table.left_id.map(index_in_tree),
        right=table.right_id.map(index_in_tree),
    )
    return [
        Ensemble(name, tuple(features), _split_trees(table[table.model_name == name]))
        for name in names
    ]


def _split_trees(nodes: pd.DataFrame) -> tuple[Tree, ...]:
    """Split a node table into trees. Nodes must be sorted by tree, with each root first."""
    tree_starts = np.flatnonzero(nodes.is_root)[1:]
    field_arrays = [
        np.split(nodes[columns].to_numpy(), tree_starts)
        for columns in (
            "feature",
            "threshold",
            "left",
            "right",
            "cover",
            _SCORE_COLUMNS,
            "round_no",
        )
    ]
    return tuple(
        Tree(
            *(values.tolist() for values in structure), cover, scores, int(round_no[0])
        )
        for *structure, cover, scores, round_no in zip(*field_arrays)
    )
