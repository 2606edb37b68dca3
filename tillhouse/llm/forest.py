"""A random forest trained with MLlib and exported to NumPy arrays for inference on workers.

Candidates are scored in the same task as their document, which avoids a shuffle to join the scores back.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from tillhouse.sources.files import ManagedFolder
from tillhouse.sources.scratch import shared_folder


@dataclass(frozen=True)
class Forest:
    """Flattened nodes of all trees. For a leaf, ``feature`` is -1 and ``positive`` is the positive class fraction."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    positive: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "Forest":
        """Save the model and collect its nodes to the driver. The node count is bounded by tree count and depth."""
        model_dir = ManagedFolder(spark, shared_folder(spark), "forest")
        try:
            model.save(model_dir.path)
            nodes_df = spark.read.parquet(f"{model_dir.path}/data").selectExpr(
                "treeID AS tree",
                "nodeData.id",
                "nodeData.leftChild",
                "nodeData.rightChild",
                "nodeData.split.featureIndex",
                "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
                "1 - nodeData.impurityStats[0] / aggregate(nodeData.impurityStats, 0D, (a, b) -> a + b) AS positive",
            )
            table = nodes_df.toArrow().sort_by(
                [("tree", "ascending"), ("id", "ascending")]
            )
        finally:
            model_dir.remove()
        tree_ids, node_ids, left, right, feature, threshold, positive = (
            column.to_numpy() for column in table.columns
        )
        roots = np.flatnonzero(node_ids == 0)
        return cls(
            roots,
            feature,
            threshold,
            np.array([left, right]) + roots[tree_ids],
            positive,
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of ``features``, averaged over all trees."""
        node_idx = np.tile(self.roots, (len(features), 1))
        row_idx = np.arange(len(features))[:, None]
        while (is_internal := self.feature[node_idx] >= 0).any():
            goes_right = (
                features[row_idx, self.feature[node_idx]] > self.threshold[node_idx]
            )
            node_idx = np.where(
                is_internal,
                self.children[goes_right.astype(np.intp), node_idx],
                node_idx,
            )
        return self.positive[node_idx].mean(axis=1)
