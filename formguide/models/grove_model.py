"""MLlib random forest classes that create per-tree Python wrappers lazily.

PySpark reads every attribute of a new model to discover its parameters. One of them is ``trees``,
which makes about a hundred JVM calls to wrap each tree whenever a forest is fitted or loaded.
These classes defer that until the trees are accessed. Models and saved files are unchanged.
"""

import json
import uuid
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import SparkSession

from formguide.config import OUTCOMES
from formguide.models.voting import PaddedTrees, LinkedTrees
from formguide.runtime import new_scratch_path, create_small_df
from formguide.sources import files

# Up to this depth a tree stays small, regardless of the training set size.
SHALLOW_DEPTH = 12

# Schemas of the two Parquet tables in a saved MLlib forest.
_SAVED_TREES_SCHEMA = "_1 int, _2 string, _3 double"
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>,"
    " numCategories: int>>"
)


class GroveModel(RandomForestClassificationModel):
    """A fitted MLlib forest. ``full_trees`` is set only when a shallow forest is loaded."""

    full_trees: PaddedTrees | None = None

    @property
    def trees(self) -> list:
        """The individual decision trees."""
        return super().trees

    @classmethod
    def load(cls, path: str) -> "GroveModel":
        """Load a forest saved in MLlib's format."""
        model = cls(RandomForestClassificationModel.read()._jread.load(path))
        model._transfer_params_from_java()
        if model.getMaxDepth() <= SHALLOW_DEPTH:
            nodes_df = (
                SparkSession.active()
                .read.schema(_SAVED_NODES_SCHEMA)
                .parquet(f"{path}/data")
            )
            model.full_trees = PaddedTrees(nodes_df.toArrow(), model.getMaxDepth())
        return model


def _build_metadata_json(spark: SparkSession, kind: str, **facts: Any) -> str:
    class_name = f"org.apache.spark.ml.classification.{kind}ClassificationModel"
    base_metadata = {
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": uuid.uuid4().hex,
    }
    return json.dumps(
        {"class": class_name, **base_metadata, "defaultParamMap": {}, **facts}
    )


class NodeTableSubforest:
    """A ``GroveModel`` proxy backed by the node table of trees trained with ``params``.

    MLlib can only import trees from files. Scoring, feature importances and saving do not need the
    MLlib model, so it is built lazily when any other attribute is accessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        nodes: pa.Table,
        feature_count: int,
        params: dict[str, Any],
    ):
        self._spark = spark
        self._nodes = nodes
        self._params = params
        self.numFeatures = feature_count
        self.getNumTrees = params["numTrees"]
        depth = params["maxDepth"]
        self.full_trees = (
            PaddedTrees(nodes, depth) if depth <= SHALLOW_DEPTH else LinkedTrees(nodes)
        )

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's impurity decrease, normalised per tree and averaged over the trees."""
        nodes = self._nodes["nodeData"].combine_chunks()
        weights = (
            nodes.field("impurityStats").flatten().to_numpy().reshape(len(nodes), -1)
        )
        decrease = nodes.field("gain").to_numpy() * weights.sum(axis=1)
        features = nodes.field("split").field("featureIndex").to_numpy()
        tree_ids = self._nodes["treeID"].to_numpy()
        is_internal = features >= 0
        by_tree = np.zeros((self.getNumTrees, self.numFeatures))
        np.add.at(
            by_tree,
            (tree_ids[is_internal], features[is_internal]),
            decrease[is_internal],
        )
        by_tree = by_tree[by_tree.any(axis=1)]
        normalised = by_tree / by_tree.sum(axis=1, keepdims=True)
        return DenseVector(normalised.sum(axis=0) / max(len(normalised), 1))

    def save(self, path: str) -> None:
        """Write the trees in MLlib's format to a new folder."""
        spark, tree_count = self._spark, self.getNumTrees
        sizes = {
            "numFeatures": self.numFeatures,
            "numClasses": len(OUTCOMES),
            "numTrees": tree_count,
        }
        forest_metadata = _build_metadata_json(
            spark, "RandomForest", paramMap=self._params, **sizes
        )
        tree_metadata = (
            {
                "_1": tree_id,
                "_2": _build_metadata_json(spark, "DecisionTree", paramMap={}),
                "_3": 1.0,
            }
            for tree_id in range(tree_count)
        )
        files.create_text_atomically(
            spark, f"{path}/metadata/part-00000", forest_metadata
        )
        create_small_df(spark, tree_metadata, _SAVED_TREES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(self._nodes).coalesce(1).write.parquet(f"{path}/data")

    @cached_property
    def _model(self) -> GroveModel:
        with files.temporary_folder(
            self._spark, new_scratch_path(self._spark)
        ) as folder:
            self.save(folder)
            return GroveModel.load(folder)

    def __getattr__(self, name: str) -> Any:
        if name.startswith("_"):
            raise AttributeError(name)
        return getattr(self._model, name)


class GroveClassifier(RandomForestClassifier):
    """A random forest estimator that produces a ``GroveModel``."""

    def _create_model(self, java_model) -> GroveModel:
        return GroveModel(java_model)
