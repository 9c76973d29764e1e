"""The recency-weighted random forest.

MLlib stores a bootstrap count and a node ID per tree for every cached row, and statistics for
every active node in every task. For 800 trees that is about 30 times the size of the features.
Trees are independent, so a forest is trained here as several subforests: MLlib forests of up to 100
trees, each with its own seed and all training rows. Combining their votes gives the full forest.
Subforests with more than one partition of training data, or with many nodes, are trained by
``levelwise``, which follows the same rules at a fraction of the cost per row and node.
"""

import json
import math
from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from formguide.config import OUTCOMES
from formguide.models.grove_model import (
    SHALLOW_DEPTH,
    GroveClassifier,
    GroveModel,
    NodeTableSubforest,
)
from formguide.models.inputs import (
    TrainingSet,
    feature_array,
    sort_by_feature_locality,
    with_probabilities,
    with_feature_vector,
)
from formguide.models.levelwise import grow_trees
from formguide.models.voting import sum_class_probabilities
from formguide.runtime import Result, run_concurrently, repartition_across_cores
from formguide.sources import files

# MLlib's maximum supported depth, used when no limit is set.
_MAX_DEPTH = 30

# MLlib serialises all active nodes with every task, which is slow for trees deeper than this.
_MLLIB_DEPTH = 6

# Each training pass has a fixed overhead, so subforests are smaller only if trees can get large.
_SUBFOREST_TREES = 100
_DEEP_SUBFOREST_TREES = 10

# Deep subforests train concurrently only if their total node count cannot exceed this (~100 MB).
_NODE_BUDGET = 500_000

# Gap between the base seeds of forests. The subforests of one forest get consecutive seeds.
_SEED_STRIDE = 10_000

# Number of concurrent level-wise fits. A level has few tasks and leaves cores idle as it finishes.
_LEVELWISE_FITS = 8

_MODEL_CARD_FILE = "model_card.json"

FittedSubforest = GroveModel | NodeTableSubforest


@dataclass(frozen=True)
class SubforestSettings:
    """Hyperparameters for one subforest. The same settings and data produce the same trees."""

    trees: int
    depth: int
    leaf_rows: int
    split_candidates: int
    seed: int

    def grows_levelwise(self, training: TrainingSet) -> bool:
        """Return whether there are enough rows or nodes to justify the cost of binning."""
        return self.depth > (0 if training.partitions > 1 else _MLLIB_DEPTH)

    def fit(self, training: TrainingSet) -> FittedSubforest:
        """Fit the subforest on the full training set."""
        params = {
            "numTrees": self.trees,
            "maxDepth": self.depth,
            "minInstancesPerNode": self.leaf_rows,
            "featureSubsetStrategy": str(self.split_candidates),
            "impurity": "gini",
            "seed": self.seed,
            "weightCol": "weight",
            "cacheNodeIds": True,
        }
        if not self.grows_levelwise(training):
            return GroveClassifier(**params).fit(training.rows)
        spark = training.rows.sparkSession
        nodes = grow_trees(training.binned(), **asdict(self))
        return NodeTableSubforest(spark, nodes, len(training.features), params)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The defaults are those of the standard models.

    ``max_depth`` is ``None`` for no limit. ``max_features`` is ``sqrt``, ``log2`` or a fraction.
    """

    n_estimators: int = 800
    max_depth: int | None = 6
    min_samples_leaf: int = 20
    min_samples_split: int = 10
    max_features: str = "log2"
    random_state: int = 42

    def __post_init__(self):
        # MLlib has no such setting, but a node too small for two leaves is never split anyway.
        if self.min_samples_split > 2 * self.min_samples_leaf:
            raise ValueError("min_samples_split can be at most twice min_samples_leaf.")

    def split_candidates(self, feature_count: int) -> int:
        """Return the number of candidate features per split, rounded down (MLlib rounds up)."""
        strategy = {"sqrt": math.sqrt, "log2": math.log2}.get(self.max_features)
        count = (
            strategy(feature_count)
            if strategy
            else float(self.max_features) * feature_count
        )
        return max(1, int(count))

    def groves(self, feature_count: int) -> list[SubforestSettings]:
        """Return the settings of each subforest, which do not depend on the training set size."""
        depth = _MAX_DEPTH if self.max_depth is None else self.max_depth
        subforest_size = (
            _DEEP_SUBFOREST_TREES if depth > SHALLOW_DEPTH else _SUBFOREST_TREES
        )
        return [
            SubforestSettings(
                trees=min(subforest_size, self.n_estimators - tree_offset),
                depth=depth,
                leaf_rows=self.min_samples_leaf,
                split_candidates=self.split_candidates(feature_count),
                seed=self.random_state * _SEED_STRIDE + i,
            )
            for i, tree_offset in enumerate(range(0, self.n_estimators, subforest_size))
        ]


def average_tree_probabilities(
    subforests: Sequence[FittedSubforest], df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add the three outcome probabilities by averaging leaf class distributions over all trees."""
    if all(trees := [subforest.full_trees for subforest in subforests]):
        votes_df = df.withColumn(
            "_votes", sum_class_probabilities(trees, feature_array(df, features))
        )
        totals = [f"_votes[{i}]" for i in range(len(OUTCOMES))]
        return with_probabilities(votes_df, totals, keep=df.columns)
    votes_df = with_feature_vector(sort_by_feature_locality(df), features)
    vote_columns = [f"_votes_{i}" for i in range(len(subforests))]
    for subforest, column in zip(subforests, vote_columns):
        subforest.setRawPredictionCol(column).setProbabilityCol("").setPredictionCol("")
        votes_df = subforest.transform(votes_df)
    votes_df = votes_df.withColumns(
        {column: vector_to_array(column) for column in vote_columns}
    )
    totals = [
        " + ".join(f"{column}[{i}]" for column in vote_columns)
        for i in range(len(OUTCOMES))
    ]
    return with_probabilities(votes_df, totals, keep=df.columns)


@dataclass
class Forest:
    """A fitted forest with its input feature names and a model card of training metadata."""

    groves: list[FittedSubforest]
    features: Sequence[str]
    card: dict[str, Any] = field(default_factory=dict)

    @property
    def tree_count(self) -> int:
        """The total number of trees across all subforests."""
        return sum(subforest.getNumTrees for subforest in self.groves)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the three outcome probability columns."""
        # Scoring a row costs far more than shuffling it, so repartition to balance the tasks.
        return average_tree_probabilities(
            self.groves, repartition_across_cores(df, "game_id"), self.features
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return normalised Gini feature importances in descending order, breaking ties by name."""
        weighted_sum = sum(
            s.featureImportances.toArray() * s.getNumTrees for s in self.groves
        )
        normalised = weighted_sum / (weighted_sum.sum() or 1.0)
        return sorted(
            zip(self.features, normalised.tolist()),
            key=lambda item: (-item[1], item[0]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the subforests in MLlib's format to a new folder, writing the model card last."""
        run_concurrently(
            spark,
            [
                partial(model.save, f"{path}/grove-{i}")
                for i, model in enumerate(self.groves)
            ],
        )
        _write_model_card(spark, path, len(self.groves), self.features, self.card)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest with its feature names and model card."""
        card = read_model_card(spark, path)
        folders = [f"{path}/grove-{i}" for i in range(card.pop("groves"))]
        subforests = run_concurrently(
            spark, [partial(GroveModel.load, folder) for folder in folders]
        )
        return cls(subforests, card.pop("features"), card)


def _build_model_card(
    training: TrainingSet, settings: ForestSettings
) -> dict[str, Any]:
    return {
        "settings": asdict(settings),
        "trained_on_seasons": list(training.seasons),
        "trained_on_rows": training.size,
        "reference_date": training.reference_date.isoformat(),
        "weight_sum": training.weight_sum,
    }


def _write_model_card(
    spark: SparkSession,
    path: str,
    subforest_count: int,
    features: Sequence[str],
    card: dict[str, Any],
) -> None:
    content = {"groves": subforest_count, "features": list(features), **card}
    files.create_text_atomically(
        spark, f"{path}/{_MODEL_CARD_FILE}", json.dumps(content, indent=2)
    )


def read_model_card(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a saved model card, including its ``features`` and subforest count (``groves``)."""
    return json.loads(files.read_text(spark, f"{path}/{_MODEL_CARD_FILE}"))


def map_subforests(
    training: TrainingSet,
    subforests: Sequence[SubforestSettings],
    func: Callable[[int], Result],
) -> list[Result]:
    """Call ``func`` with each subforest index: small ones concurrently, large ones sequentially.

    Trees are collected on the Spark driver, and a deep tree's size scales with the data. If
    ``func`` retains no model, the deep trees held there belong to one subforest or fit in the
    node budget.
    """
    deep_indices = [
        i for i, subforest in enumerate(subforests) if subforest.depth > SHALLOW_DEPTH
    ]
    max_nodes = (
        subforests[i].trees * (1 + 2 * training.size // subforests[i].leaf_rows)
        for i in deep_indices
    )
    deep_concurrency = max(1, _NODE_BUDGET // max(max_nodes, default=_NODE_BUDGET))
    batches = [
        deep_indices[i::deep_concurrency]
        for i in range(min(deep_concurrency, len(deep_indices)))
    ]
    batches += [[i] for i in range(len(subforests)) if i not in deep_indices]

    def run_batch(batch: list[int]) -> dict[int, Result]:
        return {i: func(i) for i in batch}

    actions = [partial(run_batch, batch) for batch in batches]
    is_levelwise = any(subforest.grows_levelwise(training) for subforest in subforests)
    concurrency = _LEVELWISE_FITS if is_levelwise else training.concurrent_fits
    results = ChainMap(
        *run_concurrently(training.rows.sparkSession, actions, concurrency)
    )
    return [results[i] for i in range(len(subforests))]


def fit_forest(
    training: TrainingSet, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit a forest on the full training set."""
    subforest_settings = settings.groves(len(training.features))
    subforests = map_subforests(
        training, subforest_settings, lambda i: subforest_settings[i].fit(training)
    )
    return Forest(subforests, training.features, _build_model_card(training, settings))


def fit_and_save_forest(
    training: TrainingSet, settings: ForestSettings, path: str, **metadata: Any
) -> dict[str, Any]:
    """Fit, save and release each subforest, so the full forest need not fit in memory.

    Returns the model card, which also includes ``metadata``.
    """
    subforest_settings = settings.groves(len(training.features))
    card = _build_model_card(training, settings) | metadata
    map_subforests(
        training,
        subforest_settings,
        lambda i: subforest_settings[i].fit(training).save(f"{path}/grove-{i}"),
    )
    _write_model_card(
        training.rows.sparkSession,
        path,
        len(subforest_settings),
        training.features,
        card,
    )
    return card
