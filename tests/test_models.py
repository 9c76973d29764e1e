"""Tests for the models, evaluated on a holdout season. Forests are kept small for speed."""

import math
import weakref
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from formguide.config import FEATURES, Seasons
from formguide.functions.outcomes import match_result
from formguide.models.forest import Forest, ForestSettings, fit_forest
from formguide.models.inputs import training_set
from formguide.operators.metrics import compute_summary_metrics
from tests import brute_force
from tests.support import get_data_dir

SEASONS = Seasons()
SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=30)


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_data_dir("sf0.01")


def assert_valid_forecasts(rows) -> None:
    for row in rows:
        probabilities = {"A": row.prob_a, "D": row.prob_d, "H": row.prob_h}
        lowest, second, top = sorted(probabilities.values())
        assert lowest >= 0 and lowest + second + top == pytest.approx(1, abs=2e-4)
        assert (
            row.confidence
            == top
            == probabilities[row.predicted_argmax]
            == round(top, 4)
        )
        if abs(top - second - 0.08) > 2e-4:
            assert row.predicted == (
                "D" if top - second < 0.08 else row.predicted_argmax
            )


def test_default_forest_has_800_shallow_trees_and_distinct_subforest_seeds():
    subforests = ForestSettings().groves(len(FEATURES))
    assert sum(subforest.trees for subforest in subforests) == 800
    assert {(s.depth, s.leaf_rows, s.split_candidates) for s in subforests} == {
        (6, 20, 4)
    }
    reseeded = ForestSettings(random_state=43).groves(len(FEATURES))
    assert len({subforest.seed for subforest in subforests + reseeded}) == 2 * len(
        subforests
    )


@pytest.mark.parametrize(("max_depth", "trees"), [(None, 10), (10, 100)])
def test_subforests_have_fewer_trees_when_depth_is_unbounded(max_depth, trees):
    subforests = ForestSettings(max_depth=max_depth).groves(len(FEATURES))
    assert [subforest.trees for subforest in subforests] == [trees] * (800 // trees)


def create_elo_determined_matches(spark, num_rows: int, num_partitions: int = 2):
    """Create matches whose result depends only on ``elo_diff``, plus a ``noise`` feature."""
    matches_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "string(id) AS game_id",
        "'2425' AS season",
        "DATE '2024-09-01' AS match_date",
        "double(id % 3) AS elo_diff",
        "double(hash(id)) AS noise",
        "id % 3 AS home_score",
        "1 AS away_score",
    )
    return matches_df.withColumn("result", match_result())


@pytest.mark.parametrize("rows", [15_999, 16_000, 70_000])
def test_forest_has_three_classes_and_zero_noise_importance_across_input_sizes(
    spark, rows
):
    with training_set(
        create_elo_determined_matches(spark, rows), ["2425"], ["elo_diff", "noise"]
    ) as training_data:
        forest = fit_forest(
            training_data, ForestSettings(n_estimators=5, max_features="1.0")
        )
    assert [subforest.numClasses for subforest in forest.groves] == [3]
    assert dict(forest.importances()) == {"elo_diff": 1, "noise": 0}


def test_trees_are_independent_of_parallelism_and_input_partitioning(
    spark, monkeypatch
):
    def fit_and_dump_trees(cores: int) -> list[str]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with training_set(
            create_elo_determined_matches(spark, 130_000, cores), ["2425"], ["noise"]
        ) as training_data:
            forest = fit_forest(
                training_data, ForestSettings(n_estimators=2, max_depth=3)
            )
        return forest.groves[0].toDebugString.splitlines()[1:]

    assert fit_and_dump_trees(cores=1) == fit_and_dump_trees(cores=6)


def test_individual_tree_wrappers_are_created_lazily(spark, monkeypatch, tmp_path):
    with monkeypatch.context() as patch:
        patch.delattr("pyspark.ml.classification.DecisionTreeClassificationModel")
        with training_set(
            create_elo_determined_matches(spark, 300), ["2425"], ["elo_diff"]
        ) as training_data:
            fit_forest(training_data, ForestSettings(n_estimators=3)).save(
                spark, str(tmp_path)
            )
        [subforest] = Forest.load(spark, str(tmp_path)).groves
    mllib_model = RandomForestClassificationModel.load(f"{tmp_path}/grove-0")
    assert (
        subforest.toDebugString == mllib_model.toDebugString
        and len(subforest.trees) == 3
    )
    assert all(
        subforest.getOrDefault(p.name) == value
        for p, value in mllib_model.extractParamMap().items()
    )
