"""Tests for histogram-based forest training on multi-partition data."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from formguide.functions.outcomes import match_result
from formguide.models import baselines, levelwise, voting
from formguide.models.binning import BINS, CLASSES
from formguide.models.forest import Forest, ForestSettings, fit_forest
from formguide.models.inputs import training_set
from formguide.models.splits import SPLIT_DTYPE, to_mllib_nodes
from formguide.models.subtrees import build_subtree
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def only_levelwise(monkeypatch):
    """Split small inputs into multiple partitions and disable MLlib's row-based training."""
    monkeypatch.setattr("formguide.models.inputs._PARTITION_ROWS", 1000)
    monkeypatch.setattr("formguide.models.binning._BLOCKS_PER_TASK", 2)
    monkeypatch.delattr("formguide.models.forest.GroveClassifier")


def matches(spark, home_score_expr: str, match_date_expr: str = "DATE '2024-09-01'"):
    return spark.range(3000).selectExpr(
        "string(id) AS game_id",
        "'2425' AS season",
        f"{match_date_expr} AS match_date",
        "double(id % 10) AS first",
        "double(id DIV 10 % 10) AS second",
        "1D AS constant",
        f"{home_score_expr} AS home_score",
        "1 AS away_score",
    )


def fit_small_forest(df, features, **settings) -> Forest:
    with training_set(
        df.withColumn("result", match_result()), ["2425"], features
    ) as training_data:
        return fit_forest(
            training_data,
            ForestSettings(n_estimators=5, max_features="1.0", **settings),
        )


@pytest.mark.parametrize("level", [0, 3, 9])
def test_histograms_match_row_by_row_tree_traversal(level):
    rng, num_rows = np.random.default_rng(level), 501
    bins = rng.integers(BINS, size=(5, num_rows))
    labels = rng.integers(CLASSES, size=num_rows)
    weights = rng.random(num_rows)
    candidate_features = rng.integers(5, size=(2, 1 << level))
    splits = np.stack(
        [rng.integers(limit, size=1 << level) for limit in (5, BINS)], axis=1
    )
    block_data = {
        "cells": (bins * CLASSES + labels).astype(np.uint8),
        "weights": weights,
    }
    block = levelwise._Block(block_data, 3, rng)

    bootstrap_counts = dict(zip(block._drawn - block._offsets[1], block._times))
    expected = np.zeros((*candidate_features.shape, BINS * CLASSES), complex)
    for row in range(num_rows):
        node = 1
        for _ in range(level):
            node = 2 * node + int(bins[splits[node, 0], row] > splits[node, 1])
        node_offset = node - (1 << level)
        cells = bins[candidate_features[:, node_offset], row] * CLASSES + labels[row]
        expected[[0, 1], node_offset, cells] += bootstrap_counts.get(row, 0) * (
            weights[row] + 1j
        )
    np.testing.assert_allclose(
        block.tallies(1, splits, level, candidate_features), expected, atol=1e-9
    )


@pytest.mark.parametrize("level, candidates", [(0, 4), (1, 1), (2, 3), (3, 4)])
def test_shallow_levels_build_two_feature_histograms_per_pass(
    monkeypatch, level, candidates
):
    rng = np.random.default_rng(level)
    cells = rng.integers(BINS, size=(9, 700)) * CLASSES + rng.integers(
        CLASSES, size=700
    )
    block_data = {"cells": cells.astype(np.uint8), "weights": rng.random(700)}
    splits = np.stack(
        [rng.integers(limit, size=1 << level) for limit in (9, BINS)], axis=1
    )
    candidate_features = rng.integers(9, size=(candidates, 1 << level))
    block = levelwise._Block(block_data, 2, rng)
    monkeypatch.setattr(np, "bincount", bincount_spy := Mock(wraps=np.bincount))
    paired = block.tallies(1, splits, level, candidate_features)
    assert bincount_spy.call_count == (candidates + 1) // 2
    monkeypatch.setattr(levelwise, "_MASKED_LEVELS", 0)
    np.testing.assert_allclose(
        paired, block.tallies(1, splits, level, candidate_features), atol=1e-9
    )


def test_block_caches_masks_only_for_used_split_thresholds():
    rng = np.random.default_rng(0)
    cells = rng.integers(BINS * CLASSES, size=(24, 100), dtype=np.uint8)
    block = levelwise._Block({"cells": cells, "weights": rng.random(100)}, 2, rng)
    splits = np.array([[0, BINS - 1], [3, 7]])
    candidate_features = np.array([[1, 2]])
    expected = block.tallies(0, splits, 1, candidate_features)
    block.tallies(1, splits, 1, candidate_features)
    np.testing.assert_array_equal(
        block.tallies(0, splits, 1, candidate_features), expected
    )
    assert len(block._above) == 2


@pytest.mark.usefixtures("only_levelwise")
def test_forest_learns_two_feature_rule_exactly_and_round_trips(spark, tmp_path):
    df = matches(spark, "if(id % 10 < 4, 0, if(id DIV 10 % 10 < 7, 1, 2))")
    forest = fit_small_forest(df, ["first", "second", "constant"])
    assert dict(forest.importances())["constant"] == 0
    for row in forest.score(df).collect():
        assert (row.prob_a, row.prob_d, row.prob_h)[row.home_score] == 1
    forest.save(spark, str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    assert_same_rows(loaded.score(df).toArrow(), forest.score(df).toArrow())


@pytest.mark.usefixtures("only_levelwise")
def test_leaves_use_recency_weights_and_respect_min_samples_leaf(spark):
    date_expr = "date_sub(DATE '2024-09-01', if(id % 10 < 5, 1000, 0))"
    df = matches(spark, "if(id % 10 < 5, 0, 2)", date_expr)
    forest = fit_small_forest(df, ["first"], min_samples_leaf=2000)
    assert forest.groves[0].totalNumNodes == forest.tree_count
    assert forest.score(df).first().prob_a == pytest.approx(0.2, abs=0.02)


@pytest.mark.usefixtures("only_levelwise")
def test_batch_scoring_matches_row_by_row_scoring(spark):
    df = matches(spark, "pmod(hash(id % 170), 3)")
    forest = fit_small_forest(df, ["first", "second"], max_depth=7)
    unseen_df = df.selectExpr(
        "game_id", "first / 2 first", "if(second = 3, 'NaN', second) second"
    )
    assert "ArrowEvalPython" in get_physical_plan(forest.score(unseen_df))
    batch_predictions = forest.score(unseen_df).toArrow()
    forest.groves[0].full_trees = None
    assert_same_rows(batch_predictions, forest.score(unseen_df).toArrow())


@pytest.mark.usefixtures("only_levelwise")
def test_small_batch_traverses_all_trees_in_one_pass(spark, monkeypatch):
    [subforest] = fit_small_forest(
        matches(spark, "if(id % 10 < 4, 0, 2)"), ["first"]
    ).groves
    monkeypatch.setattr(
        voting, "places_at", traversal_spy := Mock(wraps=voting.places_at)
    )
    votes = subforest.full_trees.votes(np.array([[0.0, 3.0, 4.0]]))
    assert (
        votes.tolist() == [[5, 5, 0], [0, 0, 0], [0, 0, 5]]
        and traversal_spy.call_count == 1
    )


@pytest.mark.usefixtures("only_levelwise")
def test_histogram_training_does_not_create_ml_vectors(spark, monkeypatch):
    error_expr = F.raise_error(F.lit("A vector was made."))
    monkeypatch.setattr("formguide.models.inputs.array_to_vector", lambda _: error_expr)
    assert (
        fit_small_forest(matches(spark, "id % 3"), ["first"], max_depth=1).tree_count
        == 5
    )


def test_to_mllib_nodes_merges_sibling_leaves_with_same_class():
    away, home, empty = np.array([[3, 1, 0], [0, 1, 3], [0, 0, 0]]) * (1 + 1j)
    splits = [
        (1, 1, 0, 0, 0.0, [empty, home]),
        (0, 3, 0, 2, 1.0, [2 * away, home]),
        (0, 2, 0, 0, 1.0, [away, away]),
        (0, 1, 0, 1, 1.0, [2 * away, 2 * away + home]),
    ]
    nodes = to_mllib_nodes(np.array(splits, SPLIT_DTYPE), [[0.5, 1.5, 2.5]])
    assert nodes["treeID"].to_pylist() == [0, 0, 0, 0, 0, 1]
    structure = [
        (node["leftChild"], node["rawCount"]) for node in nodes["nodeData"].to_pylist()
    ]
    assert structure == [(1, 20), (-1, 8), (3, 12), (-1, 8), (-1, 4), (-1, 4)]
    votes = voting.PaddedTrees(nodes, 3).votes(np.array([[0.0, 2.5, 3.0]]))
    assert votes.tolist() == [[0.75, 0.75, 0], [0.5, 0.5, 0.5], [0.75, 0.75, 1.5]]


@pytest.mark.usefixtures("only_levelwise")
def test_scoring_importances_and_save_do_not_load_mllib_model(
    spark, monkeypatch, tmp_path
):
    df = matches(spark, "pmod(hash(id % 170), 3)")
    with monkeypatch.context() as patch:
        patch.setattr("formguide.models.grove_model.GroveModel.load", None)
        forest = fit_small_forest(df, ["first", "second", "constant"], max_depth=3)
        predictions = forest.score(df).toArrow()
        importances = dict(forest.importances())
        forest.save(spark, str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    assert importances == pytest.approx(dict(loaded.importances()), abs=1e-12)
    assert_same_rows(predictions, loaded.score(df).toArrow())


def test_build_subtree_selects_best_split_at_every_node(monkeypatch):
    monkeypatch.setattr("formguide.models.subtrees._HISTOGRAMS_AT_ONCE", 9)
    rng, num_rows = np.random.default_rng(1), 300
    bins = rng.integers(BINS, size=(3, num_rows))
    labels = rng.integers(CLASSES, size=num_rows)
    weights = rng.random(num_rows)
    counts = rng.integers(1, 4, num_rows)
    cells = (bins * CLASSES + labels).astype(np.uint8)
    splits = {
        s["node"]: s for s in build_subtree(cells, weights, counts, 5, 11, 4, 3, rng)
    }

    def compute_impurity(mask) -> float:
        class_weights = np.bincount(labels[mask], (weights * counts)[mask])
        return class_weights.sum() - (class_weights**2).sum() / class_weights.sum()

    def compute_gain(mask, feature: int, threshold: int) -> float:
        child_masks = mask & (bins[feature] <= threshold), mask & (
            bins[feature] > threshold
        )
        is_valid = min(counts[child_mask].sum() for child_mask in child_masks) >= 4
        return (
            compute_impurity(mask) - sum(map(compute_impurity, child_masks))
            if is_valid
            else 0
        )

    queue = [(5, np.ones(num_rows, bool))]
    for node, mask in queue:
        best_gain = (
            max(compute_gain(mask, *split) for split in np.ndindex(3, BINS))
            if node < 1 << 11
            else 0
        )
        if best_gain > 1e-9:
            _, _, feature, threshold, gain, child_stats = splits.pop(node)
            assert [gain, compute_gain(mask, feature, threshold)] == pytest.approx(
                [best_gain, best_gain]
            )
            left = mask & (bins[feature] <= threshold)
            assert child_stats.imag.sum(axis=1).tolist() == [
                counts[left].sum(),
                counts[mask ^ left].sum(),
            ]
            queue += [(2 * node, left), (2 * node + 1, mask ^ left)]
    assert len(queue) > 30 and not splits


@pytest.mark.usefixtures("only_levelwise")
@pytest.mark.parametrize("partition_rows", [1000, 3000])
def test_deep_trees_are_completed_by_subtree_tasks(
    spark, monkeypatch, tmp_path, partition_rows
):
    monkeypatch.setattr("formguide.models.inputs._PARTITION_ROWS", partition_rows)
    monkeypatch.setattr(levelwise, "_SUBTREE_ROWS", 1500)
    df = matches(spark, "pmod(hash(id % 100), 3)")
    forest = fit_small_forest(
        df, ["first", "second"], max_depth=None, min_samples_leaf=5
    )
    for row in forest.score(df).collect():
        assert (row.prob_a, row.prob_d, row.prob_h)[row.home_score] == pytest.approx(1)
    forest.save(spark, str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    unseen_df = df.selectExpr(
        "game_id", "first / 2 first", "if(second = 3, 'NaN', second) second"
    )
    assert_same_rows(
        loaded.score(unseen_df).toArrow(), forest.score(unseen_df).toArrow()
    )


@pytest.mark.usefixtures("only_levelwise")
def test_histogram_boosting_matches_mllib_predictions(spark, monkeypatch):
    monkeypatch.setitem(baselines._BOOSTING_SETTINGS, "maxIter", 3)
    date_expr = "date_sub(DATE '2024-09-01', int(id % 701))"
    df = matches(spark, "pmod(hash(id % 170), 3)", date_expr).withColumn(
        "result", match_result()
    )

    def fit_and_predict(training_data) -> np.ndarray:
        scored_df = baselines.fit_boosted_trees(training_data).score(df)
        return np.array([row[-3:] for row in sorted(scored_df.collect())])

    with training_set(df, ["2425"], ["first", "second", "constant"]) as training_data:
        expected = fit_and_predict(replace(training_data, partitions=1))
        monkeypatch.delattr(baselines, "GBTClassifier")
        np.testing.assert_allclose(fit_and_predict(training_data), expected, atol=1e-9)
