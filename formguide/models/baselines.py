"""Baseline models to compare with the forest: logistic regression and gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from formguide.config import OUTCOMES
from formguide.models.boosting import Boosters, fit_boosters
from formguide.models.inputs import (
    TrainingSet,
    feature_array,
    partition_for_iterative_fit,
    with_probabilities,
    with_feature_vector,
)
from formguide.models.voting import sum_class_probabilities
from formguide.runtime import run_concurrently

# With a tighter tolerance, changes in the loss fall below rounding error and the line search fails.
_LOGISTIC_SETTINGS = {"maxIter": 1000, "tol": 1e-7}

# Use few, shallow trees: match results are mostly noise, so deeper boosting quickly overfits.
_BOOSTING_SETTINGS = {
    "maxIter": 30,
    "maxDepth": 3,
    "stepSize": 0.1,
    "minInstancesPerNode": 20,
}


@dataclass(frozen=True)
class Logistic:
    """A fitted multinomial logistic regression."""

    model: LogisticRegressionModel
    features: Sequence[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the three outcome probability columns."""
        scored = self.model.transform(with_feature_vector(rows, self.features))
        scored = scored.withColumn("_chances", vector_to_array("probability"))
        prob_exprs = [f"_chances[{i}]" for i in range(len(OUTCOMES))]
        return with_probabilities(scored, prob_exprs, keep=rows.columns)

    def slopes(self, feature: str) -> dict[str, float]:
        """Return the coefficient of ``feature`` for each outcome."""
        coefficients = self.model.coefficientMatrix.toArray()[
            :, self.features.index(feature)
        ]
        return dict(zip(OUTCOMES, coefficients.tolist()))


def fit_logistic(
    training: TrainingSet, features: Sequence[str] | None = None
) -> Logistic:
    """Fit an L2-regularised multinomial logistic regression.

    The objective is the weighted sum of log losses plus half the sum of squared coefficients. MLlib
    averages the losses instead, so ``regParam`` is one over the total weight. ``features`` defaults
    to all training features, which are not standardised for the penalty.
    """
    features = tuple(features or training.features)
    indices = [training.features.index(feature) for feature in features]
    slicer = VectorSlicer(inputCol="features", outputCol="chosen", indices=indices)
    rows = slicer.transform(training.rows).selectExpr(
        "chosen AS features", "label", "weight"
    )
    regression = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        standardization=False,
        regParam=1 / training.weight_sum,
        **_LOGISTIC_SETTINGS,
    )
    return Logistic(
        regression.fit(partition_for_iterative_fit(rows, training.size)), features
    )


@dataclass(frozen=True)
class BoostedTrees:
    """One-vs-rest boosted models, one per outcome, since MLlib's GBT classifier is binary only."""

    models: list[GBTClassificationModel]
    features: Sequence[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the three outcome probability columns, normalised to sum to 1."""
        scored = with_feature_vector(rows, self.features)
        for outcome, model in zip(OUTCOMES, self.models):
            probability = vector_to_array("probability")[1].alias(f"_chance_{outcome}")
            scored = model.transform(scored).select(*scored.columns, probability)
        prob_exprs = [f"_chance_{outcome}" for outcome in OUTCOMES]
        return with_probabilities(scored, prob_exprs, keep=rows.columns)


@dataclass(frozen=True)
class BinnedBoostedTrees:
    """Like ``BoostedTrees``, but fitted on binned rows."""

    boosters: Boosters
    features: Sequence[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the three outcome probability columns, normalised to sum to 1."""
        probs = sum_class_probabilities(
            [self.boosters], feature_array(rows, self.features)
        )
        prob_exprs = [f"_chances[{i}]" for i in range(len(OUTCOMES))]
        return with_probabilities(
            rows.withColumn("_chances", probs), prob_exprs, keep=rows.columns
        )


def fit_boosted_trees(
    training: TrainingSet, seed: int = 42
) -> BoostedTrees | BinnedBoostedTrees:
    """Fit the three one-vs-rest boosted models concurrently.

    Uses histogram-based boosting when the training set is large enough to justify binning.
    """
    if training.partitions > 1:
        params = ("maxIter", "maxDepth", "stepSize", "minInstancesPerNode")
        boosters = fit_boosters(
            training.binned(), *(_BOOSTING_SETTINGS[param] for param in params)
        )
        return BinnedBoostedTrees(boosters, training.features)

    def fit_one_vs_rest(label: int) -> GBTClassificationModel:
        rows = training.rows.selectExpr(
            "features", f"double(label = {label}) AS label", "weight"
        )
        return GBTClassifier(weightCol="weight", seed=seed, **_BOOSTING_SETTINGS).fit(
            rows
        )

    fit_jobs = [partial(fit_one_vs_rest, label) for label in range(len(OUTCOMES))]
    models = run_concurrently(
        training.rows.sparkSession, fit_jobs, training.concurrent_fits
    )
    return BoostedTrees(models, training.features)
