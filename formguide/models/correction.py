"""Calibrate a forest's probabilities on held-out matches.

A forest of shallow trees is underconfident about clear favourites. A multinomial logistic
regression on its log probabilities corrects this (Kull et al., "Dirichlet calibration", 2019).
"""

import json
import sys
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.config import OUTCOMES, PROBABILITY_COLUMNS
from formguide.functions.outcomes import outcome_label
from formguide.models.inputs import partition_for_iterative_fit, with_probabilities
from formguide.operators.quality import count_by
from formguide.sources import files

RAW_COLUMNS = ("raw_a", "raw_d", "raw_h")

_LOG_PROBABILITY_EXPRS = [
    f"ln(greatest({raw}, {sys.float_info.epsilon!r}D))" for raw in RAW_COLUMNS
]
# The three log probabilities are nearly collinear, so the fit needs a tight tolerance.
_SETTINGS = {"maxIter": 1000, "tol": 1e-10}


def rename_probabilities_to_raw(forecasts: DataFrame) -> DataFrame:
    """Rename the probability columns to ``RAW_COLUMNS``."""
    return forecasts.withColumnsRenamed(dict(zip(PROBABILITY_COLUMNS, RAW_COLUMNS)))


@dataclass(frozen=True)
class Correction:
    """Calibrator with three coefficients and an intercept per outcome. A no-op without weights."""

    weights: list[list[float]] | None = None

    @classmethod
    def fit(cls, held_out: DataFrame) -> "Correction":
        """Fit to raw forecasts, minimising total log loss plus half the sum of squared coefficients.

        If an outcome never appears in ``result``, its intercept has no optimum, so a no-op
        calibrator is returned.
        """
        counts = count_by(held_out, F.col("result"))
        if not all(counts[outcome] for outcome in OUTCOMES):
            return cls()
        examples = held_out.select(
            array_to_vector(F.array(*map(F.expr, _LOG_PROBABILITY_EXPRS))).alias(
                "features"
            ),
            outcome_label().cast("double").alias("label"),
        )
        regression = LogisticRegression(
            family="multinomial",
            standardization=False,
            regParam=1 / counts.total(),
            **_SETTINGS,
        )
        model = regression.fit(partition_for_iterative_fit(examples, counts.total()))
        params = zip(
            model.coefficientMatrix.toArray().tolist(), model.interceptVector.tolist()
        )
        return cls([[*coefficients, intercept] for coefficients, intercept in params])

    def apply(self, forecasts: DataFrame) -> DataFrame:
        """Add calibrated probability columns to raw forecasts."""
        if self.weights is None:
            return forecasts.withColumns(
                dict(zip(PROBABILITY_COLUMNS, map(F.col, RAW_COLUMNS)))
            )
        logits = [
            " + ".join(
                f"{weight!r}D * {term}"
                for weight, term in zip(row, [*_LOG_PROBABILITY_EXPRS, "1"])
            )
            for row in self.weights
        ]
        exp_logits = [
            f"exp({logit} - greatest({', '.join(logits)}))" for logit in logits
        ]
        return with_probabilities(forecasts, exp_logits, keep=forecasts.columns)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new directory."""
        files.create_text_atomically(
            spark, f"{path}/weights.json", json.dumps(self.weights)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Correction":
        """Load a saved calibrator from ``path``."""
        return cls(json.loads(files.read_text(spark, f"{path}/weights.json")))
