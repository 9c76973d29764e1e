"""Predictions and losses computed from the ``prob_a``, ``prob_d`` and ``prob_h`` columns."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from formguide.config import DRAW_MARGIN, PROBABILITY_COLUMNS

_EPSILON = sys.float_info.epsilon


def has_valid_probabilities() -> Column:
    """Return whether all three probabilities are in [0, 1]. Null and NaN are not valid."""
    return F.expr(" AND ".join(f"{p} >= 0 AND {p} <= 1" for p in PROBABILITY_COLUMNS))


def confidence() -> Column:
    """Return the highest outcome probability."""
    return F.greatest(*PROBABILITY_COLUMNS)


def most_likely_outcome() -> Column:
    """Return the most probable outcome, breaking ties in favour of ``A``, then ``D``."""
    return F.expr(
        "CASE WHEN prob_a >= prob_d AND prob_a >= prob_h THEN 'A'"
        " WHEN prob_d >= prob_h THEN 'D' ELSE 'H' END"
    )


def top_two_margin() -> Column:
    """Return the difference between the two highest probabilities."""
    median = F.expr(
        "greatest(least(prob_a, prob_d), least(greatest(prob_a, prob_d), prob_h))"
    )
    return confidence() - median


def predict_with_draw_margin(margin: float = DRAW_MARGIN) -> Column:
    """Predict ``D`` if the top two probabilities are within ``margin``, else the top outcome.

    A draw is rarely the most likely outcome, so it would rarely be predicted without a margin.
    """
    return F.when(top_two_margin() <= margin, "D").otherwise(most_likely_outcome())


def row_log_loss(result: str = "result") -> Column:
    """Compute per-row log loss, clipping the probability to keep the loss finite."""
    label_prob = (
        f"CASE {result} WHEN 'A' THEN prob_a WHEN 'D' THEN prob_d ELSE prob_h END"
    )
    return F.expr(
        f"-ln(greatest({_EPSILON!r}D, least({1 - _EPSILON!r}D, {label_prob})))"
    )
