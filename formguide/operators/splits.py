"""Training data selection, train/validation splits and sample weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.config import HALF_LIFE_DAYS, OUTCOMES, PROBABILITY_COLUMNS, Seasons
from formguide.functions.outcomes import is_played, match_result
from formguide.functions.probabilities import has_valid_probabilities
from formguide.functions.seasons import recency_weight
from formguide.operators.features import filter_seasons
from formguide.runtime import records


def filter_trainable_matches(matches: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """Return the played matches in ``seasons`` that have a match date."""
    return (
        filter_seasons(matches, seasons)
        .where(is_played())
        .where("match_date IS NOT NULL")
    )


def split_by_season(matches: DataFrame, seasons: Seasons) -> DataFrame:
    """Return the trainable matches with a ``split_name`` assigned by season, not at random."""
    split_name = F.when(F.col("season") == seasons.validation, "validation").otherwise(
        "train"
    )
    return filter_trainable_matches(matches, seasons.finished).withColumn(
        "split_name", split_name
    )


def with_recency_weights(
    matches: DataFrame,
    reference_df: DataFrame | None = None,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Add ``days_old`` and ``weight`` relative to the latest match date in ``reference_df``.

    ``reference_df`` defaults to ``matches``.
    """
    latest_date = (
        (matches if reference_df is None else reference_df)
        .agg(F.max("match_date"))
        .scalar()
    )
    return matches.withColumn(
        "days_old", F.datediff(latest_date, "match_date")
    ).withColumn("weight", recency_weight(F.col("days_old"), half_life_days))


def describe_split(
    split_df: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Summarise each split's size, class distribution and dates, plus the training weight range."""
    summary = (
        split_df.withColumn("result", match_result())
        .groupBy("split_name")
        .agg(
            F.expr("count(*) AS match_count"),
            *(F.expr(f"avg(int(result = '{o}')) AS share_{o.lower()}") for o in "HDA"),
            F.expr("min(match_date) AS first_date"),
            F.expr("max(match_date) AS last_date"),
        )
    )
    is_train = F.expr("split_name = 'train'")
    min_weight = recency_weight(F.datediff("last_date", "first_date"), half_life_days)
    return summary.withColumns(
        {
            "min_weight": F.when(is_train, min_weight),
            "max_weight": F.when(is_train, 1.0),
        }
    )


def build_class_prior_forecasts(split_df: DataFrame) -> DataFrame:
    """Forecast each validation match using the class priors of the training split.

    This uses no features, so it is the baseline that a model has to beat.
    """
    results = split_df.withColumn("result", match_result())
    prior_exprs = [
        F.expr(f"avg(int(result = '{outcome}'))").alias(prob_col)
        for outcome, prob_col in zip(OUTCOMES, PROBABILITY_COLUMNS)
    ]
    [priors] = records(results.where("split_name = 'train'").select(*prior_exprs))
    forecast = {
        prob_col: F.lit(prior).cast("double") for prob_col, prior in priors.items()
    }
    return (
        results.where("split_name = 'validation'")
        .withColumns(forecast)
        .where(has_valid_probabilities())
    )
