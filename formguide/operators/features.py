"""Match-day ratings and the 24 model features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.config import FEATURES
from formguide.functions.outcomes import is_played, match_result
from formguide.operators import form
from formguide.operators.asof import asof_join
from formguide.operators.imputation import (
    CHANGES,
    LEVELS,
    home_away_columns,
    impute_ratings,
)
from formguide.operators.sides import SIDE_KEY, join_side_measures, get_team_entries

SIDE_MEASURES = (*LEVELS, *CHANGES, *form.MEASURES)


def filter_seasons(matches: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """Keep rows whose season code exactly matches one of ``seasons``."""
    return matches.where(F.col("season").isin(list(seasons)))


def dataset_name() -> Column:
    """Return ``training`` for played matches and ``to_predict`` otherwise."""
    return F.when(is_played(), "training").otherwise("to_predict")


def get_rating_columns(ratings: Sequence[DataFrame]) -> list[str]:
    """Return the value columns of rating tables keyed by ``team`` and ``valid_from``."""
    return [
        c for table in ratings for c in table.columns if c not in ("team", "valid_from")
    ]


def build_rated_entries(
    matches: DataFrame, *ratings: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per side that has a team and a date, with its ratings as of match day.

    Each table in ``ratings`` is unique on ``team`` and ``valid_from`` and may have any measure
    columns. ``keep`` lists the match columns to pass through.
    """
    entries = get_team_entries(matches).select("team", "match_date", *SIDE_KEY, *keep)
    return asof_join(entries, ratings, "team", "match_date", SIDE_KEY)


def with_ratings(
    matches: DataFrame, *ratings: DataFrame, ids_only: bool = False
) -> DataFrame:
    """Add the home and away values of every measure in ``ratings``, as of match day.

    With ``ids_only``, ``game_id`` is the only column retained from ``matches``.
    """
    entries = build_rated_entries(matches, *ratings)
    return join_side_measures(matches, entries, get_rating_columns(ratings), ids_only)


def build_feature_rows(imputed: DataFrame, match_columns: Sequence[str]) -> DataFrame:
    """Build final feature rows from matches with a ``dataset``, imputed ratings, form and rest."""
    return form.finalise_form_features(imputed).select(
        *(c for c in match_columns if c not in FEATURES),
        *FEATURES,
        match_result().alias("result"),
        "dataset",
    )


def revert_imputation(features: DataFrame, match_columns: Sequence[str]) -> DataFrame:
    """Recover home and away measures from feature rows, resetting imputed ratings to null."""
    ratings = (
        F.expr(f"if({c}_missing, NULL, {c}) AS {c}")
        for c in home_away_columns(LEVELS + CHANGES)
    )
    return features.select(*match_columns, *ratings, *home_away_columns(form.MEASURES))


def _finalise_features(
    match_measures: DataFrame, match_columns: Sequence[str]
) -> DataFrame:
    imputed = impute_ratings(
        match_measures.withColumn("dataset", dataset_name()), partition_by=["dataset"]
    )
    return build_feature_rows(imputed, match_columns)


def with_side_measures(
    entries: DataFrame, elo: DataFrame, squads: DataFrame, rule: form.FormRule
) -> DataFrame:
    """Add ratings, form and rest to ``build_form_entries`` output in one shuffle and sort by team."""
    return asof_join(
        entries,
        [elo.select("team", "valid_from", "elo"), squads],
        key="team",
        time="match_date",
        tiebreak=SIDE_KEY,
        step=rule,
        depth=rule.window,
        kinds=rule.kinds,
    ).select(*entries.columns, *SIDE_MEASURES)


def build_match_features(
    matches: DataFrame,
    elo: DataFrame,
    squads: DataFrame,
    rule: form.FormRule = form.FormRule(),
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Add the 24 features, the ``result`` and the ``dataset`` to played and unplayed matches.

    ``elo`` and ``squads`` have one row per team and day. An intermediate step materialises the
    matches, which prevents column pruning; use ``leave_out`` to drop unneeded columns up front.
    """
    sides = with_side_measures(form.build_form_entries(matches), elo, squads, rule)
    side_measures = sides.select(*SIDE_KEY, *SIDE_MEASURES)
    pruned = matches.drop(*leave_out)
    return _finalise_features(
        join_side_measures(pruned, side_measures, SIDE_MEASURES), pruned.columns
    )


def build_features_from_ratings(
    rated_matches: DataFrame, rule: form.FormRule = form.FormRule()
) -> DataFrame:
    """Like ``build_match_features``, but for matches that already have home and away ratings."""
    return _finalise_features(
        form.with_form_and_rest(rated_matches, rule), rated_matches.columns
    )


def build_elo_features(matches: DataFrame, elo: DataFrame) -> DataFrame:
    """Build only the Elo features and ``result``, skipping the squad and form computations."""
    rated = with_ratings(matches, elo).drop(
        "home_team", "away_team", "home_xg", "away_xg"
    )
    return impute_ratings(rated, levels=["elo"], changes=[]).withColumn(
        "result", match_result()
    )
