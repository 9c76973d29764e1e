"""Projected end-of-season league standings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.config import (
    DRAW_POINTS,
    NEUTRAL_FORM_POINTS,
    PLACEHOLDER_TEAM,
    WIN_POINTS,
)
from formguide.functions.outcomes import is_played, match_points
from formguide.functions.probabilities import has_valid_probabilities
from formguide.operators.ordered import with_running_total
from formguide.operators.sides import explode_sides
from formguide.operators.skew import lookup_join
from formguide.runtime import checkpoint

# Round projections before ranking so that floating-point summation order does not break ties.
_RANK_DECIMALS = 6


def _with_ranks(standings: DataFrame) -> DataFrame:
    """Rank teams using a running count over distinct projections, which scales to very large cups."""
    keyed = standings.withColumn("place", -F.round("projected_points", _RANK_DECIMALS))
    tie_counts = checkpoint(keyed.groupBy("league", "place").count())
    ranks = with_running_total(
        tie_counts, "league", ["place"], F.col("count"), "so_far"
    ).selectExpr("league", "place", "int(so_far - count + 1) AS projected_rank")
    return lookup_join(keyed, ranks, ["league", "place"]).select(
        *standings.columns, "projected_rank"
    )


def project_standings(matches: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute current points, projected points and projected rank per league and team.

    Each remaining match contributes the team's expected points from its forecast. If there is no
    valid forecast, or it names a different team on that side, the neutral 1.5 points are used.
    """
    side_forecasts = forecasts.where(has_valid_probabilities()).select(
        "game_id",
        *(
            F.struct(
                F.col(f"{side}_team").alias("team"),
                (WIN_POINTS * F.col(win_col) + DRAW_POINTS * F.col("prob_d")).alias(
                    "points"
                ),
            ).alias(f"{side}_forecast")
            for side, win_col in (("home", "prob_h"), ("away", "prob_a"))
        ),
    )
    team_matches = (
        explode_sides(
            matches.where("league IS NOT NULL").join(side_forecasts, "game_id", "left")
        )
        .where(F.col("team") != PLACEHOLDER_TEAM)
        .withColumn("forecast", F.expr("if(is_away, away_forecast, home_forecast)"))
    )
    expected_points = F.when(
        ~is_played() & F.expr("forecast.team = team"), F.col("forecast.points")
    )
    projected_points = F.coalesce(
        F.when(is_played(), match_points()), expected_points, F.lit(NEUTRAL_FORM_POINTS)
    )
    standings = team_matches.groupBy("league", "team").agg(
        F.count_if(is_played()).alias("played_count"),
        F.sum(match_points()).alias("points"),
        F.count_if(~is_played()).alias("remaining_count"),
        F.count(expected_points).alias("forecast_count"),
        F.sum(projected_points).alias("projected_points"),
    )
    return _with_ranks(checkpoint(standings))
