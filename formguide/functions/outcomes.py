"""Column expressions that derive match status, results and points from scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formguide.config import DRAW_POINTS, OUTCOMES, WIN_POINTS


def is_played(home: str = "home_score", away: str = "away_score") -> Column:
    """Return whether both scores are non-null."""
    return F.expr(f"{home} IS NOT NULL AND {away} IS NOT NULL")


def play_status(home: str = "home_score", away: str = "away_score") -> Column:
    """Return ``played`` if both scores are non-null, otherwise ``unplayed``."""
    return F.when(is_played(home, away), "played").otherwise("unplayed")


def match_result(home: str = "home_score", away: str = "away_score") -> Column:
    """Return the result as ``H``, ``D`` or ``A``, or null if either score is null."""
    return F.expr(
        f"CASE WHEN {home} > {away} THEN 'H' WHEN {home} = {away} THEN 'D'"
        f" WHEN {home} < {away} THEN 'A' END"
    )


def match_points(scored: str = "goals_for", conceded: str = "goals_against") -> Column:
    """Return a team's league points for a match, or 0 if the match has no result."""
    return F.expr(
        f"CASE WHEN {scored} > {conceded} THEN {WIN_POINTS}"
        f" WHEN {scored} = {conceded} THEN {DRAW_POINTS} ELSE 0 END"
    )


def outcome_label(result: str = "result") -> Column:
    """Encode a result as a class index: 0, 1 or 2 for ``A``, ``D`` or ``H``."""
    branches = " ".join(
        f"WHEN '{outcome}' THEN {i}" for i, outcome in enumerate(OUTCOMES)
    )
    return F.expr(f"CASE {result} {branches} END")


def home_away_diff(metric: str) -> Column:
    """Return ``home_<metric>`` minus ``away_<metric>``."""
    return F.expr(f"home_{metric} - away_{metric}")
