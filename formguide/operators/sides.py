"""Reshape between one row per match and one row per side (home or away)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.functions.outcomes import match_points
from formguide.operators.ordered import with_running_total

# Sort keys for a team's entries: within a day, and across its full history.
SIDE_KEY = ("game_id", "is_away")
ENTRY_ORDER = ("match_date", *SIDE_KEY)

_HAS_TEAM_AND_DATE = "team IS NOT NULL AND match_date IS NOT NULL"


def explode_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into a home and an away row, adding team-relative columns."""
    return matches.selectExpr("*", "explode(array(false, true)) AS is_away").selectExpr(
        "*",
        "if(is_away, away_team, home_team) AS team",
        "if(is_away, home_team, away_team) AS opponent",
        "if(is_away, away_score, home_score) AS goals_for",
        "if(is_away, home_score, away_score) AS goals_against",
    )


def get_team_entries(matches: DataFrame) -> DataFrame:
    """Return team history entries: sides with a non-null team and match date."""
    return explode_sides(matches).where(_HAS_TEAM_AND_DATE)


def get_sides_without_entry(matches: DataFrame) -> DataFrame:
    """Return sides that have no history entry because their team or match date is null."""
    return explode_sides(matches).where(f"NOT ({_HAS_TEAM_AND_DATE})")


def _pivot_sides(sides: DataFrame, measures: Sequence[str]) -> DataFrame:
    home = [F.expr(f"max(if(is_away, NULL, {m})) AS home_{m}") for m in measures]
    away = [F.expr(f"max(if(is_away, {m}, NULL)) AS away_{m}") for m in measures]
    # A game's two sides come from different tasks, so partial aggregation before the shuffle
    # would not reduce the data.
    return sides.repartition("game_id").groupBy("game_id").agg(*home, *away)


def join_side_measures(
    matches: DataFrame,
    entries: DataFrame,
    measures: Sequence[str],
    ids_only: bool = False,
) -> DataFrame:
    """Join the entries' ``measures`` to the matches as ``home_*`` and ``away_*`` columns.

    Sides without an entry get nulls. The shuffle key is the unique ``game_id``, so no team can
    cause skew. ``ids_only`` omits the other match columns, which avoids a join.
    """
    if ids_only:
        missing_sides = get_sides_without_entry(matches).select(*SIDE_KEY)
        return _pivot_sides(
            entries.unionByName(missing_sides, allowMissingColumns=True), measures
        )
    # Both tables have one row per match, so neither is a good broadcast candidate.
    return matches.join(
        _pivot_sides(entries, measures).hint("merge"), "game_id", "left"
    )


def build_team_timeline(matches: DataFrame) -> DataFrame:
    """Return every side with its points and 1-based ``match_number`` in its team's history."""
    columns = [*ENTRY_ORDER, "team", "opponent", "goals_for", "goals_against"]
    entries = get_team_entries(matches).select(*columns)
    numbered = with_running_total(
        entries, "team", ENTRY_ORDER, F.lit(1), "match_number"
    )
    unnumbered = get_sides_without_entry(matches).select(*columns)
    return numbered.unionByName(unnumbered, allowMissingColumns=True).select(
        "game_id",
        F.expr("if(is_away, 'away', 'home') AS side"),
        "team",
        "opponent",
        "match_date",
        "goals_for",
        "goals_against",
        match_points().alias("points"),
        "match_number",
    )
