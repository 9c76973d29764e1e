"""Recent form and rest features, computed only from a team's prior entries to avoid leakage."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formguide.config import (
    FORM_WINDOW,
    NEUTRAL_FORM_POINTS,
    NEUTRAL_GOAL_DIFFERENCE,
    NEUTRAL_REST_DAYS,
    SIDES,
)
from formguide.functions.outcomes import home_away_diff, is_played, match_points
from formguide.operators.ordered import apply_lookback_window
from formguide.operators.sides import ENTRY_ORDER, join_side_measures, get_team_entries

# Default value of each per-side measure for a team with no history.
_NEUTRAL_DEFAULTS = {
    "form_pts": NEUTRAL_FORM_POINTS,
    "form_gd": NEUTRAL_GOAL_DIFFERENCE,
    "team_rest_days": NEUTRAL_REST_DAYS,
}
MEASURES = tuple(_NEUTRAL_DEFAULTS)

# Match columns required to compute form and rest.
FORM_INPUTS = (
    "game_id",
    "match_date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
)

_TOLERANCE = 1e-9


def _mean_form(margins: Collection[str]) -> dict[str, Column]:
    """Return mean points and goal difference from SQL goal margin expressions, ignoring nulls."""
    non_null_count = F.expr(
        " + ".join(f"int({margin} IS NOT NULL)" for margin in margins)
    )
    goal_diff = F.expr(" + ".join(f"zeroifnull({margin})" for margin in margins))
    points = sum(match_points(margin, "0") for margin in margins)
    return {
        "form_pts": F.try_divide(points, non_null_count),
        "form_gd": F.try_divide(goal_diff, non_null_count),
    }


@dataclass(frozen=True)
class FormRule:
    """Defines the lookback window used to compute a team's form.

    By default it covers the previous ``window`` entries, and unplayed entries score no points.
    With ``played_only`` they are skipped, so the unplayed matches before a distant fixture are
    not treated as a losing streak.
    """

    window: int = FORM_WINDOW
    played_only: bool = False

    @property
    def kinds(self) -> list[str]:
        """Columns that group entries into categories, each needing its own lookback rows."""
        return ["played"] if self.played_only else []

    def __call__(self, entries: DataFrame, window_spec: WindowSpec) -> DataFrame:
        """Add the per-side measures to entries; they are null where there is no history."""
        with_form = self._over_played if self.played_only else self._over_all
        rest_days = F.datediff("match_date", F.lag("match_date").over(window_spec))
        return with_form(entries, window_spec).withColumn("team_rest_days", rest_days)

    def _over_all(self, entries: DataFrame, window_spec: WindowSpec) -> DataFrame:
        lookback = window_spec.rowsBetween(-self.window, -1)
        return entries.withColumns(
            {
                "form_pts": F.avg(match_points()).over(lookback),
                "form_gd": F.avg("goals_for").over(lookback)
                - F.avg("goals_against").over(lookback),
            }
        )

    def _over_played(self, entries: DataFrame, window_spec: WindowSpec) -> DataFrame:
        # The goal margin is null exactly for unplayed entries, so IGNORE NULLS skips them.
        margins = {
            f"_margin_{offset}": F.expr(
                f"lag(double(goals_for) - goals_against, {offset}) IGNORE NULLS"
            ).over(window_spec)
            for offset in range(1, self.window + 1)
        }
        return (
            entries.withColumns(margins).withColumns(_mean_form(margins)).drop(*margins)
        )


def build_form_entries(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Return team entries with the columns required by ``FormRule``, plus ``extra_cols``."""
    return get_team_entries(matches).select(
        "team",
        *ENTRY_ORDER,
        "goals_for",
        "goals_against",
        is_played().alias("played"),
        *extra_cols,
    )


def finalise_form_features(matches: DataFrame) -> DataFrame:
    """Fill in neutral defaults for sides with no history and add the three home-away differences."""
    filled_cols = {
        f"{side}_{measure}": F.coalesce(f"{side}_{measure}", F.lit(default))
        for side in SIDES
        for measure, default in _NEUTRAL_DEFAULTS.items()
    }
    return matches.withColumns(filled_cols).withColumns(
        {
            "form_pts_diff": home_away_diff("form_pts"),
            "form_gd_diff": home_away_diff("form_gd"),
            "rest_days_diff": home_away_diff("team_rest_days"),
        }
    )


def with_form_and_rest(
    matches: DataFrame, rule: FormRule = FormRule(), ids_only: bool = False
) -> DataFrame:
    """Add home and away form and rest days, computed across all leagues and seasons.

    With ``ids_only``, ``game_id`` is the only column retained from ``matches``.
    """
    side_measures = apply_lookback_window(
        build_form_entries(matches), "team", ENTRY_ORDER, rule, rule.window, rule.kinds
    )
    return finalise_form_features(
        join_side_measures(matches, side_measures, MEASURES, ids_only)
    )


def find_form_changes(old_store: DataFrame, new_store: DataFrame) -> DataFrame:
    """Return games present in both stores whose form or rest values differ."""

    def any_changed_sql(*measures: str) -> str:
        columns = [f"{side}_{measure}" for side in SIDES for measure in measures]
        return " OR ".join(f"abs(old.{c} - new.{c}) > {_TOLERANCE}" for c in columns)

    old = with_form_and_rest(old_store, ids_only=True).alias("old")
    new = with_form_and_rest(new_store, ids_only=True).alias("new")
    return (
        old.join(new.hint("merge"), "game_id")
        .selectExpr(
            "game_id",
            f"{any_changed_sql('form_pts', 'form_gd')} AS form_changed",
            f"{any_changed_sql('team_rest_days')} AS rest_changed",
        )
        .where("form_changed OR rest_changed")
    )


def get_latest_results(matches: DataFrame, window_size: int = FORM_WINDOW) -> DataFrame:
    """Return each team's ``played_count`` and an array of its last ``window_size`` ``results``.

    Only played matches count. The count and the rank limit both run before and after the shuffle.
    """
    entries = get_team_entries(matches.where(is_played()))
    recency_window = Window.partitionBy("team").orderBy(*map(F.desc, ENTRY_ORDER))
    results = (
        entries.withColumn("age", F.row_number().over(recency_window))
        .where(f"age <= {window_size}")
        .groupBy("team")
        .agg(
            F.collect_list(F.struct(*ENTRY_ORDER, "goals_for", "goals_against")).alias(
                "results"
            )
        )
    )
    return (
        entries.groupBy("team")
        .agg(F.count("*").alias("played_count"))
        .join(results, "team")
    )


def update_form(
    existing: DataFrame, incoming: DataFrame, window_size: int = FORM_WINDOW
) -> DataFrame:
    """Merge two ``get_latest_results`` outputs into the current form of teams in ``incoming``."""
    previous = existing.selectExpr(
        "team", "played_count AS known_count", "results AS known_results"
    )
    sorted_results_sql = (
        "sort_array(concat(results, coalesce(known_results, array())), false)"
    )
    merged = incoming.join(previous, "team", "left").selectExpr(
        "team",
        "played_count + zeroifnull(known_count) AS played_count",
        f"slice({sorted_results_sql}, 1, {window_size}) AS results",
    )
    margins = [
        f"(double(get(results, {i}).goals_for) - get(results, {i}).goals_against)"
        for i in range(window_size)
    ]
    last_played = F.expr("results[0].match_date")
    return merged.withColumns({"last_played": last_played, **_mean_form(margins)})
