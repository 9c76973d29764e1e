"""Views of the published forecasts for the presentation layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formguide.config import DRAW_MARGIN, MAIN_LEAGUES, PROBABILITY_COLUMNS
from formguide.operators import forecasts
from formguide.plans.inputs import resolve_store, read_published_forecasts
from formguide.settings import get_active_seasons

# Default searches, used when the caller provides none.
SAVED_SEARCHES = (
    forecasts.FixtureFilter(name="default"),
    forecasts.FixtureFilter(
        name="team",
        team="united|ü",
        first_date=date(2026, 10, 15),
        last_date=date(2027, 4, 30),
    ),
    forecasts.FixtureFilter(
        name="cup", league="INT-Meridian Cup", hide_limited_data=True
    ),
)


def fixture_search(
    spark: SparkSession,
    data_dir: str,
    forecasts_dir: str | None = None,
    league: str | None = MAIN_LEAGUES[0],
    team: str | None = "rovers|ö",
    literal: bool = False,
    first_date: date | None = date(2026, 10, 15),
    last_date: date | None = date(2027, 4, 30),
    hide_limited_data: bool = True,
) -> DataFrame:
    """Filter forecasts by league, team pattern and date range, and sort them by date.

    Pass ``None`` to disable a filter. ``team`` is a regular expression unless ``literal`` is set.
    """
    fixture_filter = forecasts.FixtureFilter(
        league, team, literal, first_date, last_date, hide_limited_data
    )
    filtered_df = forecasts.matching_fixtures(
        read_published_forecasts(spark, data_dir, forecasts_dir), fixture_filter
    )
    return forecasts.in_date_order(filtered_df).select(
        "game_id",
        "league",
        "match_date",
        "home_team",
        "away_team",
        *PROBABILITY_COLUMNS
    )


def draw_margin_decisions(
    spark: SparkSession,
    data_dir: str,
    forecasts_dir: str | None = None,
    margin: float = DRAW_MARGIN,
) -> DataFrame:
    """Convert probabilities to predictions: the most likely outcome, or a draw for close matches."""
    predictions_df = forecasts.with_calls(
        read_published_forecasts(spark, data_dir, forecasts_dir), margin
    )
    return predictions_df.select(
        "game_id", "predicted", "predicted_argmax", "confidence"
    )


def decision_distribution(
    spark: SparkSession,
    data_dir: str,
    forecasts_dir: str | None = None,
    margin: float = DRAW_MARGIN,
) -> DataFrame:
    """Compare the distribution of predicted outcomes with and without the draw margin."""
    predictions_df = forecasts.with_calls(
        read_published_forecasts(spark, data_dir, forecasts_dir), margin
    )
    return forecasts.call_shares(predictions_df)


def next_fixtures(
    spark: SparkSession,
    data_dir: str,
    forecasts_dir: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return forecasts for the earliest fixtures in the five main leagues."""
    predictions_df = forecasts.with_calls(
        read_published_forecasts(spark, data_dir, forecasts_dir)
    )
    return forecasts.earliest_fixtures(predictions_df, limit=limit)


def fixture_cards(
    spark: SparkSession, data_dir: str, forecasts_dir: str | None = None
) -> DataFrame:
    """Build a display card per forecast: title, date, integer percentages and limited-data badge."""
    return forecasts.display_cards(
        read_published_forecasts(spark, data_dir, forecasts_dir)
    )


def fixture_search_cards(
    spark: SparkSession,
    data_dir: str,
    forecasts_dir: str | None = None,
    searches: Sequence[forecasts.FixtureFilter] = SAVED_SEARCHES,
) -> DataFrame:
    """Return each search's display cards, numbered in date order, with its result count."""
    return forecasts.search_cards(
        read_published_forecasts(spark, data_dir, forecasts_dir), searches
    )


def forecast_summary(
    spark: SparkSession, data_dir: str, forecasts_dir: str | None = None
) -> DataFrame:
    """Summarise each league's date range and forecast counts for display."""
    return forecasts.league_summaries(
        read_published_forecasts(spark, data_dir, forecasts_dir)
    )


def outdated_forecasts(
    spark: SparkSession,
    data_dir: str,
    forecasts_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Find forecasts that are stale relative to the match store, and fixtures with no forecast.

    Retraining on the same store clears the result, so persistent rows mean the retraining job has
    stopped publishing. If ``store_dir`` is set, matches are read from the ``scrape_refresh_gate``
    output published there.
    """
    published_df = read_published_forecasts(spark, data_dir, forecasts_dir)
    store_df = resolve_store(spark, data_dir, store_dir)
    return forecasts.out_of_date(
        published_df, store_df, get_active_seasons(spark).valid
    )
