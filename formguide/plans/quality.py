"""Data quality reports.

Feature reports read the release under ``features_dir`` if given, and otherwise build the features.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.functions.outcomes import is_played
from formguide.operators import quality
from formguide.operators.features import dataset_name
from formguide.operators.imputation import home_away_columns
from formguide.operators.schedules import find_misdated_pages
from formguide.plans.inputs import (
    build_features,
    elo_by_day,
    read_feature_inputs,
    filter_valid_seasons,
    filter_inputs_as_of,
    load_or_build_features,
    read_schedule_lines,
    squads_by_day,
    stored_matches,
)
from formguide.runtime import run_concurrently, staged
from formguide.sources.tables import read_table


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the row count, leagues, seasons and date range of played matches and fixtures."""
    return quality.summarise_datasets(stored_matches(spark, data_dir))


def season_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches dated outside their season, such as those from pages for the wrong century."""
    return quality.find_misdated_matches(stored_matches(spark, data_dir))


def corrupted_page_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source pages that contain dates from the wrong season and need to be re-scraped."""
    return find_misdated_pages(read_schedule_lines(spark, data_dir))


def duplicate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games stored under multiple IDs, which are double-counted in form and in training."""
    return quality.find_duplicate_games(stored_matches(spark, data_dir))


def double_booked_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams scheduled more than once on a day, which distorts their form and rest features."""
    return quality.find_schedule_conflicts(stored_matches(spark, data_dir))


def team_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every team in played matches and fixtures, with its counts and date range."""
    return quality.summarise_teams(stored_matches(spark, data_dir))


def result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home win, draw and away win rates overall, per season and per league."""
    return quality.compute_result_breakdowns(stored_matches(spark, data_dir))


def competition_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each league's matches against the season months in the competition registry."""
    registry = quality.parse_registry(read_table(spark, data_dir, "competitions"))
    return quality.count_out_of_season_matches(
        registry, stored_matches(spark, data_dir)
    )


def rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Elo and squad rating coverage of played matches per league and season."""
    played = stored_matches(spark, data_dir).where(is_played())
    elo = elo_by_day(spark, data_dir)
    squads = squads_by_day(spark, data_dir)
    return quality.coverage_by_season(played, elo, squads)


def limited_data_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams whose missing ratings cause upcoming fixtures to be flagged as limited data.

    Adding an alias or fetching ratings for these teams would improve the most forecasts.
    """
    fixtures = stored_matches(spark, data_dir).where(~is_played())
    elo = elo_by_day(spark, data_dir)
    squads = squads_by_day(spark, data_dir)
    return quality.count_unrated_sides_by_team(fixtures, elo, squads)


def elo_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the Elo cache per year with approximate aggregates to detect gaps and drift cheaply."""
    return quality.profile_elo_by_year(read_table(spark, data_dir, "elo_history"))


def feature_null_profile(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Count the remaining nulls in each column of the training and to-predict tables."""
    return quality.profile_nulls(
        load_or_build_features(spark, data_dir, features_dir), "dataset"
    )


def row_count_audit(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Check that the feature tables contain every stored match in the valid seasons exactly once.

    For previously published tables, this also shows how stale they are relative to the store.
    """
    matches = filter_valid_seasons(stored_matches(spark, data_dir))
    features = load_or_build_features(spark, data_dir, features_dir)
    return quality.reconcile_rows(
        matches.withColumn("dataset", dataset_name()), features
    )


def fixture_feature_shift(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Measure feature drift between the training matches and upcoming fixtures.

    Form points are expected to drift when unplayed fixtures count as defeats.
    """
    return quality.compute_feature_drift(
        load_or_build_features(spark, data_dir, features_dir)
    )


def feature_leakage_audit(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    cutoff: date = date(2026, 1, 10),
) -> DataFrame:
    """Measure leakage of future data into the features of matches up to ``cutoff``.

    Features are rebuilt from the data available before kickoff on ``cutoff``: all fixtures,
    results from earlier days, and ratings up to that day. Imputed ratings are expected to differ
    because they are full-season means.
    """
    store, elo, squads = read_feature_inputs(spark, data_dir)
    # Both versions use the same Elo rating per team and day, so deduplicate only once.
    inputs = store, elo if features_dir else staged(elo), squads
    build = partial(build_features, leave_out=home_away_columns(["team", "xg"]))
    versions = run_concurrently(
        spark,
        [
            lambda: load_or_build_features(
                spark, data_dir, features_dir, lambda *_: build(*inputs)
            ),
            lambda: build(*filter_inputs_as_of(cutoff, *inputs)),
        ],
    )
    current_features, as_of_features = (
        df.where(F.col("match_date") <= cutoff) for df in versions
    )
    return quality.compare_feature_tables(current_features, as_of_features)
