"""Readers for the cleaned inputs shared by multiple jobs."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.config import PLAY_STATUSES
from formguide.operators.aliases import alias_pairs
from formguide.operators.elo import deduplicate_daily_ratings
from formguide.operators.features import (
    build_elo_features,
    filter_seasons,
    build_match_features,
)
from formguide.operators.form import FormRule
from formguide.operators.match_store import newest_scrapes
from formguide.operators.schedules import combine_sources
from formguide.operators.squads import get_latest_daily_snapshots, parse_snapshots
from formguide.settings import form_skips_unplayed, get_active_seasons
from formguide.sources import files
from formguide.sources.releases import Release, get_latest_release, require_release
from formguide.sources.tables import MissingTableError, read_table, stream_table


def stored_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match store: played matches and fixtures, one row per game."""
    return read_table(spark, data_dir, "stored_matches")


def read_current_store(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Read the latest store release under ``store_dir``, falling back to the stored matches."""
    release = get_latest_release(spark, store_dir)
    return release.read(*PLAY_STATUSES) if release else stored_matches(spark, data_dir)


def resolve_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    """Read the current store for ``store_dir``, which must exist, or the input store if unset."""
    if not store_dir:
        return stored_matches(spark, data_dir)
    if not files.exists(spark, store_dir):
        raise MissingTableError(f"No refresh has run under {store_dir}. Run it first.")
    return read_current_store(spark, data_dir, store_dir)


def read_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and combine the raw league and cup schedules."""
    return combine_sources(
        read_table(spark, data_dir, "league_schedule"),
        read_table(spark, data_dir, "cup_schedule"),
    )


def read_scraped_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each game across both schedules."""
    return newest_scrapes(
        read_schedule_lines(spark, data_dir), get_active_seasons(spark)
    )


def read_schedule_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Read the league and cup schedules as a single stream."""
    return combine_sources(
        stream_table(spark, data_dir, "league_schedule", files_per_batch),
        stream_table(spark, data_dir, "cup_schedule", files_per_batch),
    )


def elo_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cached ``elo`` per team and day."""
    return deduplicate_daily_ratings(read_table(spark, data_dir, "elo_history")).drop(
        "row_id"
    )


def squads_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``squad_rating`` and ``squad_delta`` per team and day."""
    return get_latest_daily_snapshots(
        parse_snapshots(read_table(spark, data_dir, "squad_ratings"))
    )


def read_alias_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained ``(canonical, alias)`` pairs."""
    return alias_pairs(read_table(spark, data_dir, "team_aliases"))


def filter_valid_seasons(matches: DataFrame) -> DataFrame:
    """Filter matches to the valid seasons configured for the session."""
    return filter_seasons(matches, get_active_seasons(matches.sparkSession).valid)


def get_form_rule(spark: SparkSession) -> FormRule:
    """Return the session's configured rule for building form features."""
    return FormRule(played_only=form_skips_unplayed(spark))


def build_features(
    store: DataFrame, elo: DataFrame, squads: DataFrame, leave_out: Sequence[str] = ()
) -> DataFrame:
    """Build features for a match store using the session's seasons and form rule."""
    rule = get_form_rule(store.sparkSession)
    return build_match_features(
        filter_valid_seasons(store), elo, squads, rule, leave_out
    )


def read_feature_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the stored matches and the Elo and squad ratings per team and day."""
    return [
        read(spark, data_dir) for read in (stored_matches, elo_by_day, squads_by_day)
    ]


def filter_inputs_as_of(
    cutoff: date, store: DataFrame, *ratings: DataFrame
) -> list[DataFrame]:
    """Return a point-in-time view of the feature inputs before kickoff on ``cutoff``.

    Keeps all fixtures, results before the cutoff, and ratings up to and including the cutoff.
    """
    is_before_cutoff = F.col("match_date") < cutoff
    masked_scores = {
        name: F.when(is_before_cutoff, F.col(name))
        for name in ("home_score", "away_score")
    }
    ratings_as_of = (df.where(F.col("valid_from") <= cutoff) for df in ratings)
    return [store.withColumns(masked_scores), *ratings_as_of]


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the stored matches in the valid seasons."""
    return build_features(*read_feature_inputs(spark, data_dir))


def build_features_as_of(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Build point-in-time features from the data available before kickoff on ``cutoff``."""
    return build_features(
        *filter_inputs_as_of(cutoff, *read_feature_inputs(spark, data_dir))
    )


def stored_elo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the Elo features, for the same rows as ``stored_features``."""
    matches = filter_valid_seasons(stored_matches(spark, data_dir))
    return build_elo_features(matches, elo_by_day(spark, data_dir))


def read_feature_tables(release: Release) -> DataFrame:
    """Return the union of a release's ``training`` and ``to_predict`` tables."""
    training = release.read("training")
    to_predict = release.read("to_predict")
    return training.unionByName(to_predict, allowMissingColumns=True)


def load_or_build_features(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None,
    build: Callable[[SparkSession, str], DataFrame] = stored_features,
) -> DataFrame:
    """Read the latest features published under ``features_dir``, or call ``build`` if unset."""
    if features_dir:
        return read_feature_tables(require_release(spark, features_dir))
    return build(spark, data_dir)


def read_published_forecasts(
    spark: SparkSession, data_dir: str, forecasts_dir: str | None
) -> DataFrame:
    """Read the latest forecasts published under ``forecasts_dir``, or the input table if unset."""
    if forecasts_dir:
        return require_release(spark, forecasts_dir).read("forecasts")
    return read_table(spark, data_dir, "published_forecasts")
