"""The Elo cache: one rating per team and day, valid until the team's next rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.functions.outcomes import is_played
from formguide.functions.parsing import finite_or_null, parse_iso_date_prefix
from formguide.operators.sides import explode_sides
from formguide.operators.skew import lookup_join

CACHE_KEY = ("team", "valid_from")

_HAS_CACHE_KEY = "team IS NOT NULL AND valid_from IS NOT NULL"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Convert feed rows to the cache schema. Unparseable dates become null."""
    return feed.select(
        "row_id", "team", parse_iso_date_prefix("valid_from").alias("valid_from"), "elo"
    )


def _offset_row_ids(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Offset ``incoming`` row IDs past those in ``history``, keeping them unique and ordered."""
    next_row_id = history.agg(F.max("row_id") + 1).scalar()
    offset = F.greatest(next_row_id - incoming.agg(F.min("row_id")).scalar(), F.lit(0))
    return incoming.withColumn("row_id", F.col("row_id") + offset)


def deduplicate_daily_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the earliest row per team and day, even if its rating is missing.

    Uses an aggregation so that rows for repeatedly fetched teams are combined before the shuffle.
    """
    return (
        ratings.where(_HAS_CACHE_KEY)
        .groupBy(*CACHE_KEY)
        .agg(
            F.min("row_id").alias("row_id"),
            F.min_by(finite_or_null("elo"), "row_id").alias("elo"),
        )
        .select("row_id", *CACHE_KEY, "elo")
    )


def merge_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the feed into the cache and tag each row's ``origin``. Cached rows take precedence."""
    cached = history.selectExpr("row_id", *CACHE_KEY, "elo", "true AS is_cached")
    fetched = _offset_row_ids(history, parse_feed(feed)).withColumn(
        "is_cached", F.lit(False)
    )
    return (
        cached.unionByName(fetched)
        .where(_HAS_CACHE_KEY)
        .groupBy(*CACHE_KEY)
        .agg(
            F.min("row_id").alias("row_id"),
            F.min_by(finite_or_null("elo"), "row_id").alias("elo"),
            F.expr("if(any(is_cached), 'history', 'feed') AS origin"),
        )
        .select("row_id", *CACHE_KEY, "elo", "origin")
    )


def select_fetches_to_upsert(fetched: DataFrame, merged_cache: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``merged_cache``, given the first fetched row per team and day.

    A late-arriving row still replaces a feed row with a higher ``row_id``.
    """
    existing_takes_precedence = """new.team = old.team AND new.valid_from = old.valid_from
                   AND (old.origin = 'history' OR old.row_id <= new.row_id)"""
    upserts = fetched.alias("new").join(
        merged_cache.alias("old"), F.expr(existing_takes_precedence), "left_anti"
    )
    return upserts.selectExpr("*", "'feed' AS origin")


def carry_over_cached_teams(history: DataFrame, previous_cache: DataFrame) -> DataFrame:
    """Append rows from a previous run's cache for teams missing from ``history``."""
    cached_teams = history.where(_HAS_CACHE_KEY).select("team").distinct()
    missing_team_rows = _offset_row_ids(history, previous_cache).join(
        cached_teams, "team", "left_anti"
    )
    return history.unionByName(missing_team_rows)


def get_team_cache_status(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Return match ``appearances`` and a ``cached`` flag for every team in either table."""
    sides = (
        explode_sides(matches)
        .where("team IS NOT NULL")
        .selectExpr("team", "false AS rated")
    )
    return (
        sides.union(history.where(_HAS_CACHE_KEY).selectExpr("team", "true"))
        .groupBy("team")
        .agg(
            F.expr("count_if(NOT rated) AS appearances"), F.expr("any(rated) AS cached")
        )
    )


def backfill_teams(history: DataFrame, feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Append the feed rows for ``teams`` to the cache. These teams must not already be cached."""
    fetched = deduplicate_daily_ratings(
        _offset_row_ids(history, parse_feed(feed))
    ).join(teams, "team", "left_semi")
    return deduplicate_daily_ratings(history).unionByName(fetched)


def find_stale_teams(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Return cached teams that have played since they were last rated."""
    last_rated = history.groupBy("team").agg(F.max("valid_from").alias("last_rated"))
    dedup_condition = "NOT (is_away AND team <=> opponent)"
    sides = explode_sides(matches.where(is_played())).where(dedup_condition)
    return (
        lookup_join(sides.select("team", "match_date"), last_rated, ["team"])
        .where("match_date > last_rated")
        .groupBy("team", "last_rated")
        .agg(
            F.max("match_date").alias("last_played"),
            F.count("*").alias("matches_since"),
        )
        .selectExpr(
            "team",
            "last_rated",
            "last_played",
            "datediff(last_played, last_rated) AS days_behind",
            "matches_since",
        )
    )


def summarise_fetches(feed: DataFrame) -> DataFrame:
    """Count rows, invalid rows, teams and teams with no valid rows per fetch day.

    A valid row has a team, a parseable date and a finite rating. Duplicate deliveries count once.
    """
    is_valid = (
        F.isnotnull("team")
        & parse_iso_date_prefix("valid_from").isNotNull()
        & finite_or_null("elo").isNotNull()
    )
    flagged = feed.select(
        "row_id",
        F.expr("date(fetched_at) AS fetch_day"),
        "team",
        is_valid.alias("usable"),
    )
    team_counts = (
        flagged.distinct()
        .groupBy("fetch_day", "team")
        .agg(F.count("*").alias("fetched"), F.count_if("usable").alias("usable"))
    )
    return team_counts.groupBy("fetch_day").agg(
        F.expr("sum(fetched) AS row_count"),
        F.expr("sum(fetched - usable) AS unusable_rows"),
        F.expr("count(team) AS team_count"),
        F.expr("count_if(team IS NOT NULL AND usable = 0) AS failed_teams"),
    )
