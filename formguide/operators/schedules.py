"""Clean and validate raw league and cup schedule lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.config import Seasons
from formguide.functions.outcomes import is_played
from formguide.functions.parsing import parse_score
from formguide.functions.seasons import outside_season

IS_VALID_LINE = "outcome IN ('played', 'unplayed')"

_PAGE_KEY = ["source", "scraped_at", "league", "season"]


def combine_sources(league: DataFrame, cup: DataFrame) -> DataFrame:
    """Union both schedules with a ``source`` column, filling missing columns with null."""
    return league.selectExpr("'league' AS source", "*").unionByName(
        cup.selectExpr("'cup' AS source", "*"), allowMissingColumns=True
    )


def classify_lines(lines: DataFrame, seasons: Seasons) -> DataFrame:
    """Add the parsed scores and the line's ``outcome``: played, unplayed or a rejection reason.

    The season is validated only for league pages, and only the live season has fixtures.
    """
    home, away = parse_score("score")
    season = F.col("season")
    outcome = (
        F.when(
            F.expr("source = 'league'") & ~season.isin(*seasons.valid), "wrong_season"
        )
        .when(is_played(), "played")
        .when(F.isnull("home_score") & (season == seasons.live), "unplayed")
        .when(F.isnull("score"), "no_score")
        .when(F.expr("coalesce(home_score, away_score) IS NOT NULL"), "half_score")
        .otherwise("unreadable_score")
    )
    parsed = lines.withColumns({"home_score": home, "away_score": away})
    return parsed.withColumn("outcome", outcome)


def count_outcomes(classified: DataFrame) -> DataFrame:
    """Count lines and distinct games per source, season and outcome."""
    return classified.groupBy("source", "season", "outcome").agg(
        F.count("*").alias("row_count"), F.count_distinct("game_id").alias("game_count")
    )


def find_misdated_pages(lines: DataFrame) -> DataFrame:
    """Find pages where most dated lines fall outside the page's stated season.

    A page is one scrape of one league and season. Lines are deduplicated before counting.
    ``whole_page`` is true if every dated line is out of season, as on a page from another year.
    """
    dated_lines = (
        lines.where("match_date IS NOT NULL")
        .select(*_PAGE_KEY, "row_id", "match_date")
        .distinct()
    )
    is_misdated = outside_season(F.col("match_date"), F.col("season"))
    return (
        dated_lines.groupBy(*_PAGE_KEY)
        .agg(
            F.count("*").alias("dated_lines"),
            F.count_if(is_misdated).alias("misdated_lines"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
        .where("2 * misdated_lines > dated_lines")
        .withColumn("whole_page", F.expr("misdated_lines = dated_lines"))
    )


def split_by_page(lines: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into those from ``pages`` and the rest. The join is null-safe on league."""
    page_key = F.struct(*_PAGE_KEY).alias("page")
    keyed_lines = lines.select("*", page_key)
    keyed_pages = pages.select(page_key)
    matched, unmatched = (
        keyed_lines.join(keyed_pages, "page", how) for how in ("left_semi", "left_anti")
    )
    return matched.drop("page"), unmatched.drop("page")


def summarise_scrape_health(lines: DataFrame) -> DataFrame:
    """Count lines that indicate a corrupted page, per scrape date and league."""
    home, away = parse_score("score")
    is_unparseable = F.isnotnull("score") & (home.isNull() | away.isNull())
    return lines.groupBy(F.expr("date(scraped_at) AS scrape_day"), "league").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("game_id")).alias("no_game_id"),
        F.count_if(is_unparseable).alias("unreadable_scores"),
        F.count_if(outside_season(F.col("match_date"), F.col("season"))).alias(
            "out_of_season"
        ),
    )
