"""Squad ratings by release. The delta between releases is a proxy for transfers."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formguide.functions.parsing import parse_plain_number, parse_release_date
from formguide.functions.seasons import season_bounds
from formguide.operators.ordered import apply_lookback_window
from formguide.runtime import checkpoint, repartition_across_cores

# Releases up to this many days ahead are already announced, so they are tracked too.
RELEASE_LOOKAHEAD_DAYS = 30

_SNAPSHOT_ORDER = ("updated_on", "version_id", "rating")
_COPIES_PER_CHUNK = 10_000


def parse_snapshots(squad_ratings: DataFrame) -> DataFrame:
    """Parse scraped rows, dropping those without a team or date. Invalid ratings become null."""
    return squad_ratings.select(
        "team",
        "version_id",
        parse_release_date("updated_on").alias("updated_on"),
        parse_plain_number("overall").alias("rating"),
    ).where("team IS NOT NULL AND updated_on IS NOT NULL")


def get_latest_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per team and day, with its delta from the previous snapshot.

    Only the last two snapshots of each day are needed. Spark applies this limit before the
    shuffle, leaving at most two rows per team and day regardless of scrape frequency.
    """
    daily_window = Window.partitionBy("team", "updated_on").orderBy(
        F.desc("version_id"), F.desc("rating")
    )
    team_window = Window.partitionBy("team").orderBy("updated_on", F.desc("from_end"))
    return (
        snapshots.withColumn("from_end", F.row_number().over(daily_window))
        .where("from_end <= 2")
        .withColumn("previous_rating", F.lag("rating").over(team_window))
        .where("from_end = 1")
        .selectExpr(
            "team",
            "updated_on AS valid_from",
            "rating AS squad_rating",
            "rating - previous_rating AS squad_delta",
        )
    )


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its ``count_col`` value, distributing large counts across tasks."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {_COPIES_PER_CHUNK})) AS _done"
    )
    copy_expr = f"explode(sequence(1L, least({count_col} - _done, {_COPIES_PER_CHUNK}))) AS _copy"
    return (
        repartition_across_cores(chunks, *chunks.columns)
        .selectExpr("*", copy_expr)
        .drop(count_col, "_done", "_copy")
    )


def compute_snapshot_deltas(snapshots: DataFrame) -> DataFrame:
    """Add the team's previous rating and the rating delta to every snapshot.

    Identical snapshots share a sort key, so they cannot be split across tasks. They are
    deduplicated before the window and restored afterwards, with each duplicate's previous rating
    equal to its own.
    """

    def with_previous_rating(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous_rating", F.lag("rating").over(window))

    deduplicated = checkpoint(
        snapshots.groupBy("team", *_SNAPSHOT_ORDER).agg(
            (F.count("*") - 1).alias("repeats")
        )
    )
    lagged = apply_lookback_window(
        deduplicated, "team", _SNAPSHOT_ORDER, with_previous_rating, depth=1
    )
    duplicates = _repeat_rows(deduplicated.where("repeats > 0"), "repeats")
    return (
        lagged.drop("repeats")
        .unionByName(duplicates.withColumn("previous_rating", F.col("rating")))
        .selectExpr(
            *snapshots.columns, "previous_rating", "rating - previous_rating AS delta"
        )
    )


def releases_in_window(
    versions: DataFrame, squad_ratings: DataFrame, first_season: str, as_of: date
) -> DataFrame:
    """Number the releases by date, from the start of ``first_season`` to shortly after ``as_of``.

    ``rating_rows`` is 0 for a release that has not been downloaded yet.
    """
    start, _ = season_bounds(F.lit(first_season))
    end = F.date_add(F.lit(as_of), RELEASE_LOOKAHEAD_DAYS)
    # An unpartitioned window is safe: the provider lists only about a dozen releases a year.
    release_order = F.row_number().over(Window.orderBy("updated_on", "version_id"))
    rating_counts = squad_ratings.groupBy("version_id").count()
    return (
        versions.withColumn("updated_on", parse_release_date("updated_on"))
        .where(F.col("updated_on").between(start, end))
        .join(rating_counts, "version_id", "left")
        .select(
            "version_id",
            "edition",
            "updated_on",
            release_order.alias("release_order"),
            F.zeroifnull("count").alias("rating_rows"),
        )
    )
