"""Settings read from the Spark config that must be consistent across all jobs in a deployment."""

from pyspark.sql import SparkSession

from formguide.config import Seasons

FIRST_SEASON = "spark.formguide.firstSeason"
LIVE_SEASON = "spark.formguide.liveSeason"
LEARN_FROM_LIVE_SEASON = "spark.formguide.learnFromLiveSeason"
FORM_SKIPS_UNPLAYED = "spark.formguide.formSkipsUnplayed"
CSV_ROWS_ARE_LINES = "spark.formguide.csvRowsAreLines"
MIN_HOT_KEY_ROWS = "spark.formguide.minHotKeyRows"
MAX_BROADCAST_BYTES = "spark.formguide.maxBroadcastBytes"


def _is_enabled(spark: SparkSession, key: str) -> bool:
    value = spark.conf.get(key, "false").lower()
    if value not in ("true", "false"):
        raise ValueError(f"{key} must be true or false, not {value!r}.")
    return value == "true"


def get_active_seasons(spark: SparkSession) -> Seasons:
    """Return the seasons to retain, train on and forecast. Update the live season every summer."""
    return Seasons(
        first=spark.conf.get(FIRST_SEASON, Seasons.first),
        live=spark.conf.get(LIVE_SEASON, Seasons.live),
        learn_from_live=_is_enabled(spark, LEARN_FROM_LIVE_SEASON),
    )


def form_skips_unplayed(spark: SparkSession) -> bool:
    """Return whether form features skip unplayed fixtures instead of counting them as losses."""
    return _is_enabled(spark, FORM_SKIPS_UNPLAYED)


def csv_rows_are_lines(spark: SparkSession) -> bool:
    """Return whether CSV inputs are declared free of multiline values, making them splittable."""
    return _is_enabled(spark, CSV_ROWS_ARE_LINES)


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a hot key may be split across tasks."""
    return int(spark.conf.get(MIN_HOT_KEY_ROWS, "40000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table eligible for broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))
