"""Parse scraped text into typed columns. Malformed values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider writes scores with an en dash, not a hyphen.
SCORE_SEPARATOR = "–"

# The squad provider's release date format, e.g. "Sep 7, 2023".
RELEASE_DATE_FORMAT = "MMM d, yyyy"

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def _trim_if_matches(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    return F.when(text.rlike(rf"\A *{pattern} *\z"), F.trim(text))


def parse_score(score: str) -> tuple[Column, Column]:
    """Parse home and away goals independently from a score such as ``2–1``."""
    home = F.substring_index(score, SCORE_SEPARATOR, 1)
    score_pair = F.substring_index(score, SCORE_SEPARATOR, 2)
    away = F.when(
        score_pair != home, F.substring_index(score_pair, SCORE_SEPARATOR, -1)
    )
    return _trim_if_matches(home, "[0-9]{1,9}").cast("int"), _trim_if_matches(
        away, "[0-9]{1,9}"
    ).cast("int")


def parse_plain_number(text: str) -> Column:
    """Parse an unsigned decimal number. Values such as ``74+1`` or ``1e3`` become null."""
    return _trim_if_matches(F.col(text), r"[0-9]+(\.[0-9]+)?").cast("double")


def parse_iso_date_prefix(text: str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any trailing text."""
    return _trim_if_matches(
        F.substring(text, 1, 10), "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    ).try_cast("date")


def parse_release_date(text: str) -> Column:
    """Parse a date such as ``Sep 7, 2023``, case-insensitively."""
    date_text = _trim_if_matches(F.col(text), "[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}")
    return F.try_to_date(date_text, RELEASE_DATE_FORMAT)


def month_number(name: str) -> Column:
    """Map ``Jan`` through ``Dec`` to 1 through 12. Anything but an exact match becomes null."""
    return F.nullifzero(F.array_position(F.lit(list(MONTHS)), F.col(name))).cast("int")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into averages."""
    return F.when(F.abs(value) < float("inf"), F.col(value))
