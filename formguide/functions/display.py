"""Column expressions that format forecasts for display."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from formguide.config import LIMITED_DATA_FLAGS


def fixture_title(home: str = "home_team", away: str = "away_team") -> Column:
    """Format a fixture as ``Home vs Away``, or return null if either name is null."""
    return F.concat(home, F.lit(" vs "), away)


def date_label(date_col: Column | str) -> Column:
    """Format a date like ``Aug 01, 2026``."""
    return F.date_format(date_col, "MMM dd, yyyy")


def percent_label(probability: str) -> Column:
    """Format a probability like ``44%``, rounding half to even. Return null outside [0, 1]."""
    return F.expr(
        f"CASE WHEN {probability} BETWEEN 0 AND 1"
        f" THEN concat(int(rint({probability} * 100)), '%') END"
    )


def has_limited_data(columns: Collection[str] = LIMITED_DATA_FLAGS) -> Column:
    """Return whether a forecast uses an imputed Elo or squad rating.

    Flags that are null or not in ``columns`` are treated as false.
    """
    conditions = [f"{flag} IS TRUE" for flag in LIMITED_DATA_FLAGS if flag in columns]
    return F.expr(" OR ".join(conditions) or "false")
