"""Column expressions for season codes, season date bounds and recency weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formguide.config import HALF_LIFE_DAYS


def season_bounds(season: Column) -> tuple[Column, Column]:
    """Return 1 June of a season's first year and 31 July of its second, or nulls if invalid.

    The bounds are deliberately wide to include qualifiers and delayed finals.
    """
    year = F.regexp_extract(season, r"\A([0-9]{2})[0-9]{2}\z", 1).try_cast("int") + 2000
    return F.make_date(year, F.lit(6), F.lit(1)), F.make_date(
        year + 1, F.lit(7), F.lit(31)
    )


def outside_season(date_col: Column, season: Column) -> Column:
    """Return whether the date is outside the season's bounds, or null if either is unknown."""
    return ~date_col.between(*season_bounds(season))


def season_list(season: str = "season") -> Column:
    """Aggregate distinct season codes into a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.collect_set(season)), ",")


def recency_weight(age_days: Column, half_life_days: float = HALF_LIFE_DAYS) -> Column:
    """Compute a decay weight that is 1 for the newest match and halves every ``half_life_days``."""
    return F.pow(0.5, age_days / half_life_days)
