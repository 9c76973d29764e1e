"""Mean imputation of missing ratings by league and season."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formguide.config import SIDES
from formguide.functions.outcomes import home_away_diff
from formguide.operators.skew import SkewAwareLookup, lookup_join
from formguide.runtime import checkpoint, staged

# Measures to impute: levels fall back to the overall mean, and changes to 0.
LEVELS = ("elo", "squad_rating")
CHANGES = ("squad_delta",)

_GROUP_KEY = ["league", "season"]
_HAS_GROUP_KEY = "league IS NOT NULL AND season IS NOT NULL"


def home_away_columns(measures: Sequence[str]) -> list[str]:
    """Return the home and away column names for each measure."""
    return [f"{side}_{measure}" for measure in measures for side in SIDES]


def rating_totals(
    matches: DataFrame, measures: Sequence[str] = LEVELS + CHANGES
) -> DataFrame:
    """Aggregate ``row_count`` and each side's ``_sum`` and ``_count`` by league and season."""
    columns = home_away_columns(measures)
    return matches.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("row_count"),
        *(F.sum(c).alias(f"{c}_sum") for c in columns),
        *(F.count(c).alias(f"{c}_count") for c in columns),
    )


def _mean(column: str) -> Column:
    return F.try_divide(f"{column}_sum", f"{column}_count")


def _mean_after_imputation(column: str) -> Column:
    """Return a column's mean after group-mean imputation, which skips rows with a null group key."""
    has_group_mean = F.expr(f"{_HAS_GROUP_KEY} AND {column}_count > 0")
    weight = F.when(has_group_mean, F.col("row_count")).otherwise(
        F.col(f"{column}_count")
    )
    return F.try_divide(F.sum(_mean(column) * weight), F.sum(weight))


class RatingImputer:
    """Imputes missing measures using only the output of ``rating_totals``.

    Nulls are replaced with the column mean for the same league and season. If there is none,
    levels fall back to the overall column mean computed after that first step, and changes to 0.
    """

    def __init__(
        self,
        totals: DataFrame,
        levels: Sequence[str] = LEVELS,
        changes: Sequence[str] = CHANGES,
    ):
        self._measures = [*levels, *changes]
        self._groups = SkewAwareLookup(totals, _GROUP_KEY)
        self.totals = self._groups.table
        overall_means = self.totals.agg(
            *(_mean_after_imputation(c).alias(c) for c in home_away_columns(levels))
        )
        self._fallbacks = overall_means.first().asDict() | dict.fromkeys(
            home_away_columns(changes), 0.0
        )

    def value(self, column: str) -> Column:
        """Return the fill value for ``column``. Rows must already have their group's totals."""
        return F.coalesce(
            F.when(F.expr(_HAS_GROUP_KEY), _mean(column)),
            F.lit(self._fallbacks[column]),
        )

    def fill(self, matches: DataFrame) -> DataFrame:
        """Flag and impute null home and away measures, and add each measure's ``_diff``."""
        missing_flags = {f"{c}_missing": F.isnull(c) for c in self._fallbacks}
        imputed_cols = {c: F.coalesce(c, self.value(c)) for c in self._fallbacks}
        diff_cols = {
            f"{measure}_diff": home_away_diff(measure) for measure in self._measures
        }
        imputed = self._groups.join_to(matches).withColumns(
            {**missing_flags, **imputed_cols}
        )
        return imputed.select(*matches.columns, *missing_flags).withColumns(diff_cols)


def impute_ratings(
    matches: DataFrame,
    levels: Sequence[str] = LEVELS,
    changes: Sequence[str] = CHANGES,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Fit a ``RatingImputer`` on ``matches`` and apply it to them.

    Downstream filters on the ``partition_by`` columns benefit from partition pruning.
    """
    # Stage the matches because they are read twice: to compute the means and to impute.
    matches = staged(matches, *partition_by)
    return RatingImputer(
        rating_totals(matches, [*levels, *changes]), levels, changes
    ).fill(matches)


def _compute_prior_means(
    totals: DataFrame, group_cols: Sequence[str], columns: Sequence[str], suffix: str
) -> DataFrame:
    """Compute each column's mean over prior days, per group and day, as ``<column>_<suffix>``.

    The window runs over daily totals, so each partition has at most one row per calendar day.
    """
    date_window = Window.partitionBy(*group_cols).orderBy("match_date")

    def sum_prior_days(total_col: str) -> Column:
        return F.sum(F.sum(total_col)).over(
            date_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    means = {
        c: F.try_divide(sum_prior_days(f"{c}_sum"), sum_prior_days(f"{c}_count"))
        for c in columns
    }
    return totals.groupBy(*group_cols, "match_date").agg(
        *(mean.alias(f"{c}_{suffix}") for c, mean in means.items())
    )


def _imputation_basis(column: str) -> Column:
    return (
        F.when(F.isnotnull(column), "known")
        .when(F.isnotnull(f"{column}_league"), "league")
        .when(F.isnotnull(f"{column}_overall"), "overall")
        .otherwise("none")
    )


def impute_from_prior_matches(matches: DataFrame, measure: str = "elo") -> DataFrame:
    """Impute home and away nulls from strictly earlier matches to avoid look-ahead bias.

    ``home_basis`` and ``away_basis`` record each value's source: ``known`` (observed), ``league``
    (league and season mean), ``overall`` (overall mean) or ``none`` (still missing).
    """
    columns = home_away_columns([measure])
    matches = staged(matches)
    daily_totals = checkpoint(
        matches.where("match_date IS NOT NULL")
        .groupBy(*_GROUP_KEY, "match_date")
        .agg(
            *(F.sum(c).alias(f"{c}_sum") for c in columns),
            *(F.count(c).alias(f"{c}_count") for c in columns),
        )
    )
    league_means = _compute_prior_means(
        daily_totals.where(_HAS_GROUP_KEY), _GROUP_KEY, columns, "league"
    )
    overall_means = _compute_prior_means(daily_totals, [], columns, "overall")
    with_means = lookup_join(matches, league_means, [*_GROUP_KEY, "match_date"])
    with_means = lookup_join(with_means, overall_means, ["match_date"])

    basis_cols = {
        f"{side}_basis": _imputation_basis(c) for side, c in zip(SIDES, columns)
    }
    imputed_cols = {c: F.coalesce(c, f"{c}_league", f"{c}_overall") for c in columns}
    return with_means.withColumns({**basis_cols, **imputed_cols}).select(
        *matches.columns, *basis_cols
    )
