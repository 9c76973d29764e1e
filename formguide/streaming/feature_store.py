"""Incrementally maintained feature tables, with a refresh cost proportional to the changes.

A side's ratings, form and rest depend only on its own team, and an imputed rating on a few sums.
In addition to ``training`` and ``to_predict``, which are partitioned by season and league bucket,
a release therefore stores:

- ``sides`` and ``squads``, partitioned by team bucket: each team's entries with their measures, and
  its squad ratings;
- ``rating_totals``: sums and counts per league and season, and the imputed values last written.

A refresh recomputes the measures of the changed teams and merges the updated sides into their
matches. Totals for the affected partitions are replaced outright, so rounding errors do not
accumulate. Any other partition is rewritten only if it uses a stale imputed value.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.config import SIDES
from formguide.operators.features import (
    SIDE_MEASURES,
    dataset_name,
    build_feature_rows,
    with_side_measures,
    revert_imputation,
)
from formguide.operators.form import FormRule, build_form_entries
from formguide.operators.imputation import (
    CHANGES,
    LEVELS,
    RatingImputer,
    home_away_columns,
    rating_totals,
)
from formguide.operators.quality import check_row_counts, count_by
from formguide.operators.sides import SIDE_KEY, join_side_measures
from formguide.operators.skew import SkewAwareLookup
from formguide.runtime import (
    run_concurrently,
    collect_distinct_values,
    held_setting,
    staged,
)
from formguide.sources.releases import Release
from formguide.sources.schemas import MATCH_COLUMNS

_IMPUTED_COLUMNS = home_away_columns(LEVELS + CHANGES)

# Allowed difference between stored and current imputed values, to absorb rounding in large sums.
_IMPUTATION_TOLERANCE = 1e-10

# Keep input splits small: each task sorts its feature rows, 10x its input size, by partition.
_MAX_PARTITION_BYTES_CONF = ("spark.sql.files.maxPartitionBytes", "16m")


def hash_bucket(column: str, num_buckets: int) -> Column:
    """Return the deterministic, zero-based hash bucket of a column's value."""
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def match_partition(num_buckets: int) -> Column:
    """Return the name of the partition that stores a match's features."""
    return F.concat_ws("-", "season", hash_bucket("league", num_buckets))


def _entries(matches: DataFrame) -> DataFrame:
    return build_form_entries(matches, "league", "season")


@dataclass(frozen=True)
class ChangeSet:
    """The ``old`` and the ``new`` rows of the changed matches, and the changed Elo ``ratings``."""

    old: DataFrame
    new: DataFrame
    ratings: DataFrame

    def teams(self) -> DataFrame:
        """Return the change counts and earliest affected date for each changed team."""
        games = _entries(self.old.union(self.new)).select(
            "team", "game_id", "match_date"
        )
        ratings = self.ratings.selectExpr("team", "NULL", "valid_from")
        return (
            games.union(ratings)
            .groupBy("team")
            .agg(
                F.count_distinct("game_id").alias("changed_games"),
                F.count_if(F.isnull("game_id")).alias("changed_ratings"),
                F.min("match_date").alias("affected_from"),
            )
        )


def get_imputed_values(release: Release) -> DataFrame:
    """Return the imputed value for each league, season and rating column with missing values."""
    stack_args = ", ".join(
        f"'{c}', row_count - {c}_count, {c}_fill" for c in _IMPUTED_COLUMNS
    )
    stack_expr = f"stack({len(_IMPUTED_COLUMNS)}, {stack_args}) AS (column_name, missing_count, fill_value)"
    return (
        release.read("rating_totals")
        .selectExpr("league", "season", "row_count AS match_count", stack_expr)
        .where("missing_count > 0")
        .select(
            "league",
            "season",
            "column_name",
            "match_count",
            "missing_count",
            "fill_value",
        )
    )


def _update_side_measures(matches: DataFrame, sides: DataFrame) -> DataFrame:
    """Overwrite the side measures in ``matches`` wherever ``sides`` has a matching row."""
    patches = sides.select(*SIDE_KEY, F.struct(*SIDE_MEASURES).alias("patch"))
    updated_columns = {
        f"{side}_{name}": F.expr(
            f"if({side}_patch IS NULL, {side}_{name}, {side}_patch.{name})"
        )
        for side in SIDES
        for name in SIDE_MEASURES
    }
    return (
        join_side_measures(matches, patches, ["patch"])
        .withColumns(updated_columns)
        .select(matches.columns)
    )


class FeatureStore:
    """Writes one feature ``release``, as a full build or incrementally from the previous release.

    ``read_elo`` takes a filter and applies it to the Elo cache, partitioned by team ``bucket``.
    """

    def __init__(
        self, release: Release, num_buckets: int, rule: FormRule, read_elo: Callable
    ):
        self._release = release
        self._rule = rule
        self._read_elo = read_elo
        self._team_part = hash_bucket("team", num_buckets)
        self._match_part = match_partition(num_buckets)

    def build(self, matches: DataFrame, elo: DataFrame, squads: DataFrame) -> None:
        """Write all tables for ``matches`` from ``elo`` and ``squads`` ratings per team and day."""
        # Stage the matches so that their changes are not merged again on each of the six reads.
        release, matches = self._release, staged(matches)
        release.write_partitions("squads", squads, self._team_part)
        sides = with_side_measures(
            _entries(matches), elo, release.read("squads"), self._rule
        )
        release.write_partitions("sides", sides, self._team_part)
        enriched = staged(
            join_side_measures(matches, release.read("sides"), SIDE_MEASURES)
        )
        imputer = RatingImputer(rating_totals(enriched))
        partitions = collect_distinct_values(imputer.totals, self._match_part)
        self._write_features(
            enriched, imputer, partitions, count_by(matches, dataset_name())
        )

    def refresh(self, previous: Release, changes: ChangeSet) -> None:
        """Rewrite the partitions of the ``previous`` release that are affected by ``changes``."""
        release = self._release
        old = changes.old
        new = changes.new
        release.take_over_partitions(previous)
        updated_sides = self._refresh_sides(changes)

        league_seasons = (
            df.select("league", "season") for df in (old, new, updated_sides)
        )
        affected_partitions = collect_distinct_values(
            reduce(DataFrame.union, league_seasons), self._match_part
        )
        unchanged = self._stored_matches(affected_partitions).join(
            old, "game_id", "left_anti"
        )
        enriched = staged(
            _update_side_measures(
                unchanged.unionByName(new, allowMissingColumns=True), updated_sides
            )
        )

        unchanged_totals = previous.read("rating_totals").where(
            ~self._match_part.isin(affected_partitions)
        )
        imputer = RatingImputer(
            unchanged_totals.unionByName(
                rating_totals(enriched), allowMissingColumns=True
            )
        )
        stale_partitions = collect_distinct_values(
            imputer.totals.where(_has_stale_imputation(imputer)), self._match_part
        )
        reimputed_partitions = sorted(set(stale_partitions) - set(affected_partitions))

        dfs_to_count = [
            self._stored_matches(affected_partitions + reimputed_partitions),
            old,
            new,
        ]
        stored, removed, added = run_concurrently(
            release.spark,
            [partial(count_by, df, dataset_name()) for df in dfs_to_count],
        )
        matches = enriched.unionByName(self._stored_matches(reimputed_partitions))
        self._write_features(
            matches,
            imputer,
            affected_partitions + reimputed_partitions,
            stored - removed + added,
        )
        release.report(
            partitions_patched=len(affected_partitions),
            partitions_refilled=len(reimputed_partitions),
        )

    def _stored_matches(self, partitions: Sequence[str]) -> DataFrame:
        tables = (
            self._release.read_partitions(name, partitions)
            for name in ("training", "to_predict")
        )
        return DataFrame.union(*(revert_imputation(df, MATCH_COLUMNS) for df in tables))

    def _refresh_sides(self, changes: ChangeSet) -> DataFrame:
        """Rewrite the buckets of the changed teams and return the new or updated sides."""
        release = self._release
        old = changes.old
        new = changes.new
        changed_teams = SkewAwareLookup(
            changes.teams().selectExpr("team", "true AS changed"), ["team"]
        )
        buckets = collect_distinct_values(changed_teams.table, self._team_part)
        partitions = [str(bucket) for bucket in buckets]

        def filter_teams(df: DataFrame, condition: str = "changed") -> DataFrame:
            return changed_teams.join_to(df).where(condition).select(df.columns)

        stored_sides = release.read_partitions("sides", partitions)
        new_entries = _entries(new)
        retained_sides = staged(
            filter_teams(stored_sides).join(old, "game_id", "left_anti")
        )
        elo = self._read_elo(
            lambda df: filter_teams(df.where(F.col("bucket").isin(buckets)))
        )
        squads = filter_teams(release.read_partitions("squads", partitions))
        entries = retained_sides.select(new_entries.columns).union(new_entries)
        recomputed_sides = staged(with_side_measures(entries, elo, squads, self._rule))

        unaffected_sides = filter_teams(stored_sides, "changed IS NULL")
        release.write_partitions(
            "sides",
            unaffected_sides.unionByName(recomputed_sides),
            self._team_part,
            partitions,
        )
        release.report(
            teams_refreshed=changed_teams.table.count(),
            buckets_rewritten=len(partitions),
        )
        return staged(
            recomputed_sides.subtract(retained_sides.select(recomputed_sides.columns))
        )

    def _write_features(
        self,
        matches: DataFrame,
        imputer: RatingImputer,
        partitions: Sequence[str],
        expected_counts: Counter,
    ) -> None:
        """Impute ``matches`` and write the given partitions. Fail on lost or duplicated rows."""
        release = self._release
        imputed = imputer.fill(matches.withColumn("dataset", dataset_name()))
        features = build_feature_rows(imputed, MATCH_COLUMNS)
        tables = {
            "training": features.where("dataset = 'training'"),
            "to_predict": features.where("dataset = 'to_predict'").drop("result"),
        }
        in_partitions = self._match_part.isin(list(partitions))
        fill_values = {
            f"{column}_fill": imputer.value(column) for column in _IMPUTED_COLUMNS
        }
        totals = imputer.totals.where(in_partitions).withColumns(fill_values)
        totals = totals.unionByName(
            imputer.totals.where(~in_partitions), allowMissingColumns=True
        )
        write = partial(
            release.write_partitions, part=self._match_part, replaced=set(partitions)
        )
        writes = [partial(write, *table) for table in tables.items()]
        with held_setting(release.spark, *_MAX_PARTITION_BYTES_CONF):
            run_concurrently(
                release.spark, [*writes, partial(release.write, rating_totals=totals)]
            )

        actual_counts = count_by(self._stored_matches(partitions), dataset_name())
        check_row_counts("Refreshing features", expected_counts, actual_counts)
        source_releases = {
            source for table in release.partitions.values() for source in table.values()
        }
        release.report(
            rows_written=dict(actual_counts), builds_on=sorted(source_releases)
        )


def _has_stale_imputation(imputer: RatingImputer) -> Column:
    """Return whether a group has missing values whose stored imputed value is out of date."""

    def is_stale(column: str) -> Column:
        stored = F.col(f"{column}_fill")
        current = imputer.value(column)
        is_close = F.coalesce(
            F.abs(stored - current) <= _IMPUTATION_TOLERANCE, stored.eqNullSafe(current)
        )
        return F.expr(f"{column}_count < row_count") & ~is_close

    return reduce(or_, map(is_stale, _IMPUTED_COLUMNS))
