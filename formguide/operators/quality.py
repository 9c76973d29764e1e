"""Data quality checks and profiling for the match store and rating tables."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.config import FEATURES, PLACEHOLDER_TEAM
from formguide.functions.outcomes import is_played, match_result, play_status
from formguide.functions.parsing import finite_or_null, month_number
from formguide.functions.seasons import outside_season, season_bounds, season_list
from formguide.operators.features import build_rated_entries, get_rating_columns
from formguide.operators.metrics import compute_outcome_distribution
from formguide.operators.sides import (
    explode_sides,
    get_sides_without_entry,
    get_team_entries,
)
from formguide.operators.skew import lookup_join

_REGISTRY_SETTINGS_SCHEMA = (
    "source_name variant, season_start variant, season_end variant"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Smaller feature differences are floating-point noise from summation order.
_FEATURE_TOLERANCE = 1e-6

# SQL template for each home-minus-away feature, parameterised by column prefix.
_DIFF_SQL_TEMPLATES = {
    name: f"{{0}}{home} - {{0}}{away}"
    for name, home, away in zip(FEATURES, FEATURES[1:], FEATURES[2:])
    if name.endswith("_diff")
}

# Sketch sizes: distinct counts within about 1%, and percentiles within 0.1% of their rank.
_DISTINCT_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 1000


class RowCountError(RuntimeError):
    """Raised when a stage drops or duplicates rows."""


def count_by(rows: DataFrame, label: Column) -> Counter:
    """Count rows per value of a low-cardinality ``label``."""
    return Counter(dict(rows.groupBy(label).count().collect()))


def check_row_counts(
    stage: str, before: Mapping[str, int], after: Mapping[str, int]
) -> None:
    """Raise ``RowCountError`` if a stage changed the row count of any dataset."""
    mismatches = [
        f"{name} went from {before.get(name, 0)} to {after.get(name, 0)} rows"
        for name in sorted({*before, *after})
        if before.get(name, 0) != after.get(name, 0)
    ]
    if mismatches:
        raise RowCountError(f"{stage}: {'; '.join(mismatches)}")


def profile_nulls(rows: DataFrame, by: str) -> DataFrame:
    """Group by ``by`` and count null and NaN values in all other columns in one pass."""
    missing_conditions = {
        name: f"`{name}` IS NULL"
        + (f" OR isnan(`{name}`)" if dtype == "double" else "")
        for name, dtype in rows.dtypes
        if name != by
    }
    map_args = ", ".join(
        f"'{name}', count_if({condition})"
        for name, condition in missing_conditions.items()
    )
    return (
        rows.groupBy(by)
        .agg(F.expr("count(*) AS row_count"), F.expr(f"map({map_args}) AS gaps"))
        .selectExpr(by, "row_count", "explode(gaps) AS (column_name, missing_count)")
        .selectExpr(
            by,
            "column_name",
            "row_count",
            "missing_count",
            "missing_count / row_count AS missing_share",
        )
    )


def summarise_datasets(matches: DataFrame) -> DataFrame:
    """Summarise the row count, leagues, seasons and date range of played matches and fixtures."""
    return matches.groupBy(play_status().alias("dataset")).agg(
        F.count("*").alias("match_count"),
        F.count_distinct("league").alias("league_count"),
        season_list().alias("seasons"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def reconcile_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Reconcile a stage's input and output rows by ``game_id`` for each ``dataset``.

    Unlike comparing totals, this also detects a dropped game that is masked by a duplicate.
    """
    game_counts = (
        expected.selectExpr("dataset", "game_id", "1 AS expected", "0 AS built")
        .union(actual.selectExpr("dataset", "game_id", "0", "1"))
        .groupBy("dataset", "game_id")
        .agg(F.sum("expected").alias("expected"), F.sum("built").alias("built"))
    )
    return game_counts.groupBy("dataset").agg(
        F.expr("sum(expected) AS expected_rows"),
        F.expr("sum(built) AS built_rows"),
        F.expr("sum(greatest(expected - built, 0)) AS lost_rows"),
        F.expr("sum(greatest(built - expected, 0)) AS extra_rows"),
    )


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Compute feature means in both datasets and their shift in training standard deviations."""
    values = features.select(
        "dataset", *(F.col(name).cast("double") for name in FEATURES)
    ).unpivot("dataset", list(FEATURES), "feature_name", "value")
    training_value = F.when(F.col("dataset") == "training", F.col("value"))
    fixture_value = F.when(F.col("dataset") == "to_predict", F.col("value"))
    return values.groupBy("feature_name").agg(
        F.avg(training_value).alias("training_mean"),
        F.stddev_pop(training_value).alias("training_deviation"),
        F.avg(fixture_value).alias("fixture_mean"),
        F.try_divide(
            F.avg(fixture_value) - F.avg(training_value), F.stddev_pop(training_value)
        ).alias("shift"),
    )


def compare_feature_tables(features: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the number of changed games and the largest change per season and feature."""

    def pack_features(version: str) -> Column:
        # Shuffle a diff feature only if it cannot be recomputed from its home and away values.
        fields = (
            (
                f"if({name} <=> {_DIFF_SQL_TEMPLATES[name].format('')}, NULL, array({name})) AS {name}"
                if name in _DIFF_SQL_TEMPLATES
                else name
            )
            for name in FEATURES
        )
        return F.expr(f"struct({', '.join(fields)}) AS {version}")

    def unpack_features(version: str) -> Column:
        values = (
            (
                f"nvl2({version}.{name}, {version}.{name}[0], {_DIFF_SQL_TEMPLATES[name].format(version + '.')})"
                if name in _DIFF_SQL_TEMPLATES
                else f"{version}.{name}"
            )
            for name in FEATURES
        )
        return F.array(*(F.expr(f"double({value})") for value in values)).alias(version)

    old = features.select("game_id", "season", pack_features("old"))
    new = rebuilt.select("game_id", pack_features("new"))
    values = F.inline(
        F.arrays_zip(F.lit(list(FEATURES)).alias("feature_name"), "old", "new")
    )
    is_changed = (
        f"abs(old - new) > {_FEATURE_TOLERANCE} OR (old IS NULL) != (new IS NULL)"
    )
    return (
        old.join(new.hint("merge"), "game_id")
        .select("season", unpack_features("old"), unpack_features("new"))
        .select("season", values)
        .groupBy("season", "feature_name")
        .agg(
            F.expr("count(*) AS match_count"),
            F.expr(f"count_if({is_changed}) AS changed_count"),
            F.expr("zeroifnull(max(abs(old - new))) AS max_change"),
        )
    )


def find_misdated_matches(matches: DataFrame) -> DataFrame:
    """Return matches whose date is invalid for their season, with the reason in ``problem``."""
    start, end = season_bounds(F.col("season"))
    problem = """CASE WHEN season_start IS NULL THEN 'bad_season'
                      WHEN match_date IS NULL THEN 'no_date'
                      WHEN match_date < season_start THEN 'too_early'
                      WHEN match_date > season_end THEN 'too_late' END"""
    return (
        matches.select("game_id", "league", "season", "match_date")
        .withColumns({"season_start": start, "season_end": end})
        .withColumn("problem", F.expr(problem))
        .where("problem IS NOT NULL")
    )


def find_schedule_conflicts(matches: DataFrame) -> DataFrame:
    """Find teams with multiple matches on one day.

    Fewer opponents than appearances suggests a duplicate.
    """
    return (
        get_team_entries(matches)
        .groupBy("team", "match_date")
        .agg(
            F.count("*").alias("appearances"),
            F.count_distinct("opponent").alias("opponents"),
            F.min("game_id").alias("first_game_id"),
            F.max("game_id").alias("last_game_id"),
        )
        .where("appearances > 1")
    )


def find_duplicate_games(matches: DataFrame) -> DataFrame:
    """Find duplicates by league, date and teams, using the lowest ID as ``original_game_id``.

    Games with a null key column or a placeholder team cannot be distinguished and are excluded.
    """
    dedup_key = ["league", "match_date", "home_team", "away_team"]
    has_placeholder = F.lit(PLACEHOLDER_TEAM).isin(
        F.col("home_team"), F.col("away_team")
    )
    eligible = matches.dropna(subset=dedup_key).where(~has_placeholder)
    record = F.struct("game_id", "home_score", "away_score")
    originals = (
        eligible.groupBy(*dedup_key)
        .agg(F.count("*").alias("listings"), F.min(record).alias("first"))
        .where("listings > 1")
        .selectExpr(
            *dedup_key,
            "first.game_id AS original_game_id",
            "first.home_score AS original_home",
            "first.away_score AS original_away",
        )
    )
    same_score = (
        "home_score <=> original_home AND away_score <=> original_away AS same_score"
    )
    return (
        lookup_join(eligible, originals, dedup_key)
        .where("game_id != original_game_id")
        .selectExpr("game_id", "original_game_id", *dedup_key, same_score)
    )


def with_repair_status(matches: DataFrame) -> DataFrame:
    """Add each game's ``status``: misdated, a duplicate of ``original_game_id``, or kept."""
    is_misdated = outside_season(F.col("match_date"), F.col("season")).eqNullSafe(True)
    duplicates = find_duplicate_games(matches.where(~is_misdated)).select(
        "game_id", "original_game_id"
    )
    status = F.when(is_misdated, "misdated").when(
        F.isnotnull("original_game_id"), "duplicate"
    )
    return matches.join(duplicates, "game_id", "left").select(
        *matches.columns, status.otherwise("kept").alias("status"), "original_game_id"
    )


def summarise_teams(matches: DataFrame) -> DataFrame:
    """Summarise match, league and season counts and the date range for each non-null team."""
    team_seasons = (
        explode_sides(matches)
        .where("team IS NOT NULL")
        .groupBy("team", "league", "season")
        .agg(
            F.count_if(~F.col("is_away")).alias("home_matches"),
            F.count_if("is_away").alias("away_matches"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )
    # Distinct counts expand the input rows, so compute them after pre-aggregating.
    return team_seasons.groupBy("team").agg(
        F.sum("home_matches").alias("home_matches"),
        F.sum("away_matches").alias("away_matches"),
        F.count_distinct("league").alias("league_count"),
        F.count_distinct("season").alias("season_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def compute_result_breakdowns(matches: DataFrame) -> DataFrame:
    """Compute the result distribution overall, per season and per league in one scan."""
    stack_expr = "stack(3, 'overall', NULL, 'season', season, 'league', league)"
    results = matches.where(is_played()).select(
        match_result().alias("result"),
        F.expr(f"{stack_expr} AS (breakdown, group_value)"),
    )
    return compute_outcome_distribution(
        results, "result", "breakdown", "group_value"
    ).withColumnsRenamed({"count": "match_count", "share": "result_share"})


def _build_rated_sides(
    matches: DataFrame, ratings: Sequence[DataFrame], keep: list[str]
) -> DataFrame:
    """Return both sides of every match, with their ratings and the match columns in ``keep``."""
    unrated = get_sides_without_entry(matches).select("team", "is_away", *keep)
    rated = build_rated_entries(matches, *ratings, keep=keep)
    return rated.unionByName(unrated, allowMissingColumns=True)


def coverage_by_season(
    matches: DataFrame, elo: DataFrame, squads: DataFrame
) -> DataFrame:
    """Compute Elo and squad rating coverage and missing counts per league and season."""
    group_cols = ["league", "season"]
    is_away = F.col("is_away")
    no_elo = F.isnull("elo")
    no_squad = F.isnull("squad_rating")
    return (
        _build_rated_sides(matches, [elo, squads], keep=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count_if(is_away).alias("match_count"),
            F.count_if(~is_away & no_elo).alias("missing_home_elo"),
            F.count_if(is_away & no_elo).alias("missing_away_elo"),
            F.count_if(~is_away & no_squad).alias("missing_home_squad"),
            F.count_if(is_away & no_squad).alias("missing_away_squad"),
            (F.count("elo") / F.count("*")).alias("elo_coverage"),
            (F.count("squad_rating") / F.count("*")).alias("squad_coverage"),
        )
    )


def rated_sides_by_league(matches: DataFrame, *ratings: DataFrame) -> DataFrame:
    """Return the ``side_count`` and the non-null count of each rating column per league."""
    non_null_counts = [
        F.count(name).alias(name) for name in get_rating_columns(ratings)
    ]
    sides = _build_rated_sides(matches, ratings, keep=["league"])
    return sides.groupBy("league").agg(
        F.count("*").alias("side_count"), *non_null_counts
    )


def count_unrated_sides_by_team(
    matches: DataFrame, elo: DataFrame, squads: DataFrame
) -> DataFrame:
    """Count dated matches with missing ratings per team, omitting fully rated teams."""
    no_elo = F.isnull("elo")
    no_squad = F.isnull("squad_rating")
    return (
        build_rated_entries(matches, elo, squads)
        .groupBy("team")
        .agg(
            F.count("*").alias("appearances"),
            F.count_if(no_elo).alias("without_elo"),
            F.count_if(no_squad).alias("without_squad_rating"),
            F.min(F.when(no_elo | no_squad, F.col("match_date"))).alias(
                "first_unrated_date"
            ),
        )
        .where("first_unrated_date IS NOT NULL")
    )


def profile_elo_by_year(history: DataFrame) -> DataFrame:
    """Compute yearly row counts, plus approximate team counts and rating percentiles."""
    valid_ratings = history.where("team IS NOT NULL AND valid_from IS NOT NULL").where(
        finite_or_null("elo").isNotNull()
    )
    team_sketch = F.hll_sketch_agg(F.xxhash64("team"), _DISTINCT_SKETCH_BITS)
    percentiles = F.percentile_approx("elo", [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY)
    return valid_ratings.groupBy(F.year("valid_from").alias("rating_year")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(team_sketch).alias("team_count"),
        F.min("elo").alias("min_elo"),
        *(
            percentiles[i].alias(f"p{percent}_elo")
            for i, percent in enumerate((10, 50, 90))
        ),
        F.max("elo").alias("max_elo"),
    )


def parse_registry(competitions: DataFrame) -> DataFrame:
    """Parse each league's provider name and season months from its JSON settings.

    Malformed JSON yields null for every field. A field that is not a JSON string is also null.
    """
    # The JSON parser stops after the first value and returns partial results for malformed input.
    # Wrap the document in an array with a trailing sentinel, and accept it only if that is parsed.
    sentinel = F.sha2("settings_json", 256)
    wrapped_json = F.format_string(
        '[%s, {"source_name": "%s"}]', "settings_json", sentinel
    )
    documents = F.from_json(
        wrapped_json,
        f"array<struct<{_REGISTRY_SETTINGS_SCHEMA}>>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_json = (
        F.expr("try_variant_get(get(documents, 1).source_name, '$', 'string')")
        == sentinel
    )

    def get_string_field(name: str) -> Column:
        value = F.get("documents", 0)[name]
        is_string = F.schema_of_variant(value) == "STRING"
        return F.when(is_valid_json & is_string, value.cast("string")).alias(name)

    fields = map(get_string_field, ("source_name", "season_start", "season_end"))
    settings = competitions.withColumn("documents", documents).select("league", *fields)
    return settings.select(
        "league",
        "source_name",
        month_number("season_start").alias("start_month"),
        month_number("season_end").alias("end_month"),
    )


def count_out_of_season_matches(registry: DataFrame, matches: DataFrame) -> DataFrame:
    """Count matches outside the season months per league, including unregistered leagues."""
    monthly_counts = matches.groupBy(
        "league", F.month("match_date").alias("month")
    ).count()
    # Counting months from the start of the season handles seasons that span the new year.
    is_out_of_season = (
        "pmod(month - start_month, 12) > pmod(end_month - start_month, 12)"
    )
    return (
        registry.withColumn("listed", F.lit(True))
        .join(monthly_counts, "league", "full")
        .groupBy(
            "league",
            F.expr("listed IS NOT NULL AS registered"),
            "source_name",
            "start_month",
            "end_month",
        )
        .agg(
            F.expr("zeroifnull(sum(count)) AS match_count"),
            F.expr(
                f"sum(CASE WHEN {is_out_of_season} THEN count"
                " WHEN start_month + end_month IS NOT NULL THEN 0 END) AS outside_months"
            ),
        )
    )
