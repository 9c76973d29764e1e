"""Tests for rating, form and rest features and imputation, including data leakage checks."""

import pytest
from pyspark.sql import functions as F

from formguide.config import FEATURES
from formguide.operators.elo import deduplicate_daily_ratings
from formguide.operators.features import build_match_features, with_ratings
from formguide.operators.form import FormRule, with_form_and_rest
from formguide.operators.imputation import impute_from_prior_matches, impute_ratings
from formguide.operators.quality import reconcile_rows
from formguide.operators.squads import compute_snapshot_deltas, parse_snapshots
from formguide.plans.inputs import elo_by_day, squads_by_day, stored_matches
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    create_input_df,
    make_match_row,
    make_elo_cache_row,
)

SINGLE_TEAM_MATCHES = [
    make_match_row("1", "2024-08-01", "Ash", "B", 2, 0),
    make_match_row("2", "2024-08-04", "Ash", "C", 1, 1),
    make_match_row("3", "2024-08-14", "Ash", "D", 3, 0),
    make_match_row("4", "2024-08-18", "Ash", "E"),
    make_match_row("5", "2024-08-24", "Ash", "F"),
    make_match_row("6", "2024-09-01", "Ash", "G"),
]


def collect_ordered_rows(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("game_id").select(*columns).collect()]


def test_form_starts_neutral_and_counts_unplayed_matches_as_defeats(spark):
    form_df = with_form_and_rest(
        create_input_df(spark, "stored_matches", SINGLE_TEAM_MATCHES),
        FormRule(window=2),
    )
    assert collect_ordered_rows(
        form_df, "home_form_pts", "home_form_gd", "home_team_rest_days"
    ) == [
        (1.5, 0.0, 7),
        (3.0, 2.0, 3),
        (2.0, 1.0, 10),
        (2.0, 1.5, 4),
        (1.5, 3.0, 6),
        (0.0, 0.0, 8),
    ]


def test_played_only_form_skips_unplayed_matches(spark):
    rule = FormRule(window=2, played_only=True)
    form_df = with_form_and_rest(
        create_input_df(spark, "stored_matches", SINGLE_TEAM_MATCHES), rule
    )
    assert (
        collect_ordered_rows(form_df, "home_form_pts", "home_form_gd")[3:]
        == [(2.0, 1.5)] * 3
    )


def test_later_same_day_match_does_not_leak_into_form(spark):
    matches = [
        make_match_row("b", "2024-08-01", "X", "Ash", 0, 5),
        make_match_row("a", "2024-08-01", "Ash", "Y", 0, 1),
    ]
    form = collect_by_key(
        with_form_and_rest(create_input_df(spark, "stored_matches", matches))
    )
    assert (form["a"].home_form_pts, form["a"].home_team_rest_days) == (1.5, 7)
    assert (form["b"].away_form_pts, form["b"].away_team_rest_days) == (0.0, 0)


def test_rating_applies_from_effective_date_and_nan_is_not_forward_filled(spark):
    history = [
        make_elo_cache_row(1, "Ash", "2025-01-01", 1500.0),
        make_elo_cache_row(3, "Ash", "2025-01-10", 9999.0),
        make_elo_cache_row(2, "Ash", "2025-01-10", 1520.0),
        make_elo_cache_row(4, "Ash", "2025-01-20", float("nan")),
    ]
    match_dates = ["2024-12-31", "2025-01-09", "2025-01-10", "2025-01-25"]
    rated_df = with_ratings(
        create_input_df(
            spark,
            "stored_matches",
            [make_match_row(date, date, "Ash", None) for date in match_dates],
        ),
        deduplicate_daily_ratings(create_input_df(spark, "elo_history", history)),
    )
    assert collect_ordered_rows(rated_df, "home_elo") == [
        (None,),
        (1500.0,),
        (1520.0,),
        (None,),
    ]


def test_missing_squad_rating_nulls_current_and_next_delta(spark):
    raw_rows = [
        {
            "team": "Ash",
            "version_id": n,
            "updated_on": f"Sep {n}, 2023",
            "overall": overall,
        }
        for n, overall in enumerate(["75", "77", "N/A", "80", "79"], 1)
    ]
    deltas_df = compute_snapshot_deltas(
        parse_snapshots(create_input_df(spark, "squad_ratings", raw_rows))
    )
    ordered_rows = deltas_df.orderBy("version_id").collect()
    assert [row.delta for row in ordered_rows] == [None, 2, None, None, -1]


def test_deltas_preserve_all_rows_of_heavily_duplicated_snapshot(spark):
    duplicates_df = spark.range(25_001).selectExpr(
        "'Ash' AS team",
        "1L AS version_id",
        "DATE '2023-09-07' AS updated_on",
        "75D AS rating",
    )
    assert dict(
        compute_snapshot_deltas(duplicates_df).groupBy("delta").count().collect()
    ) == {None: 1, 0: 25_000}


def test_overall_mean_includes_imputed_values(spark):
    rows = [
        ("1", "X", 10.0),
        ("2", "X", None),
        ("3", "X", None),
        ("4", "Y", 40.0),
        ("5", "Z", None),
    ]
    matches_df = spark.createDataFrame(
        rows, "game_id string, league string, value double"
    )
    columns = ["home_level", "away_level", "home_change", "away_change"]
    matches_df = matches_df.selectExpr(
        "*", "'2425' AS season", *(f"value AS {c}" for c in columns)
    )
    imputed_df = impute_ratings(matches_df, levels=["level"], changes=["change"])
    assert collect_ordered_rows(
        imputed_df, "home_level", "home_change", "home_level_missing"
    ) == [
        (10.0, 10.0, False),
        (10.0, 10.0, True),
        (10.0, 10.0, True),
        (40.0, 40.0, False),
        (17.5, 0.0, True),
    ]


def test_imputation_from_prior_matches_excludes_same_day(spark):
    rows = [
        ("1", "X", day("2024-08-01"), 10.0),
        ("2", "X", day("2024-08-01"), None),
        ("3", "Y", day("2024-08-02"), 40.0),
        ("4", "X", day("2024-08-03"), None),
        ("5", "Z", day("2024-08-03"), None),
    ]
    matches_df = spark.createDataFrame(
        rows, "game_id string, league string, match_date date, home_elo double"
    ).withColumns({"season": F.lit("2425"), "away_elo": F.lit(1.0)})
    assert collect_ordered_rows(
        impute_from_prior_matches(matches_df), "home_elo", "home_basis"
    ) == [
        (10.0, "known"),
        (None, "none"),
        (40.0, "known"),
        (10.0, "league"),
        (25.0, "overall"),
    ]


def test_features_have_no_target_leakage_and_ignore_row_order(spark, awkward_dir):
    matches_df = stored_matches(spark, awkward_dir).where("NOT home_team <=> away_team")
    ratings = elo_by_day(spark, awkward_dir), squads_by_day(spark, awkward_dir)
    sort_key = F.struct("match_date", "game_id")
    cutoff_row = (
        matches_df.where("match_date >= '2024-01-01'").orderBy(sort_key).first()
    )
    cutoff_key = F.struct(F.lit(cutoff_row.match_date), F.lit(cutoff_row.game_id))
    modified_df = matches_df.withColumn(
        "home_score", F.when(sort_key >= cutoff_key, 9).otherwise(F.col("home_score"))
    ).repartition(5, "away_team")

    before_df, after_df = (
        build_match_features(df, *ratings)
        .where(sort_key <= cutoff_key)
        .select("game_id", *FEATURES)
        for df in (matches_df, modified_df)
    )
    assert_same_rows(before_df.toArrow(), after_df.toArrow())


def test_duplicate_game_does_not_mask_missing_game_in_reconciliation(spark):
    expected_df, actual_df = (
        spark.createDataFrame(
            [("training", game_id) for game_id in ids], ["dataset", "game_id"]
        )
        for ids in ("abc", "abb")
    )
    assert tuple(reconcile_rows(expected_df, actual_df).first()) == (
        "training",
        3,
        3,
        1,
        1,
    )
