"""Tests for season rollover and other settings shared by all jobs."""

import pytest

from formguide import settings
from formguide.config import FORM_FEATURES, Seasons
from formguide.operators.form import FormRule, with_form_and_rest
from formguide.plans.inputs import filter_valid_seasons, stored_features, stored_matches
from tests.support import (
    assert_same_rows,
    make_schedule_row,
    make_match_row,
    session_settings,
    write_tables,
)

NEXT_SEASON_CONF = {settings.FIRST_SEASON: "2223", settings.LIVE_SEASON: "2728"}


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write one played match per season from 2122 to 2728, plus a fixture in each of the last two."""
    played_matches = [
        make_match_row(
            season, f"20{season[:2]}-09-01", "Ash", "Birch", 1, 0, season=season
        )
        for season in Seasons(live="2728").valid
    ]
    fixtures = [
        make_schedule_row(1, "last year", None),
        make_schedule_row(2, "this year", None, season="2728"),
    ]
    return write_tables(
        tmp_path,
        stored_matches=played_matches,
        league_schedule=fixtures,
        cup_schedule=[],
    )


def test_last_finished_season_is_held_out():
    seasons = Seasons()
    assert seasons.valid == ("2122", "2223", "2324", "2425", "2526", "2627")
    assert (*seasons.train, seasons.validation, seasons.live) == seasons.valid
    assert seasons.by_model == {
        "evaluation": seasons.train,
        "production": seasons.finished,
    }


@pytest.mark.parametrize(
    ("first", "live"), [("2526", "2627"), ("2627", "2122"), ("2123", "2627")]
)
def test_season_range_requires_training_and_validation_seasons(first, live):
    with pytest.raises(ValueError, match="three or more seasons"):
        Seasons(first, live)


def test_boolean_setting_rejects_invalid_value(spark):
    with session_settings(spark, {settings.FORM_SKIPS_UNPLAYED: "yes"}):
        with pytest.raises(ValueError, match="true or false"):
            settings.form_skips_unplayed(spark)


@pytest.mark.parametrize("large", [False, True])
def test_form_features_can_skip_unplayed_fixtures(spark, awkward_dir, request, large):
    matches_df = filter_valid_seasons(stored_matches(spark, awkward_dir))
    columns = ["game_id", *FORM_FEATURES, "rest_days_diff"]
    expected = (
        with_form_and_rest(matches_df, FormRule(played_only=True))
        .select(columns)
        .toArrow()
    )
    if large:
        request.getfixturevalue("as_if_large")
    small_partitions_conf = {"spark.sql.shuffle.partitions": "64"}
    with session_settings(
        spark, {settings.FORM_SKIPS_UNPLAYED: "true", **small_partitions_conf}
    ):
        assert_same_rows(
            stored_features(spark, awkward_dir).select(columns).toArrow(), expected
        )
