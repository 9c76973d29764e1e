"""Tests for the published outputs and idempotency of the ingest and rating jobs."""

import pytest

from formguide.plans import ingest
from formguide.sources.releases import get_latest_release
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_elo_feed_row,
    make_schedule_row,
    make_match_row,
    make_elo_cache_row,
    write_tables,
)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def scrape_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        stored_matches=[
            make_match_row("kept", "2024-08-01", "Ash", "Birch", 1, 0),
            make_match_row("struck", "2024-08-08", "Birch", "Ash", 2, 2),
        ],
        league_schedule=[
            make_schedule_row(1, "new", "3–1", "2026-10-19T08:00"),
            make_schedule_row(2, "new", None, "2026-10-12T08:00"),
            make_schedule_row(3, "struck", "Abandoned", season="2425"),
            make_schedule_row(4, None, "0–0"),
        ],
        cup_schedule=[make_schedule_row(1, "tie", "1–1", season="2021")],
    )


@pytest.fixture
def elo_tables() -> dict:
    return {
        "stored_matches": [
            make_match_row("played", "2025-01-10", "Cached", "New", 1, 0),
            make_match_row("unrated", "2025-01-10", "Unknown", "Cached", 1, 0),
            make_match_row("fixture", "2025-02-10", "New", "Cached"),
        ],
        "elo_history": [make_elo_cache_row(1, "Cached", "2025-01-01", 1500.0)],
        "elo_feed": [
            make_elo_feed_row(1, "Cached", "2025-01-05", 1600.0),
            make_elo_feed_row(2, "New", "2025-01-05 00:00:00", 1400.0),
            make_elo_feed_row(3, "Stranger", "2025-01-05", 1300.0),
        ],
    }


def get_row_counts(release) -> dict[str, int]:
    return {name: release.read(name).count() for name in release.schemas}


def test_ingest_publishes_each_source_and_overwrites_on_rerun(spark, scrape_dir, out):
    ingest.schedule_ingest(spark, scrape_dir, out)
    assert ingest.schedule_ingest(spark, scrape_dir, out).count() == 4
    release = get_latest_release(spark, out)
    assert get_row_counts(release) == {
        "played": 3,
        "fixtures": 1,
        "league_played": 2,
        "cup_played": 1,
    }
    assert release.facts["absent_columns"] == {
        "league": [],
        "cup": ["home_xg", "away_xg"],
    }


def test_rejected_rows_are_published_with_reason(spark, scrape_dir, out):
    ingest.schedule_reject_report(spark, scrape_dir, out)
    [rejected_row] = get_latest_release(spark, out).read("dropped").collect()
    assert (rejected_row.row_id, rejected_row.score, rejected_row.reason) == (
        3,
        "Abandoned",
        "unreadable_score",
    )


def test_match_store_merge_is_idempotent(spark, scrape_dir, out):
    merged_df = ingest.match_store_merge(spark, scrape_dir, out)
    release = get_latest_release(spark, out)
    home_scores = {
        game_id: row.home_score for game_id, row in collect_by_key(merged_df).items()
    }
    assert home_scores == {"kept": 1, "new": 3, "tie": 1}
    assert list(collect_by_key(release.read("without_game_id"), "row_id")) == [4]
    rerun_df = ingest.match_store_merge(
        spark, scrape_dir, out, release.location("store")
    )
    assert_same_rows(rerun_df.toArrow(), merged_df.toArrow())
