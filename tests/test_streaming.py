"""Check that streams converge to the batch result regardless of file arrival or interruptions."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from formguide.jobs import JOBS
from formguide.sources.releases import Release
from formguide.streaming.monitors import stream_forecast_scorecard, stream_team_form
from tests.support import (
    collect_by_key,
    day,
    append_table_file,
    make_schedule_row,
    make_match_row,
    write_tables,
)

SCHEDULE_TABLES = ["league_schedule", "cup_schedule"]


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "in"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.mark.parametrize("name", ["stream_forecast_scorecard", "stream_scrape_health"])
def test_redelivered_rows_do_not_rewrite_summaries(spark, landing, out, name):
    forecast = {
        **make_match_row("g", None, "Ash", "Birch"),
        "prob_a": 0.2,
        "prob_d": 0.3,
        "prob_h": 0.5,
    }
    data_dir = write_tables(landing, published_forecasts=[forecast], cup_schedule=[])
    snapshots = []
    for _ in range(2):
        append_table_file(
            landing, "league_schedule", [make_schedule_row(1, "g", "1–0")]
        )
        snapshots.append(
            (JOBS[name](spark, data_dir, out).collect(), list_parquet_files(out))
        )
    assert snapshots[0] == snapshots[1]


def test_retracted_result_is_removed_from_scorecard(spark, landing, out):
    forecast = {
        **make_match_row("g", None, "Ash", "Birch"),
        "prob_a": 0.2,
        "prob_d": 0.3,
        "prob_h": 0.5,
    }
    data_dir = write_tables(landing, published_forecasts=[forecast], cup_schedule=[])
    for row_id, (score, expected_accuracies) in enumerate(
        [("1–0", [1.0]), ("0–1", [0.0]), (None, [])]
    ):
        append_table_file(
            landing, "league_schedule", [make_schedule_row(row_id, "g", score)]
        )
        scorecard = stream_forecast_scorecard(spark, data_dir, out).collect()
        assert [row.accuracy for row in scorecard] == expected_accuracies


@pytest.mark.parametrize("published_first", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_publish(
    spark, landing, out, monkeypatch, published_first
):
    append_table_file(
        landing,
        "stored_matches",
        [make_match_row("1", "2024-08-01", "Ash", "Birch", 1, 0)],
    )
    stream_team_form(spark, str(landing), out)
    append_table_file(
        landing,
        "stored_matches",
        [make_match_row("2", "2024-07-01", "Ash", "Birch", 0, 0)],
    )
    original_publish = Release.publish

    def inject_failure(release: Release) -> None:
        if published_first:
            original_publish(release)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Release, "publish", inject_failure)
        stream_team_form(spark, str(landing), out)

    ash_form = collect_by_key(stream_team_form(spark, str(landing), out), "team")["Ash"]
    assert (ash_form.played_count, ash_form.form_pts) == (2, 2.0)
