"""Tests for searching forecasts through the Python API and the CLI."""

import csv

import pytest

from formguide.cli import main
from formguide.plans.viewing import fixture_search
from tests.support import collect_by_key, day, make_match_row, write_tables

FORECASTS = [
    make_match_row("late", "2027-04-30", "ÖSTERBY", None, league="ALD-Crown League"),
    make_match_row(
        "early", "2026-10-15", "St. Yew", "Birch Rovers", league="ALD-Crown League"
    ),
    make_match_row("limited", "2026-11-01", "StX Yew", "Rovers", away_elo_missing=True),
    make_match_row("undated", None, "Ash", "Osterby"),
]


def test_fixture_search_sorts_by_date(spark, tmp_path):
    data_dir = write_tables(tmp_path, published_forecasts=FORECASTS)
    assert list(collect_by_key(fixture_search(spark, data_dir))) == ["early", "late"]


@pytest.mark.usefixtures("spark")
def test_cli_runs_job_and_exports_csv(tmp_path):
    data_dir = write_tables(tmp_path, published_forecasts=FORECASTS)
    options = ["--league", "", "--team", "yew", "--no-hide-limited-data"]
    main(["fixture_search", data_dir, *options, "--csv", f"{tmp_path}/found"])
    files = sorted((tmp_path / "found").glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [row["game_id"] for row in rows] == ["early", "limited"]


@pytest.mark.usefixtures("spark")
def test_cli_exits_with_error_when_forecasts_table_is_missing(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["fixture_search", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "no published_forecasts table" in capsys.readouterr().err
