"""Test jobs on small synthetic datasets against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from math import log, nan

import pytest

from formguide.jobs import JOBS
from formguide.sources.releases import get_latest_release
from tests.support import (
    day,
    make_elo_feed_row,
    make_schedule_row,
    make_match_row,
    make_elo_cache_row,
    write_tables,
)

TST = "TST-League"
MAIN = "ALD-Crown League"
CUP = "INT-Meridian Cup"
AUG_1, AUG_8, AUG_15, AUG_29 = (
    day(f"2024-08-{day_of_month:02d}") for day_of_month in (1, 8, 15, 29)
)
MAX_LOG_LOSS = 52 * log(2)


def make_probabilities(away: float, draw: float, home: float) -> dict:
    return {"prob_a": away, "prob_d": draw, "prob_h": home}


def make_forecast_row(run_id: int, game_id: str, *probabilities: float) -> dict:
    return {"run_id": run_id, "game_id": game_id, **make_probabilities(*probabilities)}


def make_squad_row(team: str, overall: str) -> dict:
    return {
        "team": team,
        "version_id": 5,
        "updated_on": "Jul 1, 2024",
        "overall": overall,
    }


def make_fixture_row(
    game_id, match_date, home_team, away_team, *scores, **overrides
) -> dict:
    return make_match_row(
        game_id,
        match_date,
        home_team,
        away_team,
        *scores,
        **{"season": "2627", **overrides},
    )


def make_scraped_row(row_id, match_row: dict, score, **kwargs) -> dict:
    return make_schedule_row(row_id, match_row["game_id"], score, **kwargs) | match_row


SINGLE_SEASON_TABLES = {
    "stored_matches": [
        make_match_row("g1", "2024-08-01", "Ash", "Birch", 2, 0),
        make_match_row("g2", "2024-08-08", "Birch", "Ash", 1, 1),
        make_match_row("g3", "2024-08-15", "Ash", "Cedar", 0, 1),
        make_match_row("g4", None, "Cedar", None, 3, 1, league=None, season="2324"),
        make_match_row("g5", "2024-08-29", "Birch", "Cedar", 1, None),
        make_match_row("g6", "2024-08-01", "Ash", "Birch", 2, 1),
    ],
    "elo_history": [
        make_elo_cache_row(1, "Ash", "2024-07-01", 1500.0),
        make_elo_cache_row(2, "Birch", "2024-08-01", 1400.0),
        make_elo_cache_row(3, "Cedar", None, 1300.0),
    ],
    "elo_feed": [
        *[make_elo_feed_row(1, "Cedar", "2024-08-01", 1300.0)] * 2,
        make_elo_feed_row(2, "Elm", "soon", 1200.0),
        make_elo_feed_row(3, None, "2024-08-01", 1100.0),
    ],
    "squad_ratings": [
        make_squad_row(team, "60")
        for team in ("Ash", "Birch", "FC Cedar", "CEDAR", "Cedarwood")
    ],
    "squad_versions": [
        {"version_id": version_id, "updated_on": updated_on}
        for version_id, updated_on in enumerate(
            [
                "Feb 30, 2024",
                "May 31, 2021",
                "jun 1, 2021",
                "Dec 2, 2026",
                "Dec 3, 2026",
            ]
            + ["Jul 1, 2024", " Jul 01, 2024 "]
        )
    ],
    "team_aliases": [
        {"canonical": "Cedar", "aliases": ["FC Cedar"]},
        {"canonical": "Gone", "aliases": ["Cedarwood"]},
    ],
    # Run 1 predicts H, A (tied with D), H and H; the actual results are H, D, A and H.
    "holdout_forecasts": [
        make_forecast_row(1, "g1", 0.2, 0.3, 0.5),
        make_forecast_row(1, "g2", 0.4, 0.4, 0.2),
        make_forecast_row(1, "g3", 0.3, 0.3, 0.4),
        make_forecast_row(1, "g4", 0.0, 0.1, 0.9),
        make_forecast_row(1, "g5", 0.3, 0.3, 0.4),
        make_forecast_row(1, "unknown", 0.3, 0.3, 0.4),
        make_forecast_row(2, "g1", 0.0, 1.0, 0.0),
        make_forecast_row(2, "g2", nan, 0.5, 0.5),
        make_forecast_row(3, "g1", 0.0, 1.0, 0.0),
        make_forecast_row(4, "g1", 0.25, 0.25, 0.5),
        make_forecast_row(5, "g1", 0.5, 0.25, 0.25),
        make_forecast_row(6, "g1", 0.25, 0.25, 0.5),
        make_forecast_row(8, "g1", 0.5, 0.25, 0.25),
        make_forecast_row(8, "g2", 0.1, 0.8, 0.1),
    ],
    "model_runs": [
        *(
            {"run_id": run_id, "model_name": "forest", "purpose": "tuning"}
            for run_id in (3, 2, 1, 7)
        ),
        *(
            {"run_id": run_id, "model_name": "forest", "purpose": "comparison"}
            for run_id in (4, 5)
        ),
        {"run_id": 6, "model_name": "logistic", "purpose": "comparison"},
    ],
}

S1 = make_fixture_row("s1", "2026-10-03", "Ash", "Birch")
S3 = make_fixture_row("s3", "2026-09-01", "Cedar", "Elm")
S4 = make_fixture_row("s4", "2026-10-20", "Elm", "Yew")
RESCRAPE_TABLES = {
    "stored_matches": [
        S1,
        make_fixture_row("s2", "2026-10-10", "Ash", "Cedar"),
        S3 | {"home_score": 1, "away_score": 0},
        S4,
        make_fixture_row("s6", "2026-10-17", "Birch", "Fir"),
    ],
    "league_schedule": [
        make_scraped_row(1, S1, "2–0"),
        make_scraped_row(2, S3, "2–"),
        make_scraped_row(3, S4, None),
    ],
    "cup_schedule": [
        make_scraped_row(1, make_fixture_row("s5", "2026-10-24", "Oak", "Pine"), None)
    ],
}

# Three deliberately corrupted pages: one fully, one mostly and one half corrupted.
BAD_PAGE_TABLES = {
    "stored_matches": [
        make_fixture_row("b", "2026-09-01", "Ash", "Birch", 1, 0),
        make_fixture_row("c", "2026-09-01", "Ash", "Birch"),
        make_fixture_row("t1", "2026-09-01", "Ash", "TBD"),
        make_fixture_row("t2", "2026-09-01", "Ash", "TBD"),
    ],
    "league_schedule": [
        *[
            make_scraped_row(
                1,
                make_fixture_row("old", "1926-09-01", "Ash", "Elm", league=None),
                "1–0",
            )
        ]
        * 2,
        make_scraped_row(
            2, make_fixture_row("b", None, "Ash", "Birch", league=None), "2–"
        ),
        make_scraped_row(3, make_fixture_row("m1", "1926-09-01", "Oak", "Elm"), "1–0"),
        make_scraped_row(4, make_fixture_row("m2", "1926-09-01", "Oak", "Elm"), "1–0"),
        make_scraped_row(5, make_fixture_row(None, "2026-06-01", "Oak", "Elm"), "1–0"),
    ],
    "cup_schedule": [
        make_scraped_row(1, make_fixture_row("edge", "2027-07-31", "Fir", "Yew"), None),
        make_scraped_row(2, make_fixture_row("late", "2027-08-01", "Fir", "Yew"), None),
    ],
}

# Team "New" has its missing rating imputed with the away-team mean, which leaks Birch's later increase.
LATER_RATING_INCREASE_TABLES = {
    "stored_matches": [
        make_match_row("m1", "2026-01-01", "Ash", "New", 1, 0, season="2526"),
        make_match_row("m2", "2026-01-10", "Birch", "Ash", 0, 0, season="2526"),
        make_match_row("m3", "2026-02-01", "Ash", "Birch", 2, 0, season="2526"),
    ],
    "elo_history": [
        make_elo_cache_row(1, "Ash", "2025-12-01", 1500.0),
        make_elo_cache_row(2, "Birch", "2026-01-10", 1400.0),
        make_elo_cache_row(3, "Birch", "2026-01-11", 1600.0),
    ],
    "squad_ratings": [],
}

TWO_SEASON_TABLES = {
    "stored_matches": [
        *(make_match_row(f"t{n}", "2024-09-01", "Ash", "Elm", n, 1) for n in range(4)),
        make_match_row("v1", "2025-09-01", "Ash", "Elm", 2, 1, season="2526"),
        make_match_row("v2", "2025-09-01", "Ash", "Elm", 1, 1, season="2526"),
        make_match_row(
            "v3", "2025-09-01", "Ash", "Elm", 0, 1, season="2526", league=None
        ),
    ]
}

PUBLISHED_FORECAST_TABLES = {
    "published_forecasts": [
        make_fixture_row(
            "f4",
            "2026-10-15",
            "Ash",
            "ÜLM",
            league=MAIN,
            season="2526",
            **make_probabilities(nan, 0, 1),
        ),
        make_fixture_row(
            "f1",
            "2026-10-15",
            "Ash",
            "Elm",
            league=MAIN,
            **make_probabilities(0.4, 0.4, 0.2),
        ),
        make_fixture_row(
            "f2",
            None,
            "Ash United",
            "Elm",
            league=MAIN,
            **make_probabilities(0.1, 0.2, 0.7),
        )
        | {"away_elo_missing": True},
        make_fixture_row(
            "f3",
            "2026-10-14",
            "Ash United",
            None,
            league=None,
            **make_probabilities(0.35, 0.25, 0.4),
        ),
        make_fixture_row(
            "f5", "2026-11-01", "Oak", "Yew", league=CUP, home_elo_missing=True
        ),
        make_fixture_row("f6", "2026-11-02", "Yew", "Oak", league=CUP),
    ]
}

VALID_SETTINGS_JSON = (
    '{"source_name": "ok", "season_start": "Aug", "season_end": "May", "more": [1]}'
)
MALFORMED_SETTINGS_JSON = [
    VALID_SETTINGS_JSON + "}",
    VALID_SETTINGS_JSON + "] x",
    f"{VALID_SETTINGS_JSON}, {VALID_SETTINGS_JSON}",
    VALID_SETTINGS_JSON[:-1],
    f"[{VALID_SETTINGS_JSON}]",
    "",
    None,
]
NON_STRING_JSON_VALUES = ["12", "true", '["x"]', '{"a": 1}', "null"]
REGISTRY_TABLES = {
    "competitions": [
        {"league": TST, "settings_json": f" {VALID_SETTINGS_JSON}\n"},
        *(
            {"league": f"broken {n}", "settings_json": text}
            for n, text in enumerate(MALFORMED_SETTINGS_JSON)
        ),
        *(
            {
                "league": value,
                "settings_json": VALID_SETTINGS_JSON.replace('"ok"', value),
            }
            for value in NON_STRING_JSON_VALUES
        ),
    ],
    "stored_matches": [
        make_match_row(f"{month}", f"2025-0{month}-01", "Ash", "Elm")
        for month in (5, 6, 7, 8)
    ],
}


@dataclass(frozen=True)
class Example:
    """A job's input ``tables`` and expected ``rows``, after filtering by ``where`` and selecting ``columns``."""

    tables: dict
    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


def shares(breakdown: str, group: str | None, *counts: int) -> list[tuple]:
    return [
        (breakdown, group, result, n, n / sum(counts))
        for result, n in zip("ADH", counts)
    ]


EXAMPLES = {
    "confusion_matrix": Example(
        SINGLE_SEASON_TABLES,
        [
            (1, r, p, {"HH": 2, "DA": 1, "AH": 1}.get(r + p, 0))
            for r in "ADH"
            for p in "ADH"
        ],
        where="run_id = 1",
    ),
    "class_report": Example(
        SINGLE_SEASON_TABLES,
        [
            (1, "A", 0, 0, 0, 1),
            (1, "D", 0, 0, 0, 1),
            (1, "H", 2 / 3, 1, 0.8, 2),
            (1, "macro", 2 / 9, 1 / 3, 0.8 / 3, 4),
            (1, "weighted", 1 / 3, 0.5, 0.4, 4),
        ],
        where="run_id = 1",
    ),
    "brier_scores": Example(
        SINGLE_SEASON_TABLES,
        [(1, "A", 4, 0.1725), (1, "D", 4, 0.1375), (1, "H", 4, 0.115)]
        + [(2, "A", 1, 0), (2, "D", 1, 1), (2, "H", 1, 1)],
        where="run_id <= 2",
    ),
    "calibration_uniform": Example(
        SINGLE_SEASON_TABLES,
        [(1, 0, 1, 0.1, 0), (1, 2, 2, 0.3, 0), (1, 3, 1, 0.4, 1), (2, 9, 1, 1, 0)],
        where="run_id <= 2",
    ),
    # Run 1 has three bin edges at 0.1 and six at 0.3.
    "calibration_quantile": Example(
        SINGLE_SEASON_TABLES,
        [(1, 0, 1, 0.1, 0), (1, 3, 2, 0.3, 0), (1, 9, 1, 0.4, 1), (2, 0, 1, 1, 0)],
        where="run_id <= 2",
    ),
    "prediction_audit": Example(
        SINGLE_SEASON_TABLES,
        [
            (1, "g2", AUG_8, TST, "Birch", "Ash", "D", 0.4, 0.4, 0.2, "A", False),
            (1, "g4", None, None, "Cedar", None, "H", 0, 0.1, 0.9, "H", True),
        ],
        where="run_id <= 2 AND game_id NOT IN ('g1', 'g3')",
    ),
    "worst_misses": Example(
        SINGLE_SEASON_TABLES,
        [
            (1, 1, "g2", AUG_8, "Birch", "Ash", "D", "A", 0.4),
            (1, 2, "g3", AUG_15, "Ash", "Cedar", "A", "H", 0.4),
            (2, 1, "g1", AUG_1, "Ash", "Birch", "H", "D", 1),
        ],
        where="run_id IN (1, 2, 4)",
    ),
    # In double precision, 0.4 - 0.3 is slightly greater than 0.1, and 0.5 - 0.3 is exactly 0.2.
    "draw_margin_sweep": Example(
        SINGLE_SEASON_TABLES,
        [(1, margin_pct, 0.25, 0.25, 0.75) for margin_pct in range(11)]
        + [(1, margin_pct, 0.5, 0.25, 0.75) for margin_pct in range(11, 20)]
        + [(1, 20, 0.75, 0.25, 0.5)],
        where="run_id = 1",
    ),
    "holdout_reject_report": Example(
        SINGLE_SEASON_TABLES,
        [(1, "scored", 4), (1, "unplayed", 1), (1, "unknown_game", 1)]
        + [(2, "scored", 1), (2, "unusable_probabilities", 1)],
        where="run_id <= 2",
    ),
    "limited_data_accuracy": Example(
        SINGLE_SEASON_TABLES,
        [
            (1, False, 2, 0.5, -log(0.5 * 0.4) / 2),
            (1, True, 2, 0.5, -log(0.3 * 0.9) / 2),
        ],
        where="run_id = 1",
    ),
    "best_trial": Example(
        SINGLE_SEASON_TABLES,
        [
            (1, -log(0.5 * 0.4 * 0.3 * 0.9) / 4, 0.5, 1, True),
            (2, MAX_LOG_LOSS, 0, 2, False),
            (3, MAX_LOG_LOSS, 0, 3, False),
        ],
        "run_id log_loss accuracy trial_rank is_best",
    ),
    "model_leaderboard": Example(
        SINGLE_SEASON_TABLES,
        [
            ("logistic", 1, log(2), log(2), log(2), 1, 1),
            ("forest", 2, 1.5 * log(2), log(2), log(4), 0.5, 2),
        ],
    ),
    "paired_run_comparison": Example(
        SINGLE_SEASON_TABLES,
        [
            (1, 8, 2, log(5) / 2, log(5) / 2, 0, log(2), 1, 1),
            (2, 3, 1, MAX_LOG_LOSS, MAX_LOG_LOSS, 0, None, 0, 0),
            (4, 5, 1, log(2), log(4), -log(2), None, 1, 0),
        ],
        where="10 * run_a + run_b IN (18, 23, 45, 81)",
    ),
    "store_summary": Example(
        SINGLE_SEASON_TABLES,
        [
            ("played", 5, 1, "2324,2425", AUG_1, AUG_15),
            ("unplayed", 1, 1, "2425", AUG_29, AUG_29),
        ],
    ),
    "duplicate_games": Example(
        SINGLE_SEASON_TABLES, [("g6", "g1", TST, AUG_1, "Ash", "Birch", False)]
    ),
    "double_booked_teams": Example(
        SINGLE_SEASON_TABLES,
        [(team, AUG_1, 2, 1, "g1", "g6") for team in ("Ash", "Birch")],
    ),
    "team_universe": Example(
        SINGLE_SEASON_TABLES,
        [
            ("Ash", 3, 1, 1, 1, AUG_1, AUG_15),
            ("Birch", 2, 2, 1, 1, AUG_1, AUG_29),
            ("Cedar", 1, 2, 1, 2, AUG_15, AUG_29),
        ],
    ),
    "result_distribution": Example(
        SINGLE_SEASON_TABLES,
        shares("overall", None, 1, 1, 3)
        + shares("season", "2425", 1, 1, 2)
        + shares("season", "2324", 0, 0, 1)
        + shares("league", TST, 1, 1, 2)
        + shares("league", None, 0, 0, 1),
    ),
    "rating_coverage": Example(
        SINGLE_SEASON_TABLES,
        [
            (TST, "2425", 4, 0, 1, 0, 1, 7 / 8, 7 / 8),
            (None, "2324", 1, 1, 1, 1, 1, 0, 0),
        ],
    ),
    "limited_data_teams": Example(SINGLE_SEASON_TABLES, [("Cedar", 1, 1, 1, AUG_29)]),
    # Home-team rest days are 7, 7, 7, 7 and 0 for the played matches, and 21 for the unplayed fixture.
    "fixture_feature_shift": Example(
        SINGLE_SEASON_TABLES,
        [("home_team_rest_days", 5.6, 2.8, 21, 5.5)],
        where="feature_name = 'home_team_rest_days'",
    ),
    "snapshot_diff": Example(
        RESCRAPE_TABLES,
        [
            ("s1", "changed", "home_score,away_score", "unplayed", "played"),
            ("s3", "removed", None, "played", None),
            ("s5", "added", None, None, "unplayed"),
        ],
    ),
    "corrupted_page_trace": Example(
        BAD_PAGE_TABLES,
        [("league", None, 1, 1, True), ("league", TST, 3, 2, False)],
        "source league dated_lines misdated_lines whole_page",
    ),
    "match_store_repair": Example(
        BAD_PAGE_TABLES,
        [(game_id, "kept", None) for game_id in ("b", "t1", "t2", "edge")]
        + [(game_id, "misdated", None) for game_id in ("m1", "m2", "late")]
        + [("c", "duplicate", "b")],
        "game_id status original_game_id",
    ),
    "feature_leakage_audit": Example(
        LATER_RATING_INCREASE_TABLES,
        [("2526", name, 2, 1, 100) for name in ("away_elo", "elo_diff")]
        + [("2526", "home_squad_rating", 2, 0, 0)],
        where="changed_count > 0 OR feature_name = 'home_squad_rating'",
    ),
    "decision_distribution": Example(
        PUBLISHED_FORECAST_TABLES,
        [("argmax", "A", 1, 1 / 3), ("argmax", "D", 0, 0), ("argmax", "H", 2, 2 / 3)]
        + [
            ("draw_margin", outcome, n, n / 3)
            for outcome, n in (("A", 0), ("D", 2), ("H", 1))
        ],
    ),
    "next_fixtures": Example(
        PUBLISHED_FORECAST_TABLES,
        [(1, "f1", "D"), (2, "f4", None), (3, "f2", "H")],
        "fixture_rank game_id predicted",
    ),
    "forecast_summary": Example(
        PUBLISHED_FORECAST_TABLES,
        [
            (MAIN, 3, 1, day("2026-10-15"), day("2026-10-15"), "2526,2627"),
            (None, 1, 0, day("2026-10-14"), day("2026-10-14"), "2627"),
            (CUP, 2, 1, day("2026-11-01"), day("2026-11-02"), "2627"),
        ],
    ),
    "fixture_search_cards": Example(
        PUBLISHED_FORECAST_TABLES,
        [
            ("default", "f3", 1, 5, None, "40%", False),
            ("default", "f1", 2, 5, "Ash vs Elm", "20%", False),
            ("default", "f4", 3, 5, "Ash vs ÜLM", "100%", False),
            ("default", "f5", 4, 5, "Oak vs Yew", None, True),
            ("default", "f6", 5, 5, "Yew vs Oak", None, False),
            ("team", "f4", 1, 1, "Ash vs ÜLM", "100%", False),
            ("cup", "f6", 1, 1, "Yew vs Oak", None, False),
        ],
        "search_name game_id card_number fixtures_shown title home_pct limited_data",
    ),
    "competition_calendar": Example(
        REGISTRY_TABLES,
        [(TST, True, "ok", 8, 5, 4, 2)]
        + [
            (f"broken {n}", True, None, None, None, 0, None)
            for n in range(len(MALFORMED_SETTINGS_JSON))
        ]
        + [(value, True, None, 8, 5, 0, 0) for value in NON_STRING_JSON_VALUES],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of each example's actual rows. Query planning dominates, so four jobs run concurrently."""

    def run_example(name: str, data_dir: str) -> list[tuple]:
        example = EXAMPLES[name]
        result_df = (
            JOBS[name](spark, data_dir)
            .where(example.where)
            .select(example.columns.split())
        )
        return [tuple(row) for row in result_df.collect()]

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                run_example,
                name,
                write_tables(tmp_path_factory.mktemp(name), **example.tables),
            )
            for name, example in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    actual = results[name].result()
    expected = EXAMPLES[name].rows
    assert len(actual) == len(expected)
    for row in expected:
        assert pytest.approx(row, abs=1e-9) in actual


def test_repair_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **BAD_PAGE_TABLES)
    output_dir = str(tmp_path / "out")
    JOBS["match_store_repair"](spark, data_dir, output_dir)
    first_release = get_latest_release(spark, output_dir)
    assert sorted(
        row.row_id for row in first_release.read("discarded_lines").collect()
    ) == [1, 1, 2]
    assert [row.row_id for row in first_release.read("without_game_id").collect()] == [
        5
    ]

    JOBS["match_store_repair"](
        spark, data_dir, output_dir, first_release.location("store")
    )
    second_release = get_latest_release(spark, output_dir)
    assert sorted(second_release.read("store").collect()) == sorted(
        first_release.read("store").collect()
    )
