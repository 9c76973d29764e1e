"""Small input tables of dirty, edge-case data that still satisfy their key constraints.

All names, scores and documents are synthetic, and many are deliberately malformed.
The data is skewed: one team, one league and one scraped game each cover about a third of a table.
"""

import random
from datetime import date, datetime, timedelta

NAN, INF = float("nan"), float("inf")

HOT_KEY_TEAM = "Busy Athletic"
TEAMS = (
    "Ash",
    "Ash II",
    "ASH",
    "Ash ",
    "Birch Rovers",
    "Cedar Rovers",
    "Málaga",
    "Málaga",
    "Österby",
    "Заря",
    "İzmir",
    "ΟΔΥΣΣΕΥΣ",
    "Lions 🦁",
    "￮ Wide",
    'Elm, "The Trees"',
    "Back\\slash (1900)",
    "Two\nLines",
    "Carriage\r\nReturn",
    "St. Yew",
    "#1",
    "007",
    "null",
    "Q",
    " ",
    "",
    "TBD",
    "Railway, Harbour and Allied Trades Gymnastic and Football Association of Oak",
    None,
)
SPELLINGS = (
    *TEAMS[::2],
    "FC Ash II",
    "Cedar Roverss",
    "Rovers",
    "laga",
    "заря",
    "οδυσσευς",
    "Wide_Boys",
    "(1900)",
    "StX Yew",
    "Oak",
    "",
    None,
)
LEAGUES = (
    *["ALD-Crown League"] * 3,
    "BRV-Liga Solana",
    "INT-Meridian Cup",
    "Tiny",
    "",
    None,
)
SEASONS = (
    *["2122", "2223", "2324", "2425", "2526", "2627"] * 4,
    "2021",
    "2627 ",
    "26/27",
    "٢٦٢٧",
)
SCORES = (
    *["2–1", "0–0", "1–3", None] * 3,
    " 2 – 1 ",
    "007–1",
    "999999999–0",
    "1234567890–1",
    "2–1–0",
    "2-1",
    "2–",
    "–1",
    "–",
    "+2–1",
    "2.0–1",
    "2\t–1",
    "2–1\n",
    "٢–١",
    "(4) 1–1 (3)",
    "Postponed",
    "",
)
BAD_FEED_DATES = (
    "2026-02-30",
    "2026-13-01",
    "2026-9-14",
    " 2026-09-14",
    "14/09/2026",
    "",
    None,
)
BAD_RELEASE_DATES = (
    "Feb 29, 2023",
    "Sep 0, 2023",
    "Sept 7, 2023",
    "September 7, 2023",
    "Sep  7, 2023",
    "Sep 7, 23",
    "Sep 7, 2023\n",
    "anF 7, 2023",
    "2023-09-07",
    "",
    None,
)
EDGE_CASE_OVERALLS = (" 74 ", "74.5", "74.", ".5", "74+1", "1e2", "NaN", "", None)
OVERALLS = (*"70 71 74 78 81".split() * 3, *EDGE_CASE_OVERALLS)
PROBABILITIES = (
    (0.4, 0.2, 0.4),
    (0.4, 0.4, 0.2),
    (0.2, 0.4, 0.4),
    (0.32, 0.28, 0.4),
    (0.125, 0.1, 0.775),
    (0.005, 0.3, 0.695),
    (0.0, 0.0, 1.0),
    (-0.0, 1.0, 0.0),
    (0.0, 0.0, 0.0),
    (0.2, NAN, 0.5),
    (None, 0.3, 0.5),
    (0.2, 0.3, 1.5),
    (-0.1, 0.3, INF),
)


class _RandomValueGenerator(random.Random):
    """Generates random test values for each kind of field."""

    def team(self, names=TEAMS) -> str | None:
        return HOT_KEY_TEAM if self.random() < 1 / 3 else self.choice(names)

    def day(self, year: int | None = None) -> date:
        start = date(year or self.randint(2020, 2026), 8, 1)
        return start + timedelta(days=28 * self.randrange(10))

    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def elo(self) -> float | None:
        return self.mostly(round(self.gauss(1500, 100), 2), (None, NAN, INF, -INF))

    def probabilities(self) -> dict:
        weights = [self.random() for _ in range(3)]
        normalised = [round(weight / sum(weights), 2) for weight in weights]
        probs = self.choice(PROBABILITIES) if self.random() < 0.4 else normalised
        return dict(zip(("prob_a", "prob_d", "prob_h"), probs))

    def game(self, game_id: str | None) -> dict:
        season = self.choice(SEASONS)
        year = 2000 + int(season[:2])
        boundary_dates = (
            date(year, 5, 31),
            date(year, 6, 1),
            date(year + 1, 7, 31),
            date(year + 1, 8, 1),
        )
        return {
            "game_id": game_id,
            "league": self.choice(LEAGUES),
            "season": season,
            "match_date": self.mostly(
                self.day(year), (None, None, date(1926, 8, 28), *boundary_dates)
            ),
            "home_team": self.team(),
            "away_team": self.team(),
            "home_xg": self.mostly(1.25, (None, NAN, INF, 1e-300)),
            "away_xg": self.mostly(0.1 + 0.2, (None, -INF, 0.0)),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def _matches(rng: _RandomValueGenerator, game_ids: list[str]) -> list[dict]:
    def sample_goals() -> int | None:
        return rng.mostly(rng.randrange(4), (None, None, None, 999))

    return [
        {**rng.game(g), "home_score": sample_goals(), "away_score": sample_goals()}
        for g in game_ids
    ]


def _make_schedule(
    rng: _RandomValueGenerator, stored_matches: list[dict], size: int
) -> list[dict]:
    rows = []
    for row_id in range(size):
        stored = rng.choice(stored_matches[:60])
        game_id = rng.choice(
            [*[stored["game_id"]] * 2, "busy", "busy", f"new{row_id % 20}", None]
        )
        unchanged_row = {
            **stored,
            "score": f"{stored['home_score']}–{stored['away_score']}",
        }
        row = rng.mostly(
            {**rng.game(game_id), "score": rng.choice(SCORES)}, [unchanged_row]
        )
        scraped_at = datetime(
            2026, 10, rng.randint(11, 13), 23, 59, 59, rng.choice([0, 999_999])
        )
        rows.append(
            {**row, "row_id": row_id, "scraped_at": scraped_at, "notes": "a\nb"}
        )
    return rng.with_copies(rows)


def _make_elo_feed(rng: _RandomValueGenerator) -> list[dict]:
    return rng.with_copies(
        [
            {
                "row_id": row_id,
                "fetched_at": datetime(2026, 10, 12),
                "team": rng.team(TEAMS + SPELLINGS),
                "valid_from": rng.mostly(
                    f"{rng.day()}{rng.choice(['', ' 00:00:00', 'junk', '0'])}",
                    BAD_FEED_DATES,
                ),
                "elo": rng.elo(),
            }
            for row_id in range(-5, 250)
        ]
    )


def _make_releases(rng: _RandomValueGenerator) -> list[dict]:
    def format_date(day: date) -> str:
        formatted = f"{day:%b} {day.day}, {day.year}"
        return rng.choice(
            [formatted, formatted.upper(), formatted.lower(), f" {day:%b %d, %Y} "]
        )

    boundary_dates = [
        date(2021, 5, 31),
        date(2021, 6, 1),
        date(2026, 12, 2),
        date(2026, 12, 3),
    ]
    dates = [*boundary_dates, date(2024, 2, 29), *(rng.day() for _ in range(30))]
    return [
        {
            "version_id": 100 - index,
            "edition": rng.choice(["First", None]),
            "updated_on": text,
        }
        for index, text in enumerate([*map(format_date, dates), *BAD_RELEASE_DATES])
    ]


def _make_aliases() -> list[dict]:
    chain = [(f"Former {n}", [f"Former {n + 1}"]) for n in range(12)]
    entries = [
        ("Ash II", ["FC Ash II", "FC Ash II", None, ""]),
        ("Ash II", ["Ash II", "Ash.B"]),
        ("Birch Rovers", ["Rovers"]),
        ("Cedar Rovers", ["Rovers", "Cedar Roverss"]),
        ("Заря", ["заря", "Former 0"]),
        ("Lions 🦁", ["🦁", "￮", 'Say "lions"\n']),
        ("Q", ["Ash"]),
        ("", ["Oak"]),
        ("Loop A", ["Loop B"]),
        ("Loop B", ["Loop A"]),
        ("No list", None),
        ("Empty list", []),
        *chain,
    ]
    return [{"canonical": name, "aliases": aliases} for name, aliases in entries]


def _make_competitions() -> list[dict]:
    documents = {
        "ALD-Crown League": '{"source_name": "Crown", "season_start": "Sep", "season_end": "Mar"}',
        "BRV-Liga Solana": '{"season_start": "Feb", "season_end": "Sep", "extra": [1]}',
        "INT-Meridian Cup": '{"source_name": "Cup", "season_start": "Sep", "season_end": "Ma',
        "Tiny": '{"source_name": "Tiny", "season_start": "sep", "season_end": "May"}',
        "Numbered": '{"source_name": "N", "season_start": 8, "season_end": "May"}',
        "Listed": '[{"source_name": "L"}]',
        "Quoted": "{'source_name': 'Q'}",
        "Trailing": '{"source_name": "T", "season_start": "Aug", "season_end": "May"}}',
        "Unnamed": '{"source_name": 12, "season_start": "Aug", "season_end": "May"}',
        "Blank": "",
        "Unset": None,
    }
    return [
        {"league": league, "settings_json": text} for league, text in documents.items()
    ]


def _make_runs() -> list[dict]:
    run_specs = [*[("forest", "tuning")] * 3, *[("forest", "comparison")] * 2]
    run_specs += [
        ("Logistic", "comparison"),
        ("forest", "Tuning"),
        ("unscored", "tuning"),
    ]
    return [
        {
            "run_id": run_id,
            "model_name": name,
            "purpose": purpose,
            "max_depth": run_id % 3 or None,
        }
        for run_id, (name, purpose) in enumerate(run_specs, 1)
    ]


def _make_holdout_forecasts(
    rng: _RandomValueGenerator, game_ids: list[str]
) -> list[dict]:
    run_sizes = {1: 150, 3: 40, 4: 11, 5: 3, 6: 60, 7: 2, 99: 20}
    rows = [
        {"run_id": run_id, "game_id": game_id, **rng.probabilities()}
        for run_id, size in run_sizes.items()
        for game_id in rng.sample([*game_ids, "not stored"], size)
    ]
    return rows + [{**row, "run_id": 2} for row in rows if row["run_id"] == 1]


def _make_published_forecasts(
    rng: _RandomValueGenerator, game_ids: list[str]
) -> list[dict]:
    flags = [
        f"{side}_{m}_missing"
        for side in ("home", "away")
        for m in ("elo", "squad_rating")
    ]
    return [
        {
            **rng.game(game_id),
            **rng.probabilities(),
            **{flag: rng.mostly(False, (True, None)) for flag in flags},
            "match_date": rng.mostly(
                rng.day(2026), (None, date(2026, 10, 15), date(2027, 4, 30))
            ),
        }
        for game_id in ["busy", *game_ids]
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomValueGenerator(seed)
    game_ids = ["", "1e5", "0012", "G", "🦁", "￮", *(f"g{n}" for n in range(300))]
    stored_matches = _matches(rng, game_ids)
    releases = _make_releases(rng)
    return {
        "stored_matches": stored_matches,
        "league_schedule": _make_schedule(rng, stored_matches, 220),
        "cup_schedule": _make_schedule(rng, stored_matches, 90),
        "elo_history": [
            {
                "row_id": row_id,
                "team": rng.team(SPELLINGS),
                "valid_from": rng.mostly(rng.day(), [None]),
                "elo": rng.elo(),
            }
            for row_id in rng.sample(range(-50, 1000), 400)
        ],
        "elo_feed": _make_elo_feed(rng),
        "squad_versions": releases,
        "squad_ratings": rng.with_copies(
            [
                {
                    **release,
                    "team": rng.team(SPELLINGS),
                    "overall": rng.choice(OVERALLS),
                }
                for release in rng.choices(releases[2:], k=400)
            ]
        ),
        "team_aliases": _make_aliases(),
        "competitions": _make_competitions(),
        "published_forecasts": _make_published_forecasts(rng, game_ids),
        "holdout_forecasts": _make_holdout_forecasts(rng, game_ids),
        "model_runs": _make_runs(),
    }
