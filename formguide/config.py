"""Domain configuration: seasons, rules and features. See ``settings`` for per-session options."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Seasons:
    """Inclusive season range from ``first`` to ``live``. The code ``2122`` means 2021/22."""

    first: str = "2122"
    live: str = "2627"
    learn_from_live: bool = False

    def __post_init__(self):
        if not self.train or (self.valid[0], self.valid[-1]) != (self.first, self.live):
            raise ValueError(
                f"{self.first} to {self.live} is not a run of three or more seasons."
            )

    @property
    def valid(self) -> tuple[str, ...]:
        """All seasons in use, oldest first."""
        years = range(int(self.first[:2]), int(self.live[:2]) + 1)
        return tuple(f"{year:02d}{(year + 1) % 100:02d}" for year in years)

    @property
    def finished(self) -> tuple[str, ...]:
        """The seasons before the live one."""
        return self.valid[:-1]

    @property
    def train(self) -> tuple[str, ...]:
        """The training seasons: all finished seasons except the validation season."""
        return self.finished[:-1]

    @property
    def validation(self) -> str:
        """The last finished season, held out for validation."""
        return self.finished[-1]

    @property
    def by_model(self) -> dict[str, tuple[str, ...]]:
        """The training seasons for the evaluation and production models."""
        production = self.valid if self.learn_from_live else self.finished
        return {"evaluation": self.train, "production": production}


MAIN_LEAGUES = (
    "ALD-Crown League",
    "BRV-Liga Solana",
    "CSK-Ligue Azure",
    "DUV-Hochklasse",
    "ELM-Serie Aurea",
)

SIDES = ("home", "away")

# The two datasets in the match store.
PLAY_STATUSES = ("played", "unplayed")

# Placeholder used in cup schedules for a team that has not been drawn yet.
PLACEHOLDER_TEAM = "TBD"

# Away win, draw and home win in label order, and the corresponding probability columns.
OUTCOMES = ("A", "D", "H")
PROBABILITY_COLUMNS = ("prob_a", "prob_d", "prob_h")

# League points, the rolling form window size, and defaults for teams with no match history.
WIN_POINTS = 3
DRAW_POINTS = 1
FORM_WINDOW = 5
NEUTRAL_FORM_POINTS = 1.5
NEUTRAL_GOAL_DIFFERENCE = 0.0
NEUTRAL_REST_DAYS = 7

# Half-life of a training match's sample weight.
HALF_LIFE_DAYS = 500

# Predict a draw when the top two outcome probabilities differ by at most this margin.
DRAW_MARGIN = 0.08

CALIBRATION_BINS = 10

# Model features, in feature vector order.
RATING_FEATURES = (
    "elo_diff",
    "home_elo",
    "away_elo",
    "squad_rating_diff",
    "home_squad_rating",
    "away_squad_rating",
    "squad_delta_diff",
    "home_squad_delta",
    "away_squad_delta",
)
FORM_FEATURES = (
    "form_pts_diff",
    "home_form_pts",
    "away_form_pts",
    "form_gd_diff",
    "home_form_gd",
    "away_form_gd",
)
REST_FEATURES = ("rest_days_diff", "home_team_rest_days", "away_team_rest_days")
LIMITED_DATA_FLAGS = (
    "home_elo_missing",
    "away_elo_missing",
    "home_squad_rating_missing",
    "away_squad_rating_missing",
)
MISSING_FLAGS = (
    *LIMITED_DATA_FLAGS,
    "home_squad_delta_missing",
    "away_squad_delta_missing",
)
FEATURES = (*RATING_FEATURES, *FORM_FEATURES, *REST_FEATURES, *MISSING_FLAGS)
