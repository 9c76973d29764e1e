"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formguide.functions import display, outcomes, parsing, probabilities, seasons
from formguide.functions.grams import char_ngrams
from tests import brute_force

NAN = float("nan")
PROBABILITY_SCHEMA = "prob_a double, prob_d double, prob_h double"


@pytest.fixture
def check(spark):
    """Return a helper asserting that expressions map each key of ``cases`` to its value."""

    def as_tuple(value) -> tuple:
        return value if isinstance(value, tuple) else (value,)

    def assert_cases(schema: str, expressions, cases: dict) -> None:
        df = spark.createDataFrame([as_tuple(inputs) for inputs in cases], schema)
        results = df.select(*as_tuple(expressions)).collect()
        assert [tuple(row) for row in results] == [
            as_tuple(expected) for expected in cases.values()
        ]

    return assert_cases


def test_parse_score_parses_home_and_away_independently(check):
    cases = {
        "2–1": (2, 1),
        " 10 – 007 ": (10, 7),
        "2–1–5": (2, 1),
        "2–": (2, None),
        "2": (2, None),
        "x–1": (None, 1),
        "1234567890–1": (None, 1),
        "2-1": (None, None),
        "(4) 1–1 (3)": (None, None),
        None: (None, None),
    }
    check("score string", parsing.parse_score("score"), cases)


def test_parse_plain_number_accepts_only_unsigned_decimals(check):
    invalid_cases = dict.fromkeys(
        ["74+1", "N/A", "", "74.", "1e2", "-3", "NaN", "74\n", None]
    )
    check(
        "x string",
        parsing.parse_plain_number("x"),
        {" 74 ": 74.0, "74.5": 74.5, **invalid_cases},
    )


def test_parse_release_date(check):
    valid_cases = dict.fromkeys(["Sep 7, 2023", " sEP 07, 2023 "], date(2023, 9, 7))
    invalid_cases = dict.fromkeys(
        ["Feb 29, 2023", "Sept 7, 2023", "Sep 7, 23", "2023-09-07", None]
    )
    check("x string", parsing.parse_release_date("x"), valid_cases | invalid_cases)


def test_parse_iso_date_prefix_uses_first_ten_characters(check):
    valid_cases = dict.fromkeys(
        ["2026-09-14", "2026-09-14 00:00:00"], date(2026, 9, 14)
    )
    invalid_cases = dict.fromkeys(
        ["2026-9-14 ", " 2026-09-14", "2026-02-30", "2026", None]
    )
    check("x string", parsing.parse_iso_date_prefix("x"), valid_cases | invalid_cases)


def test_match_result_and_points(check):
    expressions = (outcomes.match_result("a", "b"), outcomes.match_points("a", "b"))
    cases = {(2, 1): ("H", 3), (0, 0): ("D", 1), (0, 4): ("A", 0), (1, None): (None, 0)}
    check("a int, b int", expressions, cases)


def test_outside_season_flags_out_of_range_dates(check):
    cases = {
        (date(2024, 6, 1), "2425"): False,
        (date(2025, 7, 31), "2425"): False,
        (date(2024, 5, 31), "2425"): True,
        (date(2025, 8, 1), "2425"): True,
        (date(1926, 8, 28), "2627"): True,
        (date(2024, 9, 1), "24/25"): None,
        (None, "2425"): None,
    }
    check(
        "day date, code string",
        seasons.outside_season(F.col("day"), F.col("code")),
        cases,
    )


def test_recency_weight_decays_exponentially_from_one(check):
    check(
        "days int",
        seasons.recency_weight(F.col("days")),
        {0: 1.0, 500: 0.5, 1000: 0.25},
    )


def test_predicts_draw_when_top_probabilities_are_within_margin(check):
    cases = {
        (0.20, 0.25, 0.55): ("H", "H"),
        (0.38, 0.20, 0.42): ("H", "D"),
        (0.40, 0.20, 0.40): ("A", "D"),
        (0.20, 0.40, 0.40): ("D", "D"),
        (0.32, 0.28, 0.40): ("H", "H"),
    }
    check(
        PROBABILITY_SCHEMA,
        (probabilities.most_likely_outcome(), probabilities.predict_with_draw_margin()),
        cases,
    )


def test_log_loss_is_finite_for_zero_probability(check):
    cases = {
        (0.0, 0.0, 1.0, "A"): pytest.approx(52 * math.log(2)),
        (0.3, 0.5, 0.4, "D"): pytest.approx(math.log(2)),
    }
    check(f"{PROBABILITY_SCHEMA}, result string", probabilities.row_log_loss(), cases)


def test_percent_label_rounds_half_to_even(check):
    cases = {
        0.125: "12%",
        0.375: "38%",
        0.0: "0%",
        1.0: "100%",
        1.01: None,
        NAN: None,
        None: None,
    }
    check("p double", display.percent_label("p"), cases)


def test_char_ngrams_split_on_code_points(check):
    cases = {
        "a🦁\nb": ["a🦁", "🦁\n", "\nb"],
        "🦁🦁": ["🦁🦁"],
        "🦁": [],
        "aaa": ["aa", "aa"],
        "": [],
    }
    check("name string", char_ngrams("name", 2), cases)


NAME_STRATEGY = st.text("abc 🦁\0", max_size=12)
