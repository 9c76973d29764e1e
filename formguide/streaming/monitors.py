"""Streaming aggregates of incoming data: team form, forecast quality and scrape health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.config import PROBABILITY_COLUMNS
from formguide.functions.outcomes import match_result
from formguide.functions.probabilities import has_valid_probabilities, row_log_loss
from formguide.operators.form import update_form, get_latest_results
from formguide.operators.match_store import newest_scrapes, superseding
from formguide.operators.metrics import with_predicted_outcome
from formguide.operators.schedules import summarise_scrape_health
from formguide.operators.skew import build_key_filter
from formguide.plans.inputs import read_schedule_stream
from formguide.runtime import checkpoint
from formguide.settings import get_active_seasons
from formguide.sources.tables import create_empty_df, read_table, stream_table
from formguide.streaming.upserts import Table, UpsertSink

# Losses are summed as decimals so that retracting a corrected result leaves no rounding error.
_LOSS_TYPE = "decimal(30, 15)"


def _merge_totals(
    totals: DataFrame, deltas: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to the running ``totals`` of each group."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in deltas.dtypes
        if name not in group_keys
    ]
    return totals.select(deltas.columns).union(deltas).groupBy(*group_keys).agg(*sums)


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each team's current form and last match date. Results may arrive out of order.

    State per team is bounded to a count and the five latest results.
    """
    matches = stream_table(spark, data_dir, "stored_matches", files_per_batch)
    empty_results = get_latest_results(create_empty_df(spark, matches.schema))
    sink = UpsertSink(
        spark,
        output_dir,
        form=Table(update_form(empty_results, empty_results), ["team"]),
    )

    def compute_updates(batch: DataFrame) -> dict[str, DataFrame]:
        new_results = checkpoint(get_latest_results(batch))
        stored_form = sink.read("form", build_key_filter(new_results.select("team")))
        return {"form": update_form(stored_form, new_results)}

    sink.consume(matches, compute_updates)
    return sink.read("form").drop("results")


def _score_games(scrapes: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Score each forecast against its game's latest scrape. Scores are null without a result."""
    results = scrapes.select(
        "game_id", "recency", F.when(F.col("kept"), match_result()).alias("result")
    )
    return with_predicted_outcome(results.join(forecasts, "game_id")).select(
        "game_id",
        "recency",
        "league",
        "correct",
        F.when(F.isnotnull("result"), row_log_loss()).cast(_LOSS_TYPE).alias("loss"),
    )


def _to_metric_deltas(games: DataFrame, sign: str = "+") -> DataFrame:
    """Return each settled game's delta to its league's totals. Use the sign ``-`` to retract it."""
    return games.where("correct IS NOT NULL").selectExpr(
        "league",
        f"{sign}1L AS settled_count",
        f"{sign}bigint(correct) AS correct_count",
        f"{sign}loss AS total_loss",
    )


def _with_rates(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "*",
        "try_divide(correct_count, settled_count) AS accuracy",
        "try_divide(double(total_loss), settled_count) AS log_loss",
    )


def stream_forecast_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain per-league metrics for the published forecasts as results and corrections arrive."""
    published = read_table(spark, data_dir, "published_forecasts")
    forecasts = published.where(has_valid_probabilities()).select(
        "game_id", "league", *PROBABILITY_COLUMNS
    )
    schedule = read_schedule_stream(spark, data_dir, files_per_batch)
    seasons = get_active_seasons(spark)
    empty_games = _score_games(
        newest_scrapes(create_empty_df(spark, schedule.schema), seasons), forecasts
    )
    sink = UpsertSink(
        spark,
        output_dir,
        games=Table(empty_games, ["game_id"]),
        scorecard=Table(_with_rates(_to_metric_deltas(empty_games))),
    )

    def compute_updates(batch: DataFrame) -> dict[str, DataFrame]:
        scrapes = checkpoint(newest_scrapes(batch, seasons))
        key_filter = build_key_filter(scrapes.select("game_id"))
        stored_games = sink.read("games", key_filter)
        scored_games = checkpoint(
            superseding(_score_games(scrapes, key_filter(forecasts)), stored_games)
        )
        superseded_games = stored_games.join(scored_games, "game_id", "left_semi")
        deltas = _to_metric_deltas(scored_games).union(
            _to_metric_deltas(superseded_games, "-")
        )
        totals = _merge_totals(sink.read("scorecard"), deltas, ["league"])
        return {"games": scored_games, "scorecard": _with_rates(totals)}

    sink.consume(schedule, compute_updates)
    return (
        sink.read("scorecard")
        .where("settled_count > 0")
        .drop("correct_count", "total_loss")
    )


def stream_scrape_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor incoming league schedules for signs of corrupted scrapes, per day and league.

    Redelivered rows are deduplicated, so each is counted once.
    """
    schedule = stream_table(spark, data_dir, "league_schedule", files_per_batch).select(
        "row_id", "scraped_at", "game_id", "league", "season", "match_date", "score"
    )
    empty_schedule = create_empty_df(spark, schedule.schema)
    sink = UpsertSink(
        spark,
        output_dir,
        counted=Table(empty_schedule.select("row_id"), ["row_id"]),
        health=Table(summarise_scrape_health(empty_schedule)),
    )

    def compute_updates(batch: DataFrame) -> dict[str, DataFrame]:
        seen_ids = sink.read("counted", build_key_filter(batch.select("row_id")))
        new_rows = checkpoint(batch.distinct().join(seen_ids, "row_id", "left_anti"))
        health = _merge_totals(
            sink.read("health"),
            summarise_scrape_health(new_rows),
            ["scrape_day", "league"],
        )
        return {"counted": new_rows.select("row_id"), "health": health}

    sink.consume(schedule, compute_updates)
    return sink.read("health")
