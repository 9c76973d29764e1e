"""Forecast evaluation metrics.

A scored table has ``prob_a``, ``prob_d``, ``prob_h`` and the actual ``result``. Metrics are
unweighted, evaluate the most likely outcome with no draw margin, and are grouped by the ``by``
columns. All support partial aggregation, so large groups do not cause skew.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formguide.config import OUTCOMES, PROBABILITY_COLUMNS
from formguide.functions.outcomes import is_played, match_result
from formguide.functions.probabilities import (
    confidence,
    has_valid_probabilities,
    top_two_margin,
    most_likely_outcome,
    row_log_loss,
)

AUDIT_COLUMNS = (
    "game_id",
    "match_date",
    "league",
    "home_team",
    "away_team",
    "result",
    *PROBABILITY_COLUMNS,
    "predicted",
    "correct",
)

# Losses equal to this many decimals are ties; any difference comes from summation order.
_TIE_DECIMALS = 10


def join_forecasts_to_results(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Join forecasts with valid probabilities to played matches and add the ``result``."""
    played = matches.where(is_played()).withColumn("result", match_result())
    return forecasts.where(has_valid_probabilities()).join(played, "game_id")


def count_forecasts_by_status(
    forecasts: DataFrame, matches: DataFrame, *by: str
) -> DataFrame:
    """Count forecasts as ``scored`` or by the reason ``join_forecasts_to_results`` drops them."""
    games = matches.select("game_id", is_played().alias("played"))
    status = (
        F.when(F.isnull("played"), "unknown_game")
        .when(~F.col("played"), "unplayed")
        .when(has_valid_probabilities(), "scored")
        .otherwise("unusable_probabilities")
    )
    return (
        forecasts.join(games, "game_id", "left")
        .groupBy(*by, status.alias("outcome"))
        .agg(F.count("*").alias("forecast_count"))
    )


def with_predicted_outcome(scored: DataFrame) -> DataFrame:
    """Add the ``predicted`` outcome and whether it was ``correct``."""
    return scored.withColumn("predicted", most_likely_outcome()).withColumn(
        "correct", F.expr("predicted = result")
    )


def compute_summary_metrics(scored: DataFrame, *by: str) -> DataFrame:
    """Compute accuracy, its gain over an always-home baseline, and log loss."""
    totals = (
        with_predicted_outcome(scored)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS forecast_count"),
            F.expr("avg(int(correct)) AS accuracy"),
            F.expr("avg(int(result = 'H')) AS naive_accuracy"),
            F.avg(row_log_loss()).alias("log_loss"),
        )
    )
    return totals.selectExpr(
        *by,
        "forecast_count",
        "accuracy",
        "naive_accuracy",
        "accuracy - naive_accuracy AS accuracy_gain",
        "log_loss",
    )


def compute_outcome_distribution(
    df: DataFrame, outcome_col: str, *by: str
) -> DataFrame:
    """Compute the ``count`` and ``share`` of A, D and H in ``outcome_col``, including zeros."""
    counts = df.groupBy(*by).agg(
        *(F.expr(f"count_if({outcome_col} = '{o}') AS count_{o}") for o in OUTCOMES),
        F.expr(f"count({outcome_col}) AS total"),
    )
    stack_args = ", ".join(f"'{o}', count_{o}" for o in OUTCOMES)
    return counts.selectExpr(
        *by, "total", f"stack({len(OUTCOMES)}, {stack_args}) AS ({outcome_col}, count)"
    ).selectExpr(*by, outcome_col, "count", "try_divide(count, total) AS share")


def compute_confusion_matrix(scored: DataFrame, *by: str) -> DataFrame:
    """Count forecasts by actual and predicted outcome. All nine cells are returned."""
    cells = list(product(OUTCOMES, repeat=2))
    count_exprs = [
        f"count_if(result = '{r}' AND predicted = '{p}') AS cell_{r}{p}"
        for r, p in cells
    ]
    counts = with_predicted_outcome(scored).groupBy(*by).agg(*map(F.expr, count_exprs))
    stack_args = ", ".join(f"'{r}', '{p}', cell_{r}{p}" for r, p in cells)
    return counts.selectExpr(
        *by, f"stack({len(cells)}, {stack_args}) AS (result, predicted, forecast_count)"
    )


def _divide_or_zero(part: Column, total: Column) -> Column:
    return F.zeroifnull(F.try_divide(part, total))


def compute_class_metrics(scored: DataFrame, *by: str) -> DataFrame:
    """Compute precision, recall and F1 per outcome, plus ``macro`` and ``weighted`` averages.

    0/0 is treated as 0, because a draw may never be the most likely outcome.
    """
    cells = with_predicted_outcome(scored).groupBy(*by, "result", "predicted").count()
    true_positives = F.expr("sum(if(result = class AND predicted = class, count, 0))")
    predicted_positives = F.expr("sum(if(predicted = class, count, 0))")
    support = F.expr("sum(if(result = class, count, 0))")
    scores = {
        "precision_score": _divide_or_zero(true_positives, predicted_positives),
        "recall_score": _divide_or_zero(true_positives, support),
        "f1_score": _divide_or_zero(2 * true_positives, predicted_positives + support),
    }
    per_class = (
        cells.withColumn("class", F.explode(F.lit(list(OUTCOMES))))
        .groupBy(*by, "class")
        .agg(
            *(score.alias(name) for name, score in scores.items()),
            support.alias("support"),
        )
    )
    # Each class contributes to its own output row and to both averages.
    stack_expr = (
        "stack(3, class, 1L, 'macro', 1L, 'weighted', support) AS (outcome, weight)"
    )
    means = [F.expr(f"sum({name} * weight) / sum(weight) AS {name}") for name in scores]
    return (
        per_class.selectExpr("*", stack_expr)
        .groupBy(*by, "outcome")
        .agg(*means, F.sum("support").alias("support"))
    )


def _brier_score_exprs() -> list[Column]:
    return [
        F.expr(f"avg(pow({probability} - int(result = '{outcome}'), 2)) AS {outcome}")
        for outcome, probability in zip(OUTCOMES, PROBABILITY_COLUMNS)
    ]


def compute_baseline_metrics(scored: DataFrame, naive_outcome: str) -> DataFrame:
    """Compute per-outcome Brier scores, overall metrics and naive accuracy in one pass."""
    overall = {
        "validation_rows": F.count("*"),
        "log_loss": F.avg(row_log_loss()),
        "accuracy": F.expr("avg(int(correct))"),
        "naive_accuracy": F.avg((F.col("result") == naive_outcome).cast("int")),
    }
    columns = [value.alias(name) for name, value in overall.items()]
    totals = with_predicted_outcome(scored).agg(*columns, *_brier_score_exprs())
    return totals.unpivot(list(overall), list(OUTCOMES), "outcome", "brier")


def compute_brier_scores(scored: DataFrame, *by: str) -> DataFrame:
    """Compute each outcome's Brier score: the mean squared error of its predicted probability."""
    errors = scored.groupBy(*by).agg(
        F.expr("count(*) AS forecast_count"), *_brier_score_exprs()
    )
    return errors.unpivot(
        [*by, "forecast_count"], list(OUTCOMES), "outcome", "brier"
    ).select(*by, "outcome", "forecast_count", "brier")


def find_most_confident_errors(
    scored: DataFrame, *by: str, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` most confident incorrect predictions, with their ``miss_rank``.

    Spark applies the rank limit before and after the shuffle, so no task sees a whole group.
    """
    confidence_window = Window.partitionBy(*by).orderBy(F.desc("confidence"), "game_id")
    return (
        with_predicted_outcome(scored)
        .where("NOT correct")
        .withColumn("confidence", confidence())
        .withColumn("miss_rank", F.row_number().over(confidence_window))
        .where(F.col("miss_rank") <= limit)
        .select(
            *by,
            "miss_rank",
            "game_id",
            "match_date",
            "home_team",
            "away_team",
            "result",
            "predicted",
            "confidence",
        )
    )


def evaluate_draw_margins(
    scored: DataFrame, *by: str, percents: Sequence[int] = range(21)
) -> DataFrame:
    """Compute accuracy and the predicted draw rate at each draw margin, given in percent.

    Forecasts are pre-aggregated by the smallest margin that makes them a draw, so only those
    few buckets are exploded by margin, rather than every forecast.
    """
    when_clauses = " ".join(
        f"WHEN lead <= {pct / 100!r}D THEN {pct}" for pct in sorted(percents)
    )
    buckets = (
        with_predicted_outcome(scored)
        .withColumn("lead", top_two_margin())
        .groupBy(*by, F.expr(f"CASE {when_clauses} END AS draw_from"))
        .agg(
            F.expr("count(*) AS forecasts"),
            F.expr("count_if(result = 'D') AS draws"),
            F.expr("count_if(predicted = 'D') AS draw_picks"),
            F.expr("count_if(correct) AS hits"),
        )
    )
    in_margin = "draw_from <= margin_pct"
    return (
        buckets.selectExpr(
            "*", f"explode(array({', '.join(map(str, percents))})) AS margin_pct"
        )
        .groupBy(*by, "margin_pct")
        .agg(
            F.expr(
                f"sum(if({in_margin}, forecasts, draw_picks)) / sum(forecasts) AS called_draw_rate"
            ),
            F.expr("sum(draws) / sum(forecasts) AS actual_draw_rate"),
            F.expr(f"sum(if({in_margin}, draws, hits)) / sum(forecasts) AS accuracy"),
        )
    )


def compare_pairwise_losses(scored: DataFrame, run_col: str) -> DataFrame:
    """Compare the log loss of each pair of runs on the games that both forecast.

    A game has one forecast per run, so its self-join yields no more rows than the output has.
    """
    losses = with_predicted_outcome(scored).select(
        "game_id", run_col, "correct", row_log_loss().alias("loss")
    )
    return (
        losses.alias("a")
        .join(losses.alias("b").hint("merge"), "game_id")
        .where(f"a.{run_col} < b.{run_col}")
        .groupBy(F.expr(f"a.{run_col} AS run_a"), F.expr(f"b.{run_col} AS run_b"))
        .agg(
            F.expr("count(*) AS game_count"),
            F.expr("avg(a.loss) AS log_loss_a"),
            F.expr("avg(b.loss) AS log_loss_b"),
            F.expr("avg(a.loss - b.loss) AS mean_gap"),
            F.expr("stddev_samp(a.loss - b.loss) / sqrt(count(*)) AS gap_std_error"),
            F.expr("count_if(a.correct AND NOT b.correct) AS only_a_correct"),
            F.expr("count_if(b.correct AND NOT a.correct) AS only_b_correct"),
        )
    )


def rank_by_loss(
    summary: DataFrame, loss_col: str, tiebreak_col: str, output_col: str
) -> DataFrame:
    """Rank a summary with one row per model or trial by ascending loss."""
    loss_window = Window.orderBy(F.round(loss_col, _TIE_DECIMALS), tiebreak_col)
    return summary.withColumn(output_col, F.row_number().over(loss_window))
