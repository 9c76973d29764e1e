"""Jobs that evaluate the hold-out forecasts of past model runs against the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.config import SIDES
from formguide.operators import calibration, metrics
from formguide.operators.features import with_ratings
from formguide.plans.inputs import elo_by_day, squads_by_day, stored_matches
from formguide.sources.releases import new_release
from formguide.sources.tables import read_table

_RUN_ID = "run_id"


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_table(spark, data_dir, "holdout_forecasts")
    return metrics.join_forecasts_to_results(forecasts, stored_matches(spark, data_dir))


def _load_runs_with_metrics(
    spark: SparkSession, data_dir: str, purpose: str
) -> DataFrame:
    runs = read_table(spark, data_dir, "model_runs").where(F.col("purpose") == purpose)
    return runs.join(holdout_metrics(spark, data_dir), _RUN_ID)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, log loss and accuracy gain over a home-win baseline."""
    return metrics.compute_summary_metrics(
        _load_scored_forecasts(spark, data_dir), _RUN_ID
    )


def holdout_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's hold-out forecasts by status: scored, or the reason for exclusion.

    A run that failed on its hardest matches would otherwise look better than one that did not.
    """
    forecasts = read_table(spark, data_dir, "holdout_forecasts")
    return metrics.count_forecasts_by_status(
        forecasts, stored_matches(spark, data_dir), _RUN_ID
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix of actual versus predicted results."""
    return metrics.compute_confusion_matrix(
        _load_scored_forecasts(spark, data_dir), _RUN_ID
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and F1 per outcome, with macro and weighted averages."""
    return metrics.compute_class_metrics(
        _load_scored_forecasts(spark, data_dir), _RUN_ID
    )


def brier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score per run and outcome."""
    return metrics.compute_brier_scores(
        _load_scored_forecasts(spark, data_dir), _RUN_ID
    )


def calibration_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's forecast and observed draw rates in ten equal-width bins."""
    return calibration.calibration_by_uniform_bins(
        _load_scored_forecasts(spark, data_dir), _RUN_ID
    )


def calibration_quantile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each run's forecast and observed draw rates in exact decile bins.

    Publishes the ``calibration`` table.
    """
    with new_release(spark, output_dir) as release:
        release.write(
            calibration=calibration.calibration_by_quantile_bins(
                _load_scored_forecasts(spark, data_dir), _RUN_ID
            )
        )
    return release.read("calibration")


def calibration_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check draw calibration in approximate decile bins, for datasets too large to sort."""
    return calibration.calibration_by_approx_quantile_bins(
        _load_scored_forecasts(spark, data_dir), _RUN_ID
    )


def prediction_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each hold-out forecast to its match and actual result.

    Publishes the ``audit`` table.
    """
    predictions = metrics.with_predicted_outcome(
        _load_scored_forecasts(spark, data_dir)
    )
    with new_release(spark, output_dir) as release:
        release.write(audit=predictions.select(_RUN_ID, *metrics.AUDIT_COLUMNS))
    return release.read("audit")


def worst_misses(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """List each run's most confident wrong predictions."""
    return metrics.find_most_confident_errors(
        _load_scored_forecasts(spark, data_dir), _RUN_ID, limit=limit
    )


def draw_margin_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's trade-off between accuracy and a realistic draw rate by draw margin."""
    return metrics.evaluate_draw_margins(
        _load_scored_forecasts(spark, data_dir), _RUN_ID
    )


def limited_data_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast metrics between matches with complete and missing ratings."""
    forecasts = read_table(spark, data_dir, "holdout_forecasts")
    matches = stored_matches(spark, data_dir).join(forecasts, "game_id", "left_semi")
    rated = with_ratings(
        matches, elo_by_day(spark, data_dir), squads_by_day(spark, data_dir)
    )
    has_missing_rating = " OR ".join(
        f"{s}_{m} IS NULL" for s in SIDES for m in ("elo", "squad_rating")
    )
    scored = metrics.join_forecasts_to_results(
        forecasts, rated.withColumn("limited_data", F.expr(has_missing_rating))
    )
    return metrics.compute_summary_metrics(scored, _RUN_ID, "limited_data").drop(
        "naive_accuracy", "accuracy_gain"
    )


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on their shared games to separate real differences from noise.

    A negative ``mean_gap`` favours ``run_a``. A gap within two standard errors of 0 may be noise.
    """
    return metrics.compare_pairwise_losses(
        _load_scored_forecasts(spark, data_dir), _RUN_ID
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the recorded tuning runs by log loss, breaking ties in favour of the earlier trial."""
    trials = _load_runs_with_metrics(spark, data_dir, "tuning")
    return metrics.rank_by_loss(trials, "log_loss", _RUN_ID, "trial_rank").selectExpr(
        _RUN_ID,
        "n_estimators",
        "max_depth",
        "min_samples_leaf",
        "min_samples_split",
        "max_features",
        "log_loss",
        "accuracy",
        "trial_rank",
        "trial_rank = 1 AS is_best",
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model families by mean log loss and report the range across repeated runs."""
    model_metrics = (
        _load_runs_with_metrics(spark, data_dir, "comparison")
        .groupBy("model_name")
        .agg(
            F.count("*").alias("run_count"),
            F.avg("log_loss").alias("mean_log_loss"),
            F.min("log_loss").alias("min_log_loss"),
            F.max("log_loss").alias("max_log_loss"),
            F.avg("accuracy").alias("mean_accuracy"),
        )
    )
    return metrics.rank_by_loss(
        model_metrics, "mean_log_loss", "model_name", "model_rank"
    )
