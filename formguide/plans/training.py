"""Training, evaluation and prediction jobs for the two random forest models.

The ``evaluation`` model holds out the last completed season, so its metrics are out-of-sample. The
``production`` model is trained on that season too. Jobs load models from the release under
``models_dir``; if it is not set, they train the model and save it with their own outputs. Features
are loaded from the release under ``features_dir``, or built if it is not set.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.config import DRAW_MARGIN
from formguide.models.forest import Forest, ForestSettings, fit_forest, read_model_card
from formguide.models.inputs import training_set
from formguide.operators import forecasts, metrics
from formguide.operators.calibration import calibration_by_quantile_bins
from formguide.operators.quality import check_row_counts
from formguide.operators.splits import filter_trainable_matches
from formguide.plans.inputs import load_or_build_features
from formguide.runtime import (
    checkpoint,
    run_concurrently,
    records,
    new_scratch_path,
    create_small_df,
)
from formguide.settings import get_active_seasons
from formguide.sources.releases import (
    Release,
    get_latest_release,
    new_release,
    require_release,
)

log = logging.getLogger(__name__)

_TOP_FEATURE_COUNT = 5
_DESCRIBED_FEATURE_COUNT = 10
_DESCRIPTION_SCHEMA = (
    "model_name string, trained_on_seasons string, trained_on_rows bigint, tree_count int,"
    " feature_count int, top_features string, evaluation_seasons string, evaluation_rows bigint,"
    " holdout_rows bigint, accuracy double, naive_accuracy double, accuracy_gain double,"
    " log_loss double"
)


def _report_tables(release: Release, **summaries: DataFrame) -> None:
    results = run_concurrently(
        release.spark, [partial(records, df) for df in summaries.values()]
    )
    release.report(**dict(zip(summaries, results)))


def write_model(
    release: Release, name: str, features: DataFrame, settings: ForestSettings
) -> Forest:
    """Train the model ``name``, save it as ``<name>_model`` and report its top features."""
    with training_set(
        features, get_active_seasons(release.spark).by_model[name]
    ) as training:
        forest = fit_forest(training, settings)
    importances = forest.importances()
    forest.card.update(tree_count=forest.tree_count, importances=dict(importances))
    forest.save(release.spark, release.location(f"{name}_model"))
    release.report(**{f"{name}_top_features": dict(importances[:_TOP_FEATURE_COUNT])})
    return forest


def write_measured_model(
    release: Release, name: str, features: DataFrame, settings: ForestSettings
) -> Forest:
    """Run ``write_model`` and, for the evaluation model, also report ``holdout_metrics``."""
    forest = write_model(release, name, features, settings)
    if name == "evaluation":
        scored_df = forest.score(
            filter_trainable_matches(
                features, [get_active_seasons(release.spark).validation]
            )
        )
        release.report(
            holdout_metrics=records(metrics.compute_summary_metrics(scored_df))[0]
        )
    return forest


def load_model(release: Release, name: str) -> Forest:
    """Load the saved model ``name`` from a release."""
    return Forest.load(release.spark, release.location(f"{name}_model"))


def _load_or_train_model(
    release: Release,
    name: str,
    features: DataFrame,
    models_dir: str | None,
    settings: ForestSettings,
) -> Forest:
    if not models_dir:
        write_model(release, name, features, settings)
    forest = load_model(
        require_release(release.spark, models_dir) if models_dir else release, name
    )
    release.report(model=forest.card)
    return forest


def write_forecasts(
    release: Release, model: Forest, features: DataFrame, margin: float = DRAW_MARGIN
) -> DataFrame:
    """Write ``forecasts`` for all unplayed matches, sorted by date, and report summaries."""
    fixtures_df = features.where("dataset = 'to_predict'")
    # Checkpoint to avoid scoring twice, since a global sort reads its input twice.
    scored_df = checkpoint(model.score(fixtures_df))
    release.write(
        forecasts=forecasts.in_date_order(forecasts.for_publication(scored_df, margin))
    )
    forecasts_df = release.read("forecasts")
    input_count, output_count = run_concurrently(
        release.spark, [fixtures_df.count, forecasts_df.count]
    )
    check_row_counts(
        "Forecasting", {"to_predict": input_count}, {"to_predict": output_count}
    )
    _report_tables(
        release,
        call_shares=forecasts.call_shares(forecasts_df),
        next_fixtures=forecasts.earliest_fixtures(forecasts_df),
    )
    return forecasts_df


def dual_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and publish the ``evaluation_model`` and the ``production_model``.

    Returns one summary row per model, computed after reloading the saved model.
    """
    features = load_or_build_features(spark, data_dir, features_dir)
    seasons_by_model = get_active_seasons(spark).by_model

    def train_and_summarise(release: Release, name: str) -> dict:
        write_measured_model(release, name, features, settings)
        model = load_model(release, name)
        train_metrics_df = metrics.compute_summary_metrics(
            model.score(filter_trainable_matches(features, seasons_by_model[name]))
        )
        return {
            **model.card,
            "model_name": name,
            "trained_on_seasons": ",".join(model.card["trained_on_seasons"]),
            "reference_date": date.fromisoformat(model.card["reference_date"]),
            "tree_count": model.tree_count,
            "feature_count": len(model.features),
            "train_log_loss": records(train_metrics_df)[0]["log_loss"],
        }

    with new_release(spark, output_dir) as release:
        model_summaries = run_concurrently(
            spark,
            [partial(train_and_summarise, release, name) for name in seasons_by_model],
        )
    return create_small_df(
        spark,
        model_summaries,
        "model_name string, trained_on_seasons string, trained_on_rows bigint, reference_date date,"
        " weight_sum double, tree_count int, feature_count int, train_log_loss double",
    )


def holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    models_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score the held-out validation season with the saved evaluation model.

    Publishes and returns the per-match ``audit`` table. Also publishes ``draw_calibration``, and
    reports the metrics, the confusion matrix and the highest-confidence errors.
    """
    features = load_or_build_features(spark, data_dir, features_dir)
    with new_release(spark, output_dir) as release:
        model = _load_or_train_model(
            release, "evaluation", features, models_dir, settings
        )
        scored_df = model.score(
            filter_trainable_matches(features, [get_active_seasons(spark).validation])
        )
        release.write(
            audit=metrics.with_predicted_outcome(scored_df).select(
                *metrics.AUDIT_COLUMNS
            )
        )

        audit_df = release.read("audit")
        calibration_input_df = audit_df.withColumn("model_name", F.lit("evaluation"))
        release.write(
            draw_calibration=calibration_by_quantile_bins(
                calibration_input_df, "model_name"
            )
        )
        _report_tables(
            release,
            metrics=metrics.compute_summary_metrics(audit_df),
            confusion_matrix=metrics.compute_confusion_matrix(audit_df),
            class_scores=metrics.compute_class_metrics(audit_df),
            brier_scores=metrics.compute_brier_scores(audit_df),
            worst_misses=metrics.find_most_confident_errors(audit_df),
        )
    return audit_df


def fixture_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    models_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    margin: float = DRAW_MARGIN,
) -> DataFrame:
    """Score all unplayed fixtures with the saved production model and publish ``forecasts``.

    ``predicted`` labels close matches as draws; ``predicted_argmax`` is the most likely outcome.
    """
    features = load_or_build_features(spark, data_dir, features_dir)
    with new_release(spark, output_dir) as release:
        model = _load_or_train_model(
            release, "production", features, models_dir, settings
        )
        return write_forecasts(release, model, features, margin)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    models_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank features by their importance in the saved production model."""
    if models_dir:
        release = require_release(spark, models_dir)
    else:
        features = load_or_build_features(spark, data_dir, features_dir)
        with new_release(spark) as release:
            write_model(release, "production", features, settings)
    ranked_importances = enumerate(load_model(release, "production").importances(), 1)
    return create_small_df(
        spark,
        (
            {"feature_name": name, "importance": importance, "importance_rank": rank}
            for rank, (name, importance) in ranked_importances
        ),
        "feature_name string, importance double, importance_rank int",
    )


def describe_models(spark: SparkSession, models_dir: str) -> DataFrame:
    """Describe the production model under ``models_dir`` using only its model card and manifest.

    Evaluation columns are null unless the evaluation model and its metrics are in the same release.
    Logs a warning and returns an empty DataFrame if there is no production model.
    """
    release = get_latest_release(spark, models_dir)
    if not release or "production_top_features" not in release.facts:
        log.warning("No production model is published under %s.", models_dir)
        return create_small_df(spark, [], _DESCRIPTION_SCHEMA)

    card = read_model_card(spark, release.location("production_model"))
    description = {
        **card,
        "model_name": "production",
        "trained_on_seasons": ",".join(card["trained_on_seasons"]),
        "feature_count": len(card["features"]),
        "top_features": ",".join(list(card["importances"])[:_DESCRIBED_FEATURE_COUNT]),
    }
    if holdout_metrics := release.facts.get("holdout_metrics"):
        evaluation_card = read_model_card(spark, release.location("evaluation_model"))
        description.update(
            holdout_metrics,
            evaluation_seasons=",".join(evaluation_card["trained_on_seasons"]),
            evaluation_rows=evaluation_card["trained_on_rows"],
            holdout_rows=holdout_metrics["forecast_count"],
        )
    return create_small_df(spark, [description], _DESCRIPTION_SCHEMA)


def saved_model_description(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    models_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Summarise the production model's training seasons, row count and top features for display.

    Metrics come from the evaluation model, since the production model trains on the holdout season.
    If ``models_dir`` is set, nothing is fitted, scored or written. Otherwise, both models are
    trained and published first.
    """
    if not models_dir:
        models_dir = output_dir or new_scratch_path(spark)
        features = load_or_build_features(spark, data_dir, features_dir)
        with new_release(spark, models_dir) as release:
            train = partial(
                write_measured_model, release, features=features, settings=settings
            )
            run_concurrently(
                spark,
                [partial(train, name) for name in get_active_seasons(spark).by_model],
            )
    return describe_models(spark, models_dir)
