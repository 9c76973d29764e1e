"""Convert the feature table to MLlib feature vectors, labels and sample weights."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.config import FEATURES, OUTCOMES, PROBABILITY_COLUMNS
from formguide.functions.outcomes import outcome_label
from formguide.functions.seasons import recency_weight
from formguide.models.binning import BinnedRows, bin_rows
from formguide.operators.splits import filter_trainable_matches
from formguide.runtime import cached, checkpoint, memoise

# Every partition sends a full set of statistics after each training pass, so smaller partitions
# cost more than they save.
_PARTITION_ROWS = 60_000

_MAX_CONCURRENT_FITS = 8

# Bucket widths for grouping similar matches by the features that trees split on most.
_BAND_WIDTHS = {
    "elo_diff": 60,
    "squad_rating_diff": 3,
    "form_gd_diff": 1,
    "home_elo": 100,
    "form_pts_diff": 0.2,
}


class MissingFeaturesError(ValueError):
    """Raised when a DataFrame is missing feature columns that a model requires."""


def require_features(df: DataFrame, features: Sequence[str] = FEATURES) -> None:
    """Raise ``MissingFeaturesError`` listing any ``features`` missing from the DataFrame."""
    missing = [feature for feature in features if feature not in df.columns]
    if missing:
        raise MissingFeaturesError(f"Feature columns are absent: {', '.join(missing)}")


def feature_array(df: DataFrame, features: Sequence[str] = FEATURES) -> Column:
    """Return the features, in order, as an array of doubles. Booleans become 1 or 0, nulls 0."""
    require_features(df, features)
    return F.expr(
        f"array({', '.join(f'coalesce(double({name}), 0D)' for name in features)})"
    )


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the MLlib vector column ``features``."""
    return df.withColumn("features", array_to_vector(feature_array(df, features)))


def _label() -> Column:
    """Return the ``label`` column. Its metadata declares all classes, including unobserved ones."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(OUTCOMES)}}
    return outcome_label().cast("double").alias("label", metadata=metadata)


def sort_by_feature_locality(matches: DataFrame) -> DataFrame:
    """Sort each partition deterministically so that similar matches are adjacent.

    Similar matches follow similar paths through a tree, which keeps its nodes in the CPU cache.
    """
    buckets = [
        F.rint(F.col(c) / width)
        for c, width in _BAND_WIDTHS.items()
        if c in matches.columns
    ]
    return matches.sortWithinPartitions(*buckets, "game_id")


def partition_for_iterative_fit(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce by row count to at most one partition per core, for fits with short iterations."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(min(cores, math.ceil(row_count / _PARTITION_ROWS)))


def with_probabilities(
    df: DataFrame, score_exprs: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select ``keep`` and the SQL score expressions for A, D and H, normalised to sum to 1."""
    total = " + ".join(PROBABILITY_COLUMNS)
    return df.selectExpr(
        *keep, *(f"{expr} AS {p}" for expr, p in zip(score_exprs, PROBABILITY_COLUMNS))
    ).selectExpr(*keep, *(f"{p} / ({total}) AS {p}" for p in PROBABILITY_COLUMNS))


@dataclass(frozen=True)
class TrainingSet:
    """Cached ``features``, ``label`` and ``weight`` columns, with metadata about their source.

    ``binned`` returns the same rows in quantile bins, computed lazily on the first call.
    """

    rows: DataFrame
    features: tuple[str, ...]
    seasons: tuple[str, ...]
    size: int
    reference_date: date
    majority_class: str
    weight_sum: float
    partitions: int
    concurrent_fits: int
    binned: Callable[[], BinnedRows]


@contextmanager
def training_set(
    feature_rows: DataFrame, seasons: Sequence[str], features: Sequence[str] = FEATURES
) -> Iterator[TrainingSet]:
    """Yield the recency-weighted trainable matches of ``seasons``, cached for a ``with`` block."""
    require_features(feature_rows, features)
    matches = filter_trainable_matches(feature_rows, seasons)
    row_count, reference_date, observed_seasons, majority_class = matches.selectExpr(
        "count(*)",
        "max(match_date)",
        "sort_array(collect_set(season))",
        "mode(result, true)",
    ).collect()[0]
    if not row_count:
        raise ValueError(
            f"There are no played matches in the seasons {', '.join(seasons)}."
        )

    # Bootstrap sampling depends on partitioning and row order, so both must depend only on the data.
    num_partitions = math.ceil(row_count / _PARTITION_ROWS)
    examples = sort_by_feature_locality(
        matches.repartition(num_partitions, "game_id")
    ).select(
        feature_array(matches, features).alias("features"),
        _label(),
        recency_weight(F.datediff(F.lit(reference_date), "match_date")).alias("weight"),
    )
    # Truncate the lineage, or each of the many training passes would ship the whole plan with its tasks.
    examples = checkpoint(examples)
    cores = matches.sparkSession.sparkContext.defaultParallelism
    # The vectors are materialised only when MLlib reads them. Binning does not need them.
    with cached(
        examples.withColumn("features", array_to_vector("features"))
    ) as vectors_df:
        yield TrainingSet(
            rows=vectors_df,
            features=tuple(features),
            seasons=tuple(observed_seasons),
            size=row_count,
            reference_date=reference_date,
            majority_class=majority_class,
            weight_sum=examples.agg(F.sum("weight")).collect()[0][0],
            partitions=num_partitions,
            concurrent_fits=min(
                math.ceil(2 * cores / num_partitions), _MAX_CONCURRENT_FITS
            ),
            binned=memoise(partial(bin_rows, examples, num_partitions)),
        )
