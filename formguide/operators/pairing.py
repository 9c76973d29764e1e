"""Greedy one-to-one matching of candidate pairs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.runtime import checkpoint


def match_greedily(
    candidates: DataFrame,
    left_key: Sequence[str],
    right_key: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Select candidate pairs in ``order``, accepting each if both its keys are still unmatched.

    The ``left_key`` and ``right_key`` columns must be non-null and together uniquely identify a
    pair. Each iteration accepts all pairs that rank first for both of their keys, then drops the
    conflicting candidates. Ties are broken by the MD5 of the keys: ordering by the keys themselves
    would yield only one match per iteration from a large group of tied candidates.
    """
    key_cols = list(dict.fromkeys([*left_key, *right_key]))
    sort_key = F.struct(
        *order, F.md5(F.concat_ws("\t", *key_cols)), F.struct("*").alias("link")
    )

    def get_best_per_key(key: Sequence[str], pairs: DataFrame) -> DataFrame:
        return (
            pairs.groupBy(*key)
            .agg(F.min(sort_key).alias("first"))
            .select("first.link.*")
        )

    accepted = [candidates.limit(0)]
    remaining = checkpoint(candidates)
    while not remaining.isEmpty():
        mutual_best = checkpoint(
            get_best_per_key(left_key, remaining).intersect(
                get_best_per_key(right_key, remaining)
            )
        )
        accepted.append(mutual_best)
        unmatched = remaining.join(mutual_best, list(left_key), "left_anti").join(
            mutual_best, list(right_key), "left_anti"
        )
        remaining = checkpoint(unmatched.select(candidates.columns))
    return reduce(DataFrame.unionByName, accepted)
