"""Skew-resistant ordered windows per key.

A plain window sends all rows of a key to one task, and adaptive execution cannot split it.
These operators first detect hot keys with a quick count. Their rows are range-partitioned on
the full sort order into consecutive slices, so even a single high-volume day is distributed.
Each slice then receives the minimal state it needs from preceding slices. All other keys use
the plain window, and the result does not depend on which keys are treated as hot.

Keys must not be null, and the ``order_by`` columns sort ascending, nulls first.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formguide.operators.skew import find_hot_keys
from formguide.runtime import checkpoint, get_shuffle_partitions

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]

_SLICE = "_slice"
_IS_OVERLAP = "_borrowed"


def _slice_hot_keys(
    df: DataFrame, key: str, order_by: Sequence[str], hot: Sequence[Any]
) -> tuple[DataFrame, DataFrame]:
    """Split into regular rows, all in slice 0, and hot-key rows in numbered slices."""
    is_hot = F.col(key).isin(list(hot))
    partitioned = df.where(is_hot).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), key, *order_by
    )
    # Spark resamples range bounds on every evaluation; checkpoint to keep them stable.
    sliced = checkpoint(partitioned.withColumn(_SLICE, F.spark_partition_id()))
    return df.where(~is_hot).withColumn(_SLICE, F.lit(0)), sliced


def _get_overlap_rows(
    sliced: DataFrame,
    key: str,
    order_by: Sequence[str],
    depth: int,
    subgroup_cols: Sequence[str],
) -> DataFrame:
    """For each slice, return copies of the preceding ``depth`` rows of each subgroup."""
    desc_window = Window.partitionBy(key, _SLICE, *subgroup_cols).orderBy(
        *map(F.desc, order_by)
    )
    trailing_rows = sliced.withColumn("_place", F.row_number().over(desc_window)).where(
        f"_place <= {depth}"
    )

    # A trailing row is needed through the slice of the row that evicts it from the lookback.
    eviction_slice = F.lead(_SLICE, depth).over(
        Window.partitionBy(key, *subgroup_cols).orderBy(*order_by)
    )
    last_slice = F.max(_SLICE).over(Window.partitionBy(key))
    return (
        trailing_rows.withColumn("_reach", F.coalesce(eviction_slice, last_slice))
        .where(f"_reach > {_SLICE}")
        .withColumn(_SLICE, F.expr(f"explode(sequence({_SLICE} + 1, _reach))"))
        .drop("_place", "_reach")
    )


def apply_lookback_window(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    transform: WindowStep,
    depth: int,
    subgroup_cols: Sequence[str] = (),
    hot: Sequence[Any] | None = None,
) -> DataFrame:
    """Apply ``transform(df, window)`` to each key's ordered rows.

    ``transform`` may use window functions that look back at most ``depth`` rows in each
    subgroup defined by ``subgroup_cols``. Pass ``hot`` if the hot keys are already known.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return transform(df, Window.partitionBy(key).orderBy(*order_by))

    regular_rows, sliced = _slice_hot_keys(df, key, order_by, hot)
    original_rows = regular_rows.unionByName(sliced).withColumn(
        _IS_OVERLAP, F.lit(False)
    )
    overlap_rows = _get_overlap_rows(
        sliced, key, order_by, depth, subgroup_cols
    ).withColumn(_IS_OVERLAP, F.lit(True))
    windowed = transform(
        original_rows.unionByName(overlap_rows),
        Window.partitionBy(key, _SLICE).orderBy(*order_by),
    )
    return windowed.where(f"NOT {_IS_OVERLAP}").drop(_SLICE, _IS_OVERLAP)


def with_running_total(
    df: DataFrame, key: str, order_by: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add a running total of the integer ``amount`` per key, including the current row."""

    def running_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))

    hot = find_hot_keys(df, key)
    if not hot:
        return df.withColumn(output_col, running_sum(key))

    regular_rows, sliced = _slice_hot_keys(df, key, order_by, hot)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(key, _SLICE)
        .agg(F.sum(amount).alias("_amount"))
        .select(key, _SLICE, F.sum("_amount").over(preceding_window).alias("_carried"))
    )
    # Safe to broadcast: ``offsets`` has one row per slice, at most shuffle partitions + hot keys.
    return (
        sliced.join(F.broadcast(offsets), [key, _SLICE])
        .unionByName(regular_rows, allowMissingColumns=True)
        .select(
            *df.columns,
            (running_sum(key, _SLICE) + F.zeroifnull("_carried")).alias(output_col),
        )
    )
