"""Backward as-of join: look up the latest values for a key at the time of each event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from formguide.operators.ordered import WindowStep, apply_lookback_window
from formguide.operators.skew import find_hot_keys

_SOURCE = "_source"


def asof_join(
    events: DataFrame,
    histories: Sequence[DataFrame],
    key: str,
    time: str,
    tiebreak: Sequence[str],
    valid_from: str = "valid_from",
    step: WindowStep | None = None,
    depth: int = 1,
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Join every event to each history table's latest row at or before the event time.

    A history table must be unique on ``key`` and ``valid_from``; its other columns are values.
    Values never expire, and a null in the latest row stays null. Events must have a key and a
    time, and ``tiebreak`` orders those that share both.

    Events and history rows are unioned, sorted per key and forward-filled. This takes one shuffle
    for any number of histories and avoids join fan-out. ``step`` may add window columns over the
    events in the same pass; see ``apply_lookback_window``.
    """
    payload_cols = [f"_history_{index}" for index in range(len(histories))]
    timeline = events.withColumn(_SOURCE, F.lit(len(histories)))
    for index, history in enumerate(histories):
        value_cols = [
            column for column in history.columns if column not in (key, valid_from)
        ]
        updates = history.where(
            f"{key} IS NOT NULL AND {valid_from} IS NOT NULL"
        ).selectExpr(
            key,
            f"{valid_from} AS {time}",
            f"{index} AS {_SOURCE}",
            f"struct({', '.join(value_cols)}) AS {payload_cols[index]}",
        )
        timeline = timeline.unionByName(updates, allowMissingColumns=True)

    def forward_fill(df: DataFrame, window: WindowSpec) -> DataFrame:
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        joined = (
            df.withColumns(
                {
                    c: F.last(c, ignorenulls=True).over(cumulative_window)
                    for c in payload_cols
                }
            )
            .where(f"{_SOURCE} = {len(histories)}")
            .select("*", *(f"{payload}.*" for payload in payload_cols))
        )
        return step(joined, window) if step else joined

    # A daily history has at most one row per key and date, so it cannot cause skew.
    is_daily = isinstance(timeline.schema[time].dataType, DateType)
    hot_keys = find_hot_keys(events if is_daily else timeline, key)
    order_cols = [time, _SOURCE, *tiebreak]
    joined = apply_lookback_window(
        timeline, key, order_cols, forward_fill, depth, [_SOURCE, *kinds], hot_keys
    )
    return joined.drop(_SOURCE, *payload_cols)
