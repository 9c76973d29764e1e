"""Helpers for tables with one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.

Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role or
text is treated as empty, and rows with a null ``conv_id`` form one conversation.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from formguide.operators.ordered import with_running_total

_ROWS_PER_CHUNK = 1024


def with_conversation_key(df: DataFrame) -> DataFrame:
    """Add ``conversation``, a non-null key derived from ``conv_id``."""
    return df.withColumn("conversation", F.expr("coalesce('#' || string(conv_id), '')"))


def with_turn_positions(turns: DataFrame, size: Column | None = None) -> DataFrame:
    """Return the four turn columns, the ``conversation`` key and each turn's ``position``.

    The position is the total ``size`` of the preceding turns in the conversation, by default their
    count. Sorting of heavily skewed conversations is spread across multiple tasks.
    """
    size = F.lit(1) if size is None else size
    keyed_df = with_conversation_key(turns).selectExpr(
        "conversation",
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    totals_df = with_running_total(
        keyed_df, "conversation", ["turn", "role", "text"], size, "position"
    )
    return totals_df.withColumn("position", F.col("position") - size)


def fold_conversations(
    df: DataFrame,
    order_by: Sequence[str],
    fold: Callable[[Iterable[dict]], dict],
    result_ddl: str,
    is_single_row: Column | None = None,
) -> DataFrame:
    """Aggregate the rows of each ``conv_id`` with ``fold``, sorted by ``order_by``.

    ``result_ddl`` is the schema that ``fold`` returns. Intended for digests, which do not support
    partial aggregation. Rows are streamed, so a task never holds a whole conversation in memory.
    Conversations flagged by ``is_single_row`` are aggregated before the shuffle.
    """
    fold_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType([df.schema["conv_id"], *fold_schema])
    fold_type = to_arrow_type(fold_schema)
    arrow_schema = to_arrow_schema(output_schema)

    def fold_single_rows(rows: pa.Array) -> pa.Array:
        return pa.array([row and fold([row]) for row in _iter_rows([rows])], fold_type)

    def fold_group(group: Iterator[dict]) -> dict:
        first_row = next(group)
        result = first_row.get("folded") or fold(chain([first_row], group))
        return {"conv_id": first_row["conv_id"], **result}

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_rows(batches), itemgetter("conv_id"))
        results = (fold_group(group) for _, group in groups)
        while chunk := list(islice(results, _ROWS_PER_CHUNK)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    payload_cols = [name for name in df.columns if name not in ("conv_id", *order_by)]
    if is_single_row is not None:
        folded_col = F.arrow_udf(fold_single_rows, fold_schema)(
            F.when(is_single_row, F.struct(*payload_cols))
        ).alias("folded")
        payload_cols = [
            folded_col,
            *(F.when(~is_single_row, F.col(name)).alias(name) for name in payload_cols),
        ]
    partitioned_df = df.select("conv_id", *order_by, *payload_cols).repartition(
        "conv_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", *order_by).drop(
        *order_by
    )
    return sorted_df.mapInArrow(fold_partition, output_schema)


def _iter_rows(batches: Iterable[pa.RecordBatch | pa.Array]) -> Iterator[dict | None]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(offset, _ROWS_PER_CHUNK).to_pylist()
