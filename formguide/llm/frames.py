"""DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.runtime import checkpoint


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as UTF-8 bytes, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary"), *extra_cols
    )


def pack_passthrough_columns(
    docs: DataFrame, keep: list[str] | None = None, **working_cols: Column
) -> DataFrame:
    """Pack the ``keep`` columns (all by default) into a ``carried`` struct and add working columns.

    This prevents name collisions between an operator's columns and the caller's.
    """
    passthrough_col = F.struct(*(["*"] if keep is None else keep)).alias("carried")
    return docs.select(
        passthrough_col, *(column.alias(name) for name, column in working_cols.items())
    )


def unpack_with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``pack_passthrough_columns`` and add ``results``, replacing same-named columns."""
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *(F.col("carried").getField(name).alias(name) for name in names),
        *(column.alias(name) for name, column in results.items()),
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the minimum row per non-null ``key``. If there are no duplicates, only keys are shuffled."""
    duplicate_keys_df = checkpoint(
        df.groupBy(key).count().where("count > 1").select(key)
    )
    if duplicate_keys_df.isEmpty():
        return df
    duplicates_df = df.join(duplicate_keys_df, key, "left_semi")
    min_rows_df = duplicates_df.groupBy(key).agg(F.min(F.struct("*")).alias("row"))
    return df.join(duplicate_keys_df, key, "left_anti").unionByName(
        min_rows_df.select("row.*")
    )
