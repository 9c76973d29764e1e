"""Conform CSV exports from spreadsheets and DataFrame libraries to a declared schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from formguide.functions.parsing import RELEASE_DATE_FORMAT, parse_iso_date_prefix
from formguide.sources.schemas import GAME_COLUMNS

_DIGEST_LENGTH = 24

# Maps the providers' date column headers to schema column names.
PROVIDER_HEADERS = {"date": "match_date", "from": "valid_from", "update": "updated_on"}


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Lowercase an export's headers and map provider headers to schema column names."""
    df = df.toDF(*map(str.lower, df.columns))
    if "update" in df.columns:
        # Libraries that parse release dates export them in ISO format, so restore the original one.
        formatted_date = F.date_format(
            parse_iso_date_prefix("update"), RELEASE_DATE_FORMAT
        )
        df = df.withColumn("update", F.coalesce(formatted_date, "update"))
    return df.withColumnsRenamed(
        {
            header: name
            for header, name in PROVIDER_HEADERS.items()
            if name not in df.columns
        }
    )


def _with_game_ids(games_df: DataFrame) -> DataFrame:
    """Fill null game IDs with a hash of league, season, date and teams, independent of row order.

    A sequence number distinguishes rows that share all five columns. Exact duplicates are
    aggregated first, so the window processes a single row for each set of duplicates.
    """
    non_id_columns = games_df.columns[1:]
    key_hash = F.sha2(F.to_json(F.struct(*GAME_COLUMNS[1:])), 256).substr(
        1, _DIGEST_LENGTH
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*GAME_COLUMNS[1:]).orderBy(*non_id_columns)
    )
    numbered_df = (
        games_df.where("game_id IS NULL")
        .groupBy(*non_id_columns)
        .count()
        .withColumn("last", running_count)
        .withColumn("number", F.expr("explode(sequence(last - count + 1, last))"))
    )
    generated_ids_df = numbered_df.select(
        F.concat_ws("-", key_hash, "number").alias("game_id"), *non_id_columns
    )
    return games_df.where("game_id IS NOT NULL").union(generated_ids_df)


def _fill_missing_ids(df: DataFrame) -> DataFrame:
    """Fill nulls in the leading ID column. Generated ``row_id`` values follow input row order."""
    if df.columns[0] == "game_id":
        return _with_game_ids(df)
    if df.columns[0] == "row_id":
        indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
        return indexed_df.withColumn("row_id", F.coalesce("row_id", "_place")).drop(
            "_place"
        )
    return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Missing columns are null; extras are dropped."""
    df = normalise_column_names(df)

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name) if field.name in df.columns else F.lit(None)
        # DataFrame libraries write integers as floats (2.0) when a column contains nulls.
        if field.dataType == IntegerType():
            value = value.cast("double")
        return value.cast(field.dataType).alias(field.name)

    return _fill_missing_ids(df.select(*map(cast_field, schema)))
