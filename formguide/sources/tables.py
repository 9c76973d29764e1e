"""Readers for the input tables at ``<data_dir>/<name>.parquet`` (a file or a directory).

If the Parquet path does not exist, batch jobs fall back to ``<name>.csv``, or to ``<name>.json``
for the two manually maintained dictionary tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formguide.settings import csv_rows_are_lines
from formguide.sources import files
from formguide.sources.csv_files import read_csv
from formguide.sources.exports import conform_to_schema, normalise_column_names
from formguide.sources.json_files import read_json_dictionary
from formguide.sources.schemas import SCHEMAS

_DICTIONARY_TABLES = ("team_aliases", "competitions")


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


def _resolve_table_path(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> str:
    formats = ("parquet", "json" if name in _DICTIONARY_TABLES else "csv")
    candidates = (
        [path] if path else [f"{data_dir}/{name}.{extension}" for extension in formats]
    )
    for candidate in candidates:
        if files.exists(spark, candidate):
            return candidate
    raise MissingTableError(
        f"There is no {name} table at {' or '.join(candidates)}. Run the job that writes it first."
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read a table with its declared schema. Pass ``path`` for a table outside ``data_dir``.

    Columns missing from the files are filled with nulls.
    """
    path = _resolve_table_path(spark, data_dir, name, path)
    schema = SCHEMAS[name]
    if path.endswith(".csv"):
        return conform_to_schema(
            read_csv(spark, path, rows_are_lines=csv_rows_are_lines(spark)), schema
        )
    if path.endswith(".json"):
        return read_json_dictionary(
            spark, path, schema, multi_line=files.is_file(spark, path)
        )
    return spark.read.schema(schema).parquet(path)


def read_table_or_empty(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing. Other read errors propagate."""
    try:
        return read_table(spark, data_dir, name, path)
    except MissingTableError:
        return create_empty_df(spark, SCHEMAS[name])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def absent_columns(
    spark: SparkSession, data_dir: str, name: str, expected: list[str]
) -> list[str]:
    """Return the ``expected`` columns that are missing from a table's files."""
    path = _resolve_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        raw_df = normalise_column_names(read_csv(spark, path))
    else:
        raw_df = spark.read.parquet(path)
    return [column for column in expected if column not in raw_df.columns]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a Parquet file stream with its declared schema."""
    _resolve_table_path(spark, data_dir, name, f"{data_dir}/{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files a week older than the newest seen, but late data must be kept.
    reader = reader.option("maxFileAge", "36500d")
    # A file stream requires a directory or a glob, and a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
