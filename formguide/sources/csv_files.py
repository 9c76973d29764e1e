"""CSV reader and writer for lossless round trips.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling, for
spreadsheet compatibility.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size, since a multiline CSV file cannot be split across read tasks.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV dataset with a header line in every file. Arrays are written as JSON."""
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    df.withColumns(json_columns).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    rows_are_lines: bool = False,
) -> DataFrame:
    """Read a CSV dataset using ``schema`` or, if omitted, as string columns named by the header.

    Fails on a header mismatch or malformed value. Each file is read by a single task unless the
    caller sets ``rows_are_lines`` to guarantee that no value contains a line break.
    """
    # Spark reads "" as null unless nullValue is a sentinel that never occurs in the data.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.options(
        **_CSV_OPTIONS, **strict_options, multiLine=not rows_are_lines
    ).csv(path, schema)
