"""JSON I/O for the two manually maintained lookup dictionaries.

Aliases have the form ``{"canonical name": ["alias", ...]}``, and the competition registry has the
form ``{"league": {"season_start": "Aug", ...}}``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from formguide.sources.schemas import SCHEMAS


def read_json_dictionary(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read JSON objects as one row per key. ``schema`` defines the key and value columns.

    Expects one object per line, or one per file if ``multi_line`` is set. Nested objects declared
    as strings are kept as JSON text. Fails on malformed JSON.
    """
    key_field, value_field = schema
    entries = F.from_json(
        "value", MapType(key_field.dataType, value_field.dataType), {"mode": "FAILFAST"}
    )
    raw_df = spark.read.text(path, wholetext=multi_line)
    return raw_df.select(F.explode(entries).alias(key_field.name, value_field.name))


def write_alias_json(pairs_df: DataFrame, path: str) -> None:
    """Write ``(canonical, alias)`` pairs as JSON Lines, with a sorted alias list per canonical name.

    One name per line allows parallel reads and writes. Each name's alias list must fit in a single
    task's memory, but the full dictionary does not have to.
    """
    grouped_df = pairs_df.groupBy("canonical").agg(
        F.sort_array(F.collect_set("alias")).alias("aliases")
    )
    grouped_df.select(F.to_json(F.create_map("canonical", "aliases"))).write.text(path)


def read_alias_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_alias_json`` as ``(canonical, alias, alias_order)`` rows."""
    return (
        read_json_dictionary(spark, path, SCHEMAS["team_aliases"])
        .select("canonical", F.posexplode("aliases").alias("position", "alias"))
        .selectExpr("canonical", "alias", "position + 1 AS alias_order")
    )
