"""Publish a run's outputs atomically as a versioned release.

Each run writes to a new versioned directory under its output directory and commits by adding a
manifest. Readers use the latest directory that has one. A rerun therefore replaces all outputs
atomically, an interrupted run leaves the previous release readable, and a job can read the tables
it is about to replace. Nothing is ever overwritten or deleted.

    <output_dir>/v00000002-5f1c09aa/output=played/part-*.parquet
    <output_dir>/v00000002-5f1c09aa/output=fixtures/part-*.parquet
    <output_dir>/v00000002-5f1c09aa/_manifest.json

Tables that change little between runs can be updated incrementally by partition. A run writes only
the partitions it replaces, and its manifest records which release holds each of the others.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from formguide.runtime import run_concurrently, new_scratch_path, write_partitioned
from formguide.sources import files
from formguide.sources.tables import MissingTableError, create_empty_df

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_OUTPUT = "output"
_PART = "part"
_COMPRESSION = "zstd"
_FOLDER_NAME = re.compile(r"v(\d{8})-[0-9a-f]{8}")


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("compression", _COMPRESSION)


@dataclass
class Release:
    """The output tables and reported metadata of a single run."""

    spark: SparkSession
    path: str
    schemas: dict[str, StructType] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    partitions: dict[str, dict[str, str]] = field(default_factory=dict)

    def location(self, name: str) -> str:
        """Return the directory of the output ``name``, regardless of its format."""
        return f"{self.path}/{_OUTPUT}={name}"

    def read(self, name: str, *other_names: str) -> DataFrame:
        """Read a table, or the union of several tables with the same schema."""
        if name in self.partitions:
            dfs = (
                self.read_partitions(table, self.partitions[table])
                for table in (name, *other_names)
            )
            return reduce(DataFrame.unionByName, dfs)
        return self.spark.read.schema(self.schemas[name]).parquet(
            *map(self.location, (name, *other_names))
        )

    def read_partitions(self, name: str, partition_values: Iterable[str]) -> DataFrame:
        """Read the requested partitions of a table without listing the others."""
        output_dir = self.path.rpartition("/")[0]
        release_by_partition = self.partitions[name]
        partition_paths = [
            f"{output_dir}/{release_by_partition[part]}/{_OUTPUT}={name}/{_PART}={part}"
            for part in partition_values
            if part in release_by_partition
        ]
        if not partition_paths:
            return create_empty_df(self.spark, self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*partition_paths)

    def take_over_partitions(self, previous_release: "Release") -> None:
        """Inherit the partitioned tables of ``previous_release`` without copying their data."""
        self.partitions.update(previous_release.partitions)
        self.schemas.update(
            {
                name: previous_release.schemas[name]
                for name in previous_release.partitions
            }
        )

    def write_partitions(
        self, name: str, df: DataFrame, part: Column, replaced: Collection[str] = ()
    ) -> None:
        """Write ``df`` partitioned by ``part``, superseding the partitions in ``replaced``.

        There is no shuffle: each task writes one file per output partition present in its data.
        """
        self.schemas[name] = df.schema
        writer = _writer(df.withColumn(_PART, part))
        write_partitioned(df.sparkSession, writer, self.location(name), [_PART])
        entries = (
            entry_name.split("=")
            for entry_name in files.list_names(self.spark, self.location(name))
        )
        written_partitions = [entry[1] for entry in entries if entry[0] == _PART]
        release_by_partition = self.partitions.get(name, {})
        retained_partitions = {
            key: release_dir
            for key, release_dir in release_by_partition.items()
            if key not in replaced
        }
        self.partitions[name] = retained_partitions | dict.fromkeys(
            written_partitions, self.path.rpartition("/")[2]
        )

    def write(self, **tables: DataFrame) -> None:
        """Write tables to Parquet concurrently, using each keyword as the table name."""
        run_concurrently(
            self.spark, [partial(self.write_table, *table) for table in tables.items()]
        )

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one table, partitioned by the ``partition_by`` columns."""
        self.schemas[name] = df.schema
        write_partitioned(
            df.sparkSession, _writer(df), self.location(name), partition_by
        )

    def write_split(
        self, df: DataFrame, table_name: Column, names: Sequence[str]
    ) -> None:
        """Write the tables in ``names`` in a single pass, routing each row by ``table_name``."""
        self.schemas.update(dict.fromkeys(names, df.schema))
        writer = _writer(df.withColumn(_OUTPUT, table_name)).mode("append")
        write_partitioned(df.sparkSession, writer, self.path, [_OUTPUT])
        for name in names:
            if not files.exists(self.spark, self.location(name)):
                self.write(**{name: create_empty_df(self.spark, df.schema)})

    def report(self, **facts: Any) -> None:
        """Log run metadata and record it for the manifest."""
        for name, value in facts.items():
            log.info("%s: %s", name, value)
        self.facts.update(facts)

    def publish(self) -> None:
        """Write the manifest, making this release visible to readers."""
        manifest = {
            "facts": self.facts,
            "schemas": {
                name: schema.jsonValue() for name, schema in self.schemas.items()
            },
            "partitions": self.partitions,
        }
        manifest_json = json.dumps(manifest, indent=2, ensure_ascii=False, default=str)
        files.create_text_atomically(
            self.spark, f"{self.path}/{_MANIFEST}", manifest_json
        )
        log.info("published %s", self.path)


def _list_release_dirs(spark: SparkSession, output_dir: str) -> list[re.Match]:
    names = reversed(files.list_names(spark, output_dir))
    return [match for match in map(_FOLDER_NAME.fullmatch, names) if match]


@contextmanager
def new_release(
    spark: SparkSession, output_dir: str | None = None
) -> Iterator[Release]:
    """Start a release and publish it if the ``with`` block exits without an error.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark)
    existing_dirs = _list_release_dirs(spark, output_dir)
    version = int(existing_dirs[0].group(1)) + 1 if existing_dirs else 1
    release = Release(spark, f"{output_dir}/v{version:08d}-{uuid.uuid4().hex[:8]}")
    yield release
    release.publish()


def read_release(spark: SparkSession, path: str) -> Release:
    """Load the published release at ``path`` from its manifest."""
    manifest = json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
    schemas = {
        name: StructType.fromJson(schema)
        for name, schema in manifest["schemas"].items()
    }
    return Release(
        spark, path, schemas, manifest["facts"], manifest.get("partitions", {})
    )


def iter_published_releases(spark: SparkSession, output_dir: str) -> Iterator[Release]:
    """Yield the published releases under ``output_dir``, newest first."""
    for dir_match in _list_release_dirs(spark, output_dir):
        path = f"{output_dir}/{dir_match.group()}"
        if files.exists(spark, f"{path}/{_MANIFEST}"):
            yield read_release(spark, path)


def get_latest_release(spark: SparkSession, output_dir: str) -> Release | None:
    """Return the latest published release, or ``None`` if there is none."""
    return next(iter_published_releases(spark, output_dir), None)


def require_release(spark: SparkSession, output_dir: str) -> Release:
    """Return the latest published release, or raise ``MissingTableError`` if there is none."""
    release = get_latest_release(spark, output_dir)
    if release is None:
        raise MissingTableError(
            f"Nothing is published under {output_dir}. Run the job that writes there first."
        )
    return release
