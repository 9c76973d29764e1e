"""Spark session helpers for shared scratch storage, checkpointing and concurrent actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formguide.sources import files

Result = TypeVar("Result")
Materialiser = Callable[[DataFrame], DataFrame]

_MAX_TASKS_PER_CORE = 3
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A task falls back to sorting by partition only after opening this many output files.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "3")

# Small row groups let several tasks read one file and limit reader memory usage.
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_cleanup_dir: ContextVar[str | None] = ContextVar("swept_folder", default=None)
_checkpoint_cleanup_enabled = ContextVar("sweeps_checkpoints", default=False)

# Stack of previous values per (session, config key), one per active override, oldest first.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_overrides_lock = threading.Lock()


def _get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder, which lasts as long as Python.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="formguide-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{_get_shared_dir(spark)}/formguide-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared directory so the result survives executor loss."""
    if _checkpoint_cleanup_enabled.get():
        return staged(rows)
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_partitioned(
    spark: SparkSession, writer: DataFrameWriter, path: str, partition_by: Sequence[str]
) -> None:
    """Write Parquet partitioned by the ``partition_by`` columns.

    Concurrent writers avoid a sort when writing two partitions, such as played and unplayed matches.
    """
    with (
        held_setting(spark, *_CONCURRENT_WRITERS_CONF)
        if partition_by
        else nullcontext()
    ):
        writer.parquet(path, partitionBy=list(partition_by))


def _stage(folder: str, rows: DataFrame, *partition_by: str) -> DataFrame:
    path = f"{folder}/formguide-{uuid.uuid4().hex}"
    write_partitioned(
        rows.sparkSession, rows.write.options(**_STAGE_OPTIONS), path, partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``rows`` as Parquet to allow column pruning and predicate pushdown.

    Spark can clean up unused checkpoints, but a staged table is only deleted if it is written
    inside a ``sweeping`` block.
    """
    return _stage(
        _cleanup_dir.get() or _get_shared_dir(rows.sparkSession), rows, *partition_by
    )


@contextmanager
def sweeping(spark: SparkSession, checkpoints: bool = False) -> Iterator[None]:
    """Delete all tables staged inside the ``with`` block on exit.

    Wrap both the job and the write of its result. If ``checkpoints`` is set, checkpoints are
    written as staged tables so they are deleted too. This preserves their rows but not their
    partitioning, which affects model fitting.
    """
    with files.temporary_folder(spark, _get_shared_dir(spark)) as temp_dir:
        tokens = _cleanup_dir.set(temp_dir), _checkpoint_cleanup_enabled.set(
            checkpoints
        )
        try:
            yield
        finally:
            for token in tokens:
                token.var.reset(token)


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Use only for tuning that does not affect results.

    Concurrent jobs may override the same key. The last to exit restores the original value.
    """
    with _conf_overrides_lock:
        _conf_overrides.setdefault((spark, name), []).append(spark.conf.get(name, None))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            previous_value = _conf_overrides[spark, name].pop()
            if not _conf_overrides[spark, name]:
                del _conf_overrides[spark, name]
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that deletes each action's shuffle files as soon as it completes."""
    return held_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a variant of ``staged`` whose tables are deleted when the ``with`` block exits.

    Intended for jobs with many large steps: each step's shuffle files are deleted as soon as it
    completes. Results needed after the block must be stored with ``checkpoint`` or ``staged``.
    """
    with shuffle_cleanup(spark), files.temporary_folder(
        spark, _get_shared_dir(spark)
    ) as temp_dir:
        yield partial(_stage, temp_dir)


def make_durable_materialiser(spark: SparkSession) -> Materialiser:
    """Return a variant of ``staged`` whose tables survive any ``sweeping`` block entered later."""
    return partial(_stage, _cleanup_dir.get() or _get_shared_dir(spark))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(
    rows: DataFrame, *keys: str, min_partitions: int = 1
) -> DataFrame:
    """Repartition ``rows`` across all cores before a compute-heavy step with a small input.

    Adaptive query execution would coalesce such an input into a single partition. Steps that
    multiply the row count can set ``min_partitions`` to keep each task small.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        get_shuffle_partitions(rows.sparkSession), _MAX_TASKS_PER_CORE * num_cores
    )
    return rows.repartition(max(num_cores, num_partitions, min_partitions), *keys)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group.

    Results are returned in the order of ``actions``. A failure cancels any actions not yet started.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def memoise(action: Callable[[], Result]) -> Callable[[], Result]:
    """Wrap ``action`` to run lazily and cache its result. Concurrent callers share a single run."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as one per fitted model."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def collect_distinct_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a bucket number."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect ``summary`` as dicts for reporting. Its size must not grow with the input data."""
    return [row.asDict() for row in summary.collect()]
