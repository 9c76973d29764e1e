"""A uniform random shuffle into shards of exact sizes, with one exchange of the rows.

Follows Gustedt ("Efficient Sampling of Random Permutations", 2008). The number of rows each input
partition sends to each shard is sampled first, from the hypergeometric distribution implied by a
uniform permutation. Each partition then permutes its rows and assigns them to shards by those
counts, and each shard permutes the rows it receives. Only built-in Spark functions process rows.
"""

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formguide.llm.frames import pack_passthrough_columns, unpack_with_results
from formguide.runtime import new_scratch_path, staged
from formguide.settings import get_max_broadcast_bytes
from formguide.sources import files

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def communication_matrix(
    partition_sizes: list[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard. The first shards get any remainder."""
    total = sum(partition_sizes)
    capacity = [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]
    # NumPy's newer Generator API rejects populations of a billion or more.
    sample = np.random.RandomState(seed).hypergeometric
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for counts, unassigned in zip(matrix, partition_sizes):
        remaining_capacity = sum(capacity)
        for shard in range(num_shards):
            if not unassigned:
                break
            remaining_capacity -= capacity[shard]
            counts[shard] = sample(capacity[shard], remaining_capacity, unassigned)
            capacity[shard] -= counts[shard]
            unassigned -= counts[shard]
    return matrix


def _shard_boundaries(
    spark: SparkSession, partition_ids: list[int], matrix: np.ndarray
) -> DataFrame:
    """Return, for each partition, the exclusive end offset of each shard's rows."""
    rows = zip(partition_ids, matrix.cumsum(axis=1).tolist())
    lines = "".join(
        json.dumps({"part": partition_id, "cuts": ends}) + "\n"
        for partition_id, ends in rows
    )
    path = f"{new_scratch_path(spark)}/cuts.json"
    files.create_text_atomically(spark, path, lines)
    boundaries = spark.read.schema("part long, cuts array<long>").json(path)
    return (
        F.broadcast(boundaries)
        if matrix.nbytes <= get_max_broadcast_bytes(spark)
        else boundaries
    )


def shuffle_into_shards(
    df: DataFrame, num_shards: int = 8, seed: int = 0, slice_rows: int = 1024
) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row, and all such assignments are equally likely. The result
    is deterministic for a given seed and input partitioning. Shards are permuted in slices of
    about ``slice_rows`` rows, so no task has to hold a whole shard. The driver holds one count per
    partition and shard.

    Assignment ignores row contents, including nulls, long texts and duplicates. All columns are
    preserved, except that existing ``shard`` and ``slot`` columns are overwritten. With fewer rows
    than shards the last shards stay empty, and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1.")
    permuted = pack_passthrough_columns(df, chance=F.rand(seed)).sortWithinPartitions(
        "chance"
    )
    indexed = staged(
        permuted.select("carried", F.monotonically_increasing_id().alias("ticket"))
    )
    indexed = indexed.withColumn("part", F.shiftright("ticket", _ROW_INDEX_BITS))
    partition_sizes = dict(sorted(indexed.groupBy("part").count().collect()))
    matrix = communication_matrix(list(partition_sizes.values()), num_shards, seed)

    row_index = F.col("ticket") % (1 << _ROW_INDEX_BITS)
    sort_key = F.xxhash64("ticket", F.lit(seed))
    num_slices = 1 + sum(partition_sizes.values()) // (num_shards * slice_rows)
    assigned = indexed.join(
        _shard_boundaries(df.sparkSession, list(partition_sizes), matrix), "part"
    ).select(
        "carried",
        "ticket",
        F.size(F.filter("cuts", lambda boundary: boundary <= row_index)).alias("shard"),
        F.pmod(F.xxhash64(sort_key), F.lit(num_slices)).alias("slice"),
    )

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("slice"))
    slice_counts = assigned.groupBy("shard", "slice").count()
    slice_offsets = slice_counts.select(
        "shard", "slice", (running_total - F.col("count")).alias("first")
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy(sort_key, "ticket")
    )
    ranked = assigned.withColumn("rank", rank).join(slice_offsets, ["shard", "slice"])
    return unpack_with_results(
        ranked, shard=F.col("shard"), slot=F.expr("first + rank - 1")
    )


def write_shards(sharded: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write one Parquet file per ``shard=N/part=M`` partition, sorted by slot, to a new path.

    Part ``M`` starts at slot ``M * file_rows``. An existing ``part`` column is overwritten.
    """
    parts = sharded.withColumn("part", F.floor(F.col("slot") / file_rows))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
