"""Hot key detection and join helpers that handle data skew and large lookup tables."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from formguide.runtime import checkpoint, get_shuffle_partitions
from formguide.settings import get_max_broadcast_bytes, get_min_hot_key_rows

# Expected number of sampled rows for the smallest hot key. Determines the sampling fraction.
_SIGHTINGS = 200

_BYTES_PER_FIELD = 16

# This many keys per 64-bit word keeps the Bloom filter's false positive rate below 1%.
_KEYS_PER_WORD = 4


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the keys that would each fill more than half of a shuffle partition.

    This bounds the result at twice the partition count, and no other keys are collected to the
    driver. The result is estimated from a sample, so use it only for load balancing.
    """
    min_rows = get_min_hot_key_rows(df.sparkSession)
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SIGHTINGS / min_rows)
    counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    half_partition_rows = counts.agg(F.sum("count") / max_hot_keys).scalar()
    hot_keys = counts.where(
        F.col("count") > F.greatest(half_partition_rows, F.lit(min_rows * fraction))
    )
    return [value for value, _ in hot_keys.collect() if value is not None]


def _variable_size_exprs(name: str, data_type: DataType) -> Iterator[str]:
    """Yield SQL expressions for the byte size of a string or an array of scalars or flat structs."""
    if isinstance(data_type, StringType):
        yield f"octet_length({name})"
    elif isinstance(data_type, ArrayType):
        yield f"8L * array_size({name})"
        if isinstance(data_type.elementType, StringType):
            yield f"octet_length(array_join({name}, ''))"
        elif isinstance(data_type.elementType, StructType):
            for field in data_type.elementType:
                yield from _variable_size_exprs(
                    f"{name}.{field.name}", ArrayType(field.dataType)
                )


def _fits_broadcast(df: DataFrame) -> Column:
    """Return an aggregate expression that checks whether ``df`` fits the broadcast limit.

    Supports scalar and array columns. Spark's own estimate uses file size and can be far too low.
    """
    size_exprs = (
        expr
        for field in df.schema
        for expr in _variable_size_exprs(field.name, field.dataType)
    )
    variable_sizes = [f"zeroifnull({expr})" for expr in size_exprs]
    row_size = " + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *variable_sizes])
    return F.expr(f"zeroifnull(sum({row_size}))") <= get_max_broadcast_bytes(
        df.sparkSession
    )


class KeyBloomFilter:
    """A Bloom filter over ``count`` keys, with its size capped at the broadcast limit.

    Each key sets three bits in one row of a table of 64-bit words. Once the cap is reached,
    additional keys only increase the false positive rate.
    """

    def __init__(self, keys: DataFrame, count: int):
        max_words = get_max_broadcast_bytes(keys.sparkSession) // (2 * _BYTES_PER_FIELD)
        num_words = min(max_words, count // _KEYS_PER_WORD + 1)
        key_hash = f"xxhash64({', '.join(keys.columns)})"
        bit_masks = (
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
        self._bits = F.expr(" | ".join(bit_masks))
        self._word = F.expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
        words = keys.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_bits")
        )
        self._words = checkpoint(words) if num_words > 0 else None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match a key and rows that definitely do not."""
        if self._words is None:
            return df, df.limit(0)
        joined = df.join(F.broadcast(self._words), self._word == F.col("_word"), "left")
        may_match = self._bits.bitwiseAND(F.col("_bits")).eqNullSafe(self._bits)
        return joined.where(may_match).select(df.columns), joined.where(
            ~may_match
        ).select(df.columns)


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that prefilters rows by ``keys`` ahead of a join.

    The key range is pushed down to the scan for file skipping. Small key sets are then applied
    with a broadcast semi join and larger ones with a ``KeyBloomFilter``, which avoids shuffling
    the rest of a large table.
    """
    ranges = [F.array(F.min(name), F.max(name)) for name in keys.columns]
    can_broadcast, count, *bounds = keys.agg(
        _fits_broadcast(keys), F.count("*"), *ranges
    ).collect()[0]
    bloom_filter = None if can_broadcast else KeyBloomFilter(keys, count)

    def filter_by_keys(df: DataFrame) -> DataFrame:
        for name, (lower, upper) in zip(keys.columns, bounds):
            df = df.where(F.col(name).between(lower, upper))
        if bloom_filter:
            return bloom_filter.split(df)[0]
        return df.join(F.broadcast(keys), keys.columns, "left_semi").select(df.columns)

    return filter_by_keys


class SkewAwareLookup:
    """A lookup table with one row per key, for joins whose keys may be skewed.

    The table is broadcast if its measured size fits the limit. Otherwise, hot keys are salted
    across all partitions and their lookup rows are replicated for each salt. Adaptive query
    execution does not help here because it does not split joins against an aggregate.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(table)
        self._keys = list(keys)
        self._is_small = self.table.agg(_fits_broadcast(self.table)).collect()[0][0]

    def join_to(self, df: DataFrame) -> DataFrame:
        """Left join the lookup table to ``df``. Lookup columns are null for unmatched keys."""
        if self._is_small:
            return df.join(F.broadcast(self.table), self._keys, "left")

        key_hash = F.xxhash64(*self._keys)
        hot_hashes = find_hot_keys(df.select(key_hash.alias("key_hash")), "key_hash")
        if not hot_hashes:
            return df.join(self.table, self._keys, "left")

        num_salts = F.when(
            key_hash.isin(hot_hashes), get_shuffle_partitions(df.sparkSession)
        ).otherwise(1)
        # The salt must be deterministic across task retries, so it cannot be random. It includes
        # the input partition ID so that identical rows are also distributed.
        salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), num_salts)
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted = df.withColumn("_salt", salt)
        return salted.join(replicated, [*self._keys, "_salt"], "left").drop("_salt")

    def sift(self, df: DataFrame) -> DataFrame:
        """Drop most unmatched rows with a Bloom filter if ``join_to`` would require a shuffle."""
        if self._is_small:
            return df
        bloom_filter = KeyBloomFilter(self.table.select(self._keys), self.table.count())
        return checkpoint(bloom_filter.split(df)[0])


def lookup_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``table`` to ``df`` with a single-use ``SkewAwareLookup``."""
    return SkewAwareLookup(table, keys).join_to(df)
