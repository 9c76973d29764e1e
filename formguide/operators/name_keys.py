"""Generate candidate pairs for fuzzy club name matching using highly selective blocking keys.

A short n-gram occurs in a fixed fraction of all names, so joining on it scales quadratically.
Instead, the shorter name of a pair, the *probe* (``needle`` in column names), is looked up in a
substring index of the longer names by:

- its *core keys*: 10-grams with any one character deleted, which tolerates a typo in either name.
  Only the rarest are used, which excludes those from common words like "Athletic";
- the full name, if it is shorter than a core n-gram, and its single-deletion variants, which are
  matched against prefixes and suffixes of other names.

Every pair in which one name contains the other is found. A pair is missed if all of the probe's
rare core n-grams have two or more typos.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formguide.functions.grams import char_ngrams
from formguide.runtime import checkpoint, repartition_across_cores

_CORE_NGRAM_LENGTH = 10

# A shorter name cannot lose a character and still reach a similarity score of 90.
_MIN_FUZZY_LENGTH = 6

# A probe uses only core keys that are at most this many times as frequent as its rarest.
_RARITY = 2

_BLOCKING_KEY = ["provider", "needle_is_ours", "key"]


def _deletion_variants(text: Column) -> Column:
    positions = F.sequence(F.lit(1), F.length(text))
    return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))


def _keys(texts: Column, at_end: bool = False) -> Column:
    return F.transform(texts, lambda text: F.xxhash64(text, F.lit(at_end)))


def _core_keys() -> Column:
    return _keys(
        F.flatten(
            F.transform(char_ngrams("name", _CORE_NGRAM_LENGTH), _deletion_variants)
        )
    )


def _explode_keys(names: DataFrame, keys: Column) -> DataFrame:
    # Every name has keys. A plain explode would add a non-empty filter that computes them twice.
    return repartition_across_cores(names, "name").withColumn(
        "key", F.explode_outer(F.array_distinct(keys))
    )


def _build_probe_keys(names: DataFrame) -> DataFrame:
    length = F.length("name")
    exact_keys = _keys(F.array("name"))
    fuzzy_keys = F.concat(
        exact_keys, _keys(_deletion_variants(F.col("name")), at_end=True)
    )
    keys = F.when(length >= _CORE_NGRAM_LENGTH, _core_keys()).when(
        length >= _MIN_FUZZY_LENGTH, fuzzy_keys
    )
    probes = _explode_keys(names, keys.otherwise(exact_keys)).withColumn(
        "needle_is_ours", ~F.col("theirs")
    )
    # Count each side separately, or a probe's true match would inflate the counts of shared keys.
    key_counts = probes.groupBy("provider", "key").agg(
        F.count_if("ours").alias("our_count"), F.count_if("theirs").alias("their_count")
    )
    # Checkpoint the counts so adaptive execution can split the join's skewed keys.
    shared_keys = checkpoint(key_counts.where("greatest(our_count, their_count) > 1"))
    frequency = F.expr("coalesce(if(needle_is_ours, our_count, their_count), 1)")
    with_counts = probes.join(shared_keys, ["provider", "key"], "left").withColumn(
        "count", frequency
    )
    min_frequency = F.min("count").over(Window.partitionBy("provider", "name"))
    is_used = (F.col("count") <= _RARITY * min_frequency) | (
        length < _CORE_NGRAM_LENGTH
    )
    return (
        with_counts.withColumn("is_used", is_used)
        .where("is_used")
        .select(*_BLOCKING_KEY, "name")
    )


def _build_index_keys(names: DataFrame) -> DataFrame:
    ngrams = F.concat(
        *(char_ngrams("name", size) for size in range(1, _CORE_NGRAM_LENGTH))
    )
    affix_sizes = range(_MIN_FUZZY_LENGTH - 1, _CORE_NGRAM_LENGTH - 1)
    affixes = F.array(
        *(
            extract("name", F.lit(size))
            for size in affix_sizes
            for extract in (F.left, F.right)
        )
    )
    index_names = names.selectExpr("provider", "name", "theirs AS needle_is_ours")
    return _explode_keys(
        index_names, F.concat(_core_keys(), _keys(ngrams), _keys(affixes, at_end=True))
    )


def find_blocking_key_matches(names: DataFrame) -> DataFrame:
    """Return one row per key that a ``name`` unknown to a ``provider`` shares with a ``guess``."""
    candidates = (
        _build_probe_keys(names)
        .withColumnRenamed("name", "needle")
        .join(_build_index_keys(names), _BLOCKING_KEY)
    )
    return candidates.selectExpr(
        "provider",
        "if(needle_is_ours, needle, name) AS name",
        "if(needle_is_ours, name, needle) AS guess",
    )
