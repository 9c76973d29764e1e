"""Character n-grams and an upper bound on name similarity based on n-gram overlap."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prevents rounding errors from excluding a pair that scores exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


def char_ngrams(name: str, n: int) -> Column:
    """Extract all character n-grams, including duplicates. Names shorter than ``n`` yield none."""
    return F.regexp_extract_all(name, F.lit(f"(?s)(?=(.{{{n}}}))."))


def _build_bitmask(ngrams: Column, n: int) -> Column:
    # Unlike a hash, code points map each ASCII letter to a distinct bit.
    bit_index = "ascii(gram)" if n == 1 else "hash(gram)"
    set_bit = f"(mask, gram) -> mask | shiftleft(1L, {bit_index})"
    return F.call_function("aggregate", ngrams, F.expr("0L"), F.expr(set_bit))


def ngram_bitmask(name: str, n: int) -> Column:
    """Build a 64-bit mask of a name's n-grams. An unset bit guarantees the n-gram is absent."""
    return _build_bitmask(char_ngrams(name, n), n)


def repeated_char_bitmask(name: str) -> Column:
    """Build a mask of repeated characters. An unset bit guarantees at most one occurrence."""
    return _build_bitmask(F.regexp_extract_all(name, F.lit(r"(?s)(.)(?=.*?\1)")), 1)


def similarity_upper_bound_sql(
    shorter_len: str, n: str | int, max_shared: str | int
) -> str:
    """Build SQL for the maximum similarity of two names sharing at most ``max_shared`` n-grams.

    ``shorter_len`` is the length of the shorter name. Each unmatched character can split a run of
    matches, and a run has ``n - 1`` fewer n-grams than characters. This bounds the number of
    matched characters, and the score peaks when the comparison window contains only those.
    """
    max_matched = f"({max_shared} + ({n} - 1) * ({shorter_len} + 1)) / {n}"
    return f"200 - 200 * {shorter_len} / ({shorter_len} + {max_matched}) + {_FLOAT_TOLERANCE}D"
