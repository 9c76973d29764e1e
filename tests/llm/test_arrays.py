"""Tests comparing the array helpers with their slower NumPy equivalents."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from formguide.llm.arrays import distinct_hashes

UINT64_MAX = 2**64 - 1
HASHES = (
    st.integers(0, 9)
    | st.integers(0, UINT64_MAX)
    | st.integers(UINT64_MAX - 9, UINT64_MAX)
)


@given(st.lists(HASHES))
def test_distinct_hashes_matches_numpy_even_if_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    for actual, expected in zip(
        distinct_hashes(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert (actual.dtype, actual.tolist()) == (expected.dtype, expected.tolist())
