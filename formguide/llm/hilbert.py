"""N-dimensional Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index for each row of grid coordinates below ``2 ** bits``.

    Each index is a row of big-endian bytes. Cells with consecutive indices are adjacent in the
    grid.
    """
    axes = np.array(coords.T, np.uint32, order="C")
    for level in range(bits - 1, 0, -1):
        # Rotate and reflect the lower bits so the curve enters each sub-cube at the correct corner.
        low_mask = np.uint32((1 << level) - 1)
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_mask | low_mask * is_bit_set
            axis ^= swap_mask
    levels = np.arange(bits - 1, -1, -1, dtype=np.uint32)[:, None, None]
    gray_code = (
        (axes >> levels & 1).astype(np.uint8).reshape(bits * len(axes), len(coords))
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=0).T, axis=1)
