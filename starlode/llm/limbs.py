"""Exact integer matrix multiplication using floating-point BLAS (Ozaki et al., 2012).

A double represents every integer below 2^53 exactly. Entries are therefore split into *limbs*
narrow enough that no sum of their products reaches that limit, regardless of the order in which
BLAS adds them. The limb products are then exact, and are shifted and added as 64-bit integers.
"""

import numpy as np

_EXACT_BITS = 53


def max_limb_bits(n_addends: int) -> int:
    """Return the largest limb width for which a sum of ``n_addends`` products stays below 2^53."""
    return (_EXACT_BITS - n_addends.bit_length()) // 2


def split(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Split values into the fewest float64 limbs, least significant first. The last is signed."""
    max_magnitude = max(int(values.max(initial=0)), ~int(values.min(initial=0)))
    *lower_shifts, top_shift = range(0, max(max_magnitude.bit_length(), 1), width)
    limbs = [
        *(values >> shift & (1 << width) - 1 for shift in lower_shifts),
        values >> top_shift,
    ]
    return [limb.astype(np.float64) for limb in limbs]


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices or stacks of them; exact unless it overflows."""
    width = max_limb_bits(left.shape[-1])
    right_limbs = split(right, width)
    return sum(
        (left_limb @ right_limb).astype(np.int64) << width * (i + j)
        for i, left_limb in enumerate(split(left, width))
        for j, right_limb in enumerate(right_limbs)
        if width * (i + j) < 64
    )
