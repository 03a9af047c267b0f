"""Rolling hashes and extrema over an array, computed by repeatedly doubling the window width."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh32_intdigest

# A deterministic pseudorandom code for each byte value.
BYTE_CODES = np.array(
    [xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)

# Long texts are scanned in blocks of this many bytes to bound the size of intermediate arrays.
STRETCH_BYTES = 1 << 18


def rolling_hashes(codes: np.ndarray, width: int, base: int) -> np.ndarray:
    """Return a polynomial hash of each window of `width` codes, modulo the range of their dtype.

    If `width` is a power of two, this equals applying `hash = hash * base + code` over the window.
    """
    modulus = 1 << 8 * codes.itemsize
    for step in _doubling_steps(width):
        codes = (
            codes[:-step] * codes.dtype.type(pow(base, step, modulus)) + codes[step:]
        )
    return codes


def rolling_extrema(values: np.ndarray, width: int, reducer: np.ufunc) -> np.ndarray:
    """Apply `reducer` (`np.minimum` or `np.maximum`) over each window of `width` values."""
    for step in _doubling_steps(width):
        values = reducer(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2
