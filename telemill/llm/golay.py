"""List decoding of the perfect binary Golay code, which has 4,096 codewords of 23 bits.

Every word is within Hamming distance 3 of exactly one codeword. Two words that differ in at most
two bits are each within distance 1 of an intermediate word, and so within distance 4 of its
codeword. The one or six codewords within distance 4 of a word can therefore serve as keys that
tolerate two bit errors.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
LIST_RADIUS = 4
LIST_SIZE = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


class GolayDecoder:
    """List decoder backed by a syndrome lookup table of error patterns of up to four bits."""

    def __init__(self):
        patterns = [
            sum(1 << bit for bit in bits)
            for weight in range(LIST_RADIUS + 1)
            for bits in combinations(range(WORD_BITS), weight)
        ]
        self._errors = np.full((1 << CHECK_BITS, LIST_SIZE), -1, np.int64)
        pattern_counts = [0] * len(self._errors)
        for pattern, syndrome in zip(
            patterns, compute_syndromes(np.array(patterns)).tolist()
        ):
            self._errors[syndrome, pattern_counts[syndrome]] = pattern
            pattern_counts[syndrome] += 1

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return positions in `words` and codeword indices for all pairs within distance 4."""
        errors = self._errors[compute_syndromes(words)]
        positions, pattern_indices = np.nonzero(errors >= 0)
        return (
            positions,
            (words[positions] ^ errors[positions, pattern_indices]) >> CHECK_BITS,
        )


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for codewords)."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words
