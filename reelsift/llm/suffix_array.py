"""Suffix arrays by prefix doubling, and longest-previous-factor arrays (Crochemore and Ilie, 2008)."""

from typing import NamedTuple

import numpy as np


class SuffixArray(NamedTuple):
    """The start `positions` of the sorted suffixes and their longest common prefix (LCP) array, `common`."""

    positions: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixArray":
        """Build the suffix array of non-negative `symbols`, which must end with a unique sentinel.

        Each round ranks longer prefixes by packing as many of the previous round's ranks as fit in a 64-bit key.
        """
        size = len(symbols)
        ranks = symbols.astype(np.int32)
        prefix_length = 1
        levels = []
        while True:
            bits_per_rank = max(int(ranks.max()).bit_length(), 8)
            ranks_per_key = 63 // bits_per_rank
            keys = np.zeros(size, np.int64)
            for offset in range(0, ranks_per_key * prefix_length, prefix_length):
                keys <<= bits_per_rank
                keys[: max(size - offset, 0)] |= ranks[offset:]
            levels.append((ranks, prefix_length))
            positions = np.argsort(keys)
            sorted_keys = keys[positions]
            ranks = np.zeros(size, np.int32)
            prefix_length = prefix_length * ranks_per_key
            ranks[positions[1:]] = np.cumsum(
                sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32
            )
            if ranks[positions[-1]] == size - 1:
                return cls(
                    positions,
                    np.append(0, _lcp_lengths(positions[:-1], positions[1:], levels)),
                )

    def longest_previous_factors(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring that starts both there and earlier."""
        return self._longest_factors(self.positions)

    def longest_next_factors(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring that starts both there and later."""
        return self._longest_factors(len(self.positions) - self.positions)

    def _longest_factors(self, offsets: np.ndarray) -> np.ndarray:
        """Return each suffix's longest match at a smaller offset, checking the nearest one on each side in suffix order."""
        left_lcp = _lcp_with_previous_smaller(offsets, self.common)
        right_lcp = _lcp_with_previous_smaller(
            offsets[::-1], np.append(0, self.common[:0:-1])
        )[::-1]
        factors = np.empty_like(left_lcp)
        factors[self.positions] = np.maximum(left_lcp, right_lcp)
        return factors


def _lcp_lengths(
    left: np.ndarray, right: np.ndarray, levels: list[tuple[np.ndarray, int]]
) -> np.ndarray:
    """Compute the LCP length of each pair of suffixes, using the rank `levels` from longest prefix to shortest."""
    lengths = np.zeros(len(left), np.int64)
    for ranks, prefix_length in reversed(levels):
        matching = np.flatnonzero(ranks[left + lengths] == ranks[right + lengths])
        while len(matching):
            lengths[matching] = new_lengths = lengths[matching] + prefix_length
            matching = matching[
                ranks[left[matching] + new_lengths]
                == ranks[right[matching] + new_lengths]
            ]
    return lengths


def _lcp_with_previous_smaller(offsets: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix that has a smaller offset, by pointer jumping."""
    previous = np.arange(-1, len(offsets) - 1)
    lcp = lcp.copy()
    active = np.flatnonzero((offsets[:-1] > offsets[1:]) & (lcp[1:] > 0)) + 1
    while len(active):
        skipped = previous[active]
        lcp[active] = new_lcp = np.minimum(lcp[active], lcp[skipped])
        previous[active] = new_previous = previous[skipped]
        active = active[(new_lcp > 0) & (offsets[new_previous] > offsets[active])]
    return lcp
