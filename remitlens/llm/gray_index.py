"""A hierarchical index for finding 64-bit codes within a Hamming distance (based on Tang et al., 2015).

Codes adjacent in Gray order differ in few of their leading bits. Small groups of consecutive codes therefore get a
parent node that stores their shared bits as a mask and a pattern, and nodes are grouped recursively in the same way.
The distance between two nodes on the bits fixed in both is a lower bound for their descendants, so a pair of
subtrees can be pruned once it exceeds the maximum distance.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np

ALL_BITS = 2**64 - 1

_FANOUT = 4
_NODE_PAIRS_PER_STEP = 8192


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """An index of unsigned ``codes`` in which matches must agree on all bits set in the ``exact`` mask."""

    def __init__(self, codes: np.ndarray, exact: int = 0):
        self._exact = np.uint64(exact)
        self.codes = codes[
            np.lexsort((gray_rank(codes), gray_rank(codes & self._exact)))
        ]
        self._levels = [(self.codes, np.full(len(codes), ALL_BITS, np.uint64))]
        while len(self._levels[-1][0]) > 1:
            patterns, masks = self._levels[-1]
            starts = np.arange(0, len(patterns), _FANOUT)
            shared_ones = np.bitwise_and.reduceat(patterns & masks, starts)
            shared_zeros = np.bitwise_and.reduceat(~patterns & masks, starts)
            self._levels.append((shared_ones, shared_ones | shared_zeros))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all index pairs ``i < j`` of ``self.codes`` within ``max_distance``, in batches of bounded size."""
        first_child, second_child = np.array(list(product(range(_FANOUT), repeat=2))).T
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)] if len(self.codes) > 1 else []
        while stack:
            level, first, second = stack.pop()
            patterns, masks = self._levels[level - 1]
            first = (first[:, None] * _FANOUT + first_child).ravel()
            second = (second[:, None] * _FANOUT + second_child).ravel()
            is_valid = (first <= second) & (second < len(patterns))
            first, second = first[is_valid], second[is_valid]

            diff_bits = (
                (patterns[first] ^ patterns[second]) & masks[first] & masks[second]
            )
            is_close = (np.bitwise_count(diff_bits) <= max_distance) & (
                diff_bits & self._exact == 0
            )
            first, second = first[is_close], second[is_close]
            if level == 1:
                yield first[first < second], second[first < second]
            else:
                batches = (
                    slice(i, i + _NODE_PAIRS_PER_STEP)
                    for i in range(0, len(first), _NODE_PAIRS_PER_STEP)
                )
                stack += [(level - 1, first[batch], second[batch]) for batch in batches]
