"""Utilities shared by both tokenizers: byte-pair merging and memoization over NumPy arrays."""

from collections.abc import Callable
from math import inf
from typing import AnyStr

import numpy as np

_TABLE_BITS = 21


def merged(
    tokens: list[AnyStr], get_rank: Callable[[AnyStr, AnyStr], float]
) -> list[AnyStr]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until all ranks are infinite."""
    ranks = list(map(get_rank, tokens, tokens[1:]))
    while ranks and (min_rank := min(ranks)) < inf:
        merge_idx = ranks.index(min_rank)
        tokens[merge_idx] += tokens.pop(merge_idx + 1)
        del ranks[merge_idx]
        for pair_idx in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))):
            ranks[pair_idx] = get_rank(tokens[pair_idx], tokens[pair_idx + 1])
    return tokens


class MemoizedFunction:
    """Apply an expensive function to arrays of non-negative integers, evaluating each key once."""

    def __init__(self, function: Callable[[int], int]) -> None:
        self._function = function
        self._known: dict[int, int] = {}
        # Direct-mapped cache holding the most recently requested key and value per hash slot.
        self._recent = np.full((1 << _TABLE_BITS, 2), -1, np.int64)

    def __len__(self) -> int:
        return len(self._known)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys * 0x2545F4914F6CDD1D >> (64 - _TABLE_BITS)) & (
            len(self._recent) - 1
        )
        cached_keys, values = self._recent.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if len(misses):
            values[misses] = [self.value(key) for key in keys[misses].tolist()]
            self._recent[slots[misses]] = np.column_stack(
                (keys[misses], values[misses])
            )
        return values

    def clear(self) -> None:
        """Clear all cached values."""
        self._known.clear()
        self._recent.fill(-1)

    def value(self, key: int) -> int:
        """Return the value for a single key, computing it on a cache miss."""
        value = self._known.get(key)
        if value is None:
            value = self._known[key] = self._function(key)
        return value
