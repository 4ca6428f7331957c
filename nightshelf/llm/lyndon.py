"""Find the runs (maximal repetitions) in an integer sequence using Lyndon arrays.

A Lyndon word is lexicographically smaller than all its rotations. Under one of the two alphabet
orderings, every run has a period that is the longest Lyndon word at its position (Bannai et al.,
"The 'runs' theorem", 2017). Two candidates per position therefore suffice, regardless of period.
"""

from collections import defaultdict

import numpy as np


def lyndon_array(symbols: list[int]) -> list[int]:
    """Return the length of the longest Lyndon word starting at each position.

    Implements the first phase of Baier's algorithm ("Linear-time suffix sorting", 2016). Positions
    are grouped by the Lyndon word known to start there, initially a single symbol. Words in the
    highest-ranked group cannot be extended, so each is appended to the preceding word. The extended
    words move to new groups, which rank immediately above their previous groups.
    """
    lengths = [1] * len(symbols)
    prev_start = list(range(-1, len(symbols)))
    symbol_ranks = {symbol: rank for rank, symbol in enumerate(sorted(set(symbols)))}
    group_ids = [symbol_ranks[symbol] for symbol in symbols]
    members: dict[int, list[int]] = defaultdict(list)
    for start, group_id in enumerate(group_ids):
        members[group_id].append(start)
    subgroups: dict[int, list[int]] = defaultdict(list)
    group_stack = list(range(len(symbol_ranks)))
    next_group_id = len(group_stack)

    while group_stack:
        if group_stack[-1] in subgroups:
            group_stack += reversed(subgroups.pop(group_stack[-1]))
            continue
        top_group = group_stack.pop()
        new_lengths = {}
        for start in members.pop(top_group):
            if group_ids[start] == top_group:
                parent = prev_start[start + lengths[start]] = prev_start[start]
                if parent >= 0:
                    new_lengths[parent] = lengths[parent] = (
                        lengths[parent] + lengths[start]
                    )
        new_groups: dict[tuple[int, int], int] = {}
        for parent in sorted(new_lengths, key=new_lengths.get, reverse=True):
            group_key = (group_ids[parent], lengths[parent])
            if group_key not in new_groups:
                new_groups[group_key] = next_group_id
                subgroups[group_ids[parent]].append(next_group_id)
                next_group_id += 1
            group_ids[parent] = new_groups[group_key]
            members[new_groups[group_key]].append(parent)
    return lengths


class LongestCommonExtensions:
    """Exact longest common extension (LCE) index. The first and last symbols must be unique.

    Level k assigns IDs to blocks of 2 ** k symbols, so a query takes one comparison per level.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[int, np.ndarray]] = []
        blocks, width = symbols, 1
        while True:
            distinct, block_ids = np.unique(blocks, return_inverse=True)
            if len(distinct) == len(symbols):
                break
            self._levels.insert(0, (width, block_ids.astype(np.int32)))
            blocks = block_ids * len(distinct) + np.roll(block_ids, -width)
            width = 2 * width

    def forward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length starting at each pair of distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        for width, block_ids in self._levels:
            lengths += width * (block_ids[left + lengths] == block_ids[right + lengths])
        return lengths

    def backward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common suffix length before each pair of positions, where `left < right`."""
        lengths = np.zeros(len(left), np.int64)
        for width, block_ids in self._levels:
            lhs, rhs = (
                block_ids.take(end - lengths - width, mode="clip")
                for end in (left, right)
            )
            lengths += width * ((lhs == rhs) & (lengths + width <= left))
        return lengths


def compute_runs(symbols: np.ndarray, min_repeats: int, min_length: int) -> np.ndarray:
    """Return sorted (start, period, length) rows for the runs that meet both thresholds.

    The first and last symbols must each occur only once, and `min_repeats` must be at least 2.
    """
    lce = LongestCommonExtensions(symbols)
    runs = []
    for signed_symbols in (symbols, -symbols):
        lyndon_lengths = np.array(lyndon_array(signed_symbols.tolist()), np.int64)
        roots = np.flatnonzero(np.arange(len(symbols)) + lyndon_lengths < len(symbols))
        periods = lyndon_lengths[roots]
        starts = roots - lce.backward(roots, roots + periods)
        run_lengths = roots + periods + lce.forward(roots, roots + periods) - starts
        is_long_enough = run_lengths >= np.maximum(min_repeats * periods, min_length)
        runs.append(np.column_stack((starts, periods, run_lengths))[is_long_enough])
    return np.unique(np.concatenate(runs), axis=0)
