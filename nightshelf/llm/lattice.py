"""Subword segmentation lattices with Viterbi and N-best decoding.

A forward Viterbi pass scores the best path to every position. Those scores are an exact heuristic
for a backward A* search, which therefore finds complete paths in score order (Nagata, "A stochastic
Japanese morphological analyzer using a forward-DP backward-A* N-best search algorithm", 1994).

An edge's score is its piece's log-probability. With a `MergeOrder`, `MERGE_PENALTY` is subtracted
unless the BPE encoding of the text up to the edge's end finishes with that piece. Exactly one path
then has no penalty: the BPE segmentation.
"""

from bisect import insort
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count
from math import inf

import numpy as np

from nightshelf.llm.merges import MemoizedFunction, merged
from nightshelf.llm.tasks import offsets, ranges, segment_sums

NO_PIECE = -1
MERGE_PENALTY = 1000.0

_MAX_PAIRS = 1_000_000
# Cells up to this many bytes are decoded together in NumPy. Longer ones are too rare to vectorize.
_SHORT_CELL = 48
_REMEMBERED_STEPS = 1 << 14

# (score, last piece) for consecutive positions, with scores relative to the latest position.
Window = tuple[tuple[float, int], ...]


class MergeOrder:
    """Checks whether two BPE pieces can be adjacent, i.e. encoding them together keeps the pair.

    If a piece can follow the last piece of a text's encoding, appending it gives the encoding of
    the extended text. The forward pass therefore only needs to check adjacent pieces.
    """

    def __init__(self, piece_bytes: Sequence[bytes], ranks: dict[str, float]) -> None:
        self._texts = ["", *(piece.decode(errors="replace") for piece in piece_bytes)]
        self._ranks = ranks
        self._pairs = MemoizedFunction(self._stays_a_pair)

    def allows(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return 1 where a piece can follow its predecessor (possibly `NO_PIECE`), otherwise 0."""
        return self._known_pairs()(
            (before.astype(np.int64) + 1) * len(self._texts) + pieces + 1
        )

    def allows_one(self, before: int, piece: int) -> int:
        """Scalar version of `allows`."""
        return self._known_pairs().value((before + 1) * len(self._texts) + piece + 1)

    def _known_pairs(self) -> MemoizedFunction:
        if len(self._pairs) > _MAX_PAIRS:
            self._pairs.clear()
        return self._pairs

    def _stays_a_pair(self, pair_key: int) -> int:
        left, right = (
            self._texts[index] for index in divmod(pair_key, len(self._texts))
        )
        parts = merged([*left, *right], lambda a, b: self._ranks.get(a + b, inf))
        return int(parts[-1] == right)


class PieceTrie:
    """A byte trie of the vocabulary pieces that can match text, plus byte-fallback pieces."""

    def __init__(
        self,
        vocab: dict[bytes, int],
        byte_pieces: Sequence[int],
        scores: Sequence[float],
    ) -> None:
        prefixes = sorted(
            {text[:size] for text in vocab for size in range(len(text) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self._children = np.zeros(len(prefixes) << 8, np.min_scalar_type(len(prefixes)))
        for prefix in prefixes[1:]:
            self._children[node_ids[prefix[:-1]] << 8 | prefix[-1]] = node_ids[prefix]
        self._piece_at = np.array(
            [vocab.get(text, NO_PIECE) for text in prefixes], np.int32
        )
        self._byte_pieces = np.array(byte_pieces, np.int32)
        self.scores = np.array(scores, float)
        self.lengths = np.ones(len(scores), np.int64)
        # Link each piece to its longest proper suffix, chaining all pieces that end at a position.
        self.shorter = np.full(len(scores), NO_PIECE, np.int32)
        for text, piece in vocab.items():
            suffixes = (vocab.get(text[start:]) for start in range(1, len(text)))
            self.lengths[piece] = len(text)
            self.shorter[piece] = next((s for s in suffixes if s is not None), NO_PIECE)

    def longest_endings(self, content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each position without crossing a word boundary.

        Out-of-vocabulary characters fall back to byte pieces.
        """
        longest = np.full(len(content) + 1, NO_PIECE, np.int32)
        within_word = np.ones(len(content) + 1, bool)
        within_word[bounds] = False
        positions = np.arange(len(content))
        nodes = np.zeros(len(content), np.int64)
        while len(positions):
            nodes = self._children[nodes << 8 | content[positions]].astype(np.int64)
            positions += 1
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces != NO_PIECE)
            longest[positions[matched]] = pieces[matched]
            active = np.flatnonzero((nodes > 0) & within_word[positions])
            positions = positions[active]
            nodes = nodes[active]
        is_char_start = np.append(content & 0xC0 != 0x80, True) | ~within_word
        char_starts = np.flatnonzero(is_char_start)
        is_unknown = longest[char_starts[1:]] == NO_PIECE
        fallback = ranges(
            char_starts[:-1][is_unknown], np.diff(char_starts)[is_unknown]
        )
        fallback = fallback[longest[fallback + 1] == NO_PIECE]
        longest[fallback + 1] = self._byte_pieces[content[fallback]]
        return longest


class Lattice:
    """Segmentation lattices for a batch of words. `bounds` holds the word offsets in `content`.

    Score ties are broken in favor of the path with the longer last piece.
    """

    def __init__(
        self,
        trie: PieceTrie,
        order: MergeOrder | None,
        content: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        self._trie = trie
        self._order = order
        self._bounds = bounds
        self._longest = trie.longest_endings(content, bounds)
        # A cell is a span whose boundaries no piece crosses. Scores restart at zero in each cell.
        positions = np.arange(len(self._longest))
        starts = positions - np.where(
            self._longest == NO_PIECE, 1, trie.lengths[self._longest]
        )
        lookback = np.append(
            positions[:-1] - np.minimum.accumulate(starts[:0:-1])[::-1], 0
        )
        self._inside = lookback > 0
        self._cells = np.flatnonzero(~self._inside)
        self._best, self._margin = np.zeros((2, len(positions)))
        self._last = np.full(len(positions), NO_PIECE, np.int32)
        is_short = np.diff(self._cells) <= _SHORT_CELL
        self._forward(self._cells[:-1][is_short])
        for start, end in zip(self._cells[:-1][~is_short], self._cells[1:][~is_short]):
            self._forward_alone(range(start + 1, end + 1), lookback)

    def _forward(self, cell_starts: np.ndarray) -> None:
        """Run Viterbi across cells, recording each position's best score, last piece and margin."""
        trie = self._trie
        prefix_scores = np.zeros(len(self._best))
        frontier = cell_starts + 1
        while len(frontier):
            ends = frontier[self._longest[frontier] != NO_PIECE]
            best, second = np.full((2, len(ends)), -np.inf)
            active = np.arange(len(ends))
            pieces = self._longest[ends]
            last = pieces.copy()
            while len(active):
                starts = ends[active] - trie.lengths[pieces]
                scores = prefix_scores[starts] + trie.scores[pieces]
                if self._order:
                    prev_pieces = np.where(
                        self._inside[starts], self._last[starts], NO_PIECE
                    )
                    scores += MERGE_PENALTY * (
                        self._order.allows(prev_pieces, pieces) - 1
                    )
                current_best = best[active]
                second[active] = np.maximum(
                    second[active], np.minimum(scores, current_best)
                )
                improved = np.flatnonzero(scores > current_best)
                best[active[improved]], last[active[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                pieces = trie.shorter[pieces]
                remaining = np.flatnonzero(pieces != NO_PIECE)
                active = active[remaining]
                pieces = pieces[remaining]
            self._best[ends], self._margin[ends], self._last[ends] = (
                best,
                best - second,
                last,
            )
            prefix_scores[ends] = best * self._inside[ends]
            frontier = frontier[self._inside[frontier]] + 1

    def _forward_alone(self, cell: range, lookback: np.ndarray) -> None:
        """Run Viterbi on a single cell, memoizing the steps.

        `lookback` is how far before each position a later piece can start, and a step depends only
        on that window. Windows recur in runs of a repeated character or pattern, so nearly all
        steps there are cache hits.
        """
        cached_step = lru_cache(_REMEMBERED_STEPS)(self._step)
        window, score = ((0.0, NO_PIECE),), 0.0
        for pos in cell:
            window, delta, margin = cached_step(
                window, self._longest.item(pos), lookback.item(pos)
            )
            score += delta
            self._best[pos], self._margin[pos], self._last[pos] = (
                score,
                margin,
                window[-1][1],
            )

    def _step(
        self, window: Window, piece: int, lookback: int
    ) -> tuple[Window, float, float]:
        """Advance to where `piece` ends, returning the new window, score delta and margin."""
        if piece == NO_PIECE:
            return (*window, (0.0, NO_PIECE))[-lookback - 1 :], 0.0, 0.0
        best, second, last = -inf, -inf, piece
        while piece != NO_PIECE:
            score, prev_piece = window[-self._trie.lengths.item(piece)]
            score += self._trie.scores.item(piece)
            if self._order and not self._order.allows_one(prev_piece, piece):
                score -= MERGE_PENALTY
            second = max(second, min(score, best))
            if score > best:
                best, last = score, piece
            piece = self._trie.shorter.item(piece)
        next_window = (*window, (best, last))[-lookback - 1 :]
        return (
            tuple((score - best, prev) for score, prev in next_window),
            best,
            best - second,
        )

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened best-path pieces and each word's piece count, score and margin.

        The margin is the score gap to the second-best path.
        """
        on_path = np.zeros(len(self._best), bool)
        positions = self._cells[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._trie.lengths[self._last[positions]]
            positions = positions[self._inside[positions]]
        ends = np.flatnonzero(on_path)
        pieces = self._last[ends]
        bounds = offsets(on_path[1:])[self._bounds]
        margins = np.minimum.reduceat(self._margin[ends], bounds[:-1])
        return (
            pieces,
            np.diff(bounds),
            segment_sums(self._trie.scores[pieces], bounds),
            margins,
        )

    def paths(self, word_index: int, n_best: int) -> Iterator[tuple[float, list[int]]]:
        """Yield a word's `n_best` paths in score order, each with its score gap to the best path.

        A partial path's priority is its own score plus the forward score at its current position,
        stored as a loss relative to the best path. The heuristic is exact, so a path is completed
        by following backpointers, and the frontier needs only one entry per path left to yield.
        Ties are broken in LIFO order.
        """
        word_start = self._bounds.item(word_index)
        tiebreaker = count(0, -1)
        frontier = [
            (0.0, next(tiebreaker), self._bounds.item(word_index + 1), [], 0, [])
        ]
        while frontier and n_best:
            loss, _, pos, parent_path, shared_length, branch_pieces = frontier.pop(0)
            pieces = parent_path[:shared_length] + branch_pieces
            n_best = n_best - 1
            while pos > word_start:
                has_capacity = len(frontier) < n_best
                if (
                    has_capacity
                    or frontier
                    and loss + self._margin.item(pos) <= frontier[-1][0]
                ):
                    for edge_loss, start, piece in reversed(self._detours(pos)):
                        branch = (start, pieces, len(pieces), [piece])
                        insort(frontier, (loss + edge_loss, next(tiebreaker), *branch))
                    del frontier[n_best:]
                pieces.append(self._last.item(pos))
                pos -= self._trie.lengths.item(pieces[-1])
            yield loss, pieces[::-1]

    def _detours(self, pos: int) -> list[tuple[float, int, int]]:
        """Return (loss, start, piece) for each non-best piece ending at `pos`, longest first."""
        trie, alternatives = self._trie, []
        piece = self._longest.item(pos)
        penalty = MERGE_PENALTY if self._order else 0.0
        while piece != NO_PIECE:
            if piece != self._last.item(pos):
                start = pos - trie.lengths.item(piece)
                prefix_score = self._best.item(start) if self._inside[start] else 0.0
                edge_loss = (
                    self._best.item(pos) - prefix_score - trie.scores.item(piece)
                )
                alternatives.append((edge_loss + penalty, start, piece))
            piece = trie.shorter.item(piece)
        return alternatives
