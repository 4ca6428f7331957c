"""Build and intersect the positional posting lists of one index segment within a single task.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word
positions are consecutive across a segment's documents, and a term's postings are its positions.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightshelf.llm.tasks import (
    to_binary_array,
    from_binary_array,
    offsets,
    ranges,
    slices,
    text_slices,
)

_WORD_BYTES = bytes(
    c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
).lower()
_POSITION = np.dtype("<u4")
_POSITION_MASK = (1 << 32) - 1
_CANDIDATES_PER_BATCH = 1 << 19
_WINDOWS_PER_BATCH = 1 << 17
_ENCODED_BYTES = 4 << 20


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning a flat array of words and each text's offset into it."""
    content = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_WORD_BYTES), np.uint8
    )
    in_word = content != ord(" ")
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
    return to_binary_array(content[in_word], offsets(ends - starts)), bounds


def build_inverted_index(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the distinct terms and their ascending positions, packed as 32-bit integers."""
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(_POSITION)
    return encoded.dictionary, to_binary_array(
        positions, offsets(np.bincount(term_ids)) * _POSITION.itemsize
    )


class Passages(NamedTuple):
    """Encoded query texts: distinct `terms`, `words` as term ids, and text offsets in `bounds`."""

    terms: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def encode(cls, texts: pa.ChunkedArray) -> Self:
        """Tokenize and dictionary-encode texts once, for reuse across all segments."""
        batches = list(text_slices(texts, _ENCODED_BYTES)) or [slice(0)]
        words, bounds = zip(
            *(split_words(texts[batch].to_pylist()) for batch in batches)
        )
        encoded = pa.concat_arrays(words).dictionary_encode()
        word_counts = np.concatenate(list(map(np.diff, bounds)))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets(word_counts))


class Stretches(NamedTuple):
    """Spans of word positions (`end` exclusive), each with the index of the query it matches."""

    item: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> "Stretches":
        """Merge overlapping spans that have the same `item`."""
        starts, ends = (
            np.sort(self.item << 32 | endpoint) for endpoint in (self.start, self.end)
        )
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = starts[1:] >= ends[:-1]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        return Stretches(starts >> 32, starts & _POSITION_MASK, ends & _POSITION_MASK)


class Segment:
    """An index segment: posting lists for a set of terms, and each document's end offset."""

    def __init__(
        self, terms: pa.Array, postings: pa.Array, document_ends: np.ndarray
    ) -> None:
        self._terms = terms.cast(pa.large_binary())
        self._document_ends = document_ends
        content, bounds = from_binary_array(postings.cast(pa.large_binary()))
        self._bounds = bounds // _POSITION.itemsize
        self._counts = np.diff(self._bounds)
        # Pack all postings into one sorted array of (term, position) keys, ending in a sentinel.
        term_ids = np.repeat(np.arange(len(terms)), self._counts)
        self._entries = np.append(term_ids << 32 | content.view(_POSITION), 1 << 62)

    def search(self, queries: Passages, window_size: int, slack: int) -> Stretches:
        """Find in-order matches of the query windows, allowing up to `slack` intervening words."""
        segment_term_ids = (
            pc.index_in(queries.terms, self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        matches = [np.zeros((3, 0), np.int64)]
        for query_ids, phrases in _iter_candidate_windows(
            queries, segment_term_ids, window_size
        ):
            for phrase_ids, starts, ends in self._occurrences(phrases, slack):
                matches.append(
                    np.array(Stretches(query_ids[phrase_ids], starts, ends).merged())
                )
        return Stretches(*np.hstack(matches)).merged()

    def _occurrences(
        self, phrases: np.ndarray, slack: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Match phrases by intersecting offset-aligned posting lists, rarest term first."""
        term_offsets = np.argsort(self._counts[phrases], axis=1)
        sorted_terms = np.take_along_axis(phrases, term_offsets, axis=1)
        rarest_terms = sorted_terms[:, 0]
        for batch in slices(
            self._counts[rarest_terms] * (slack + 1), _CANDIDATES_PER_BATCH
        ):
            counts = self._counts[rarest_terms[batch]]
            phrase_ids = np.repeat(
                np.arange(batch.start, batch.stop), counts * (slack + 1)
            )
            anchors = (
                self._entries[ranges(self._bounds[rarest_terms[batch]], counts)]
                & _POSITION_MASK
            )
            starts = (anchors[:, None] - np.arange(slack + 1)).ravel() - term_offsets[
                phrase_ids, 0
            ]
            phrase_ids = phrase_ids[starts >= 0]
            starts = starts[starts >= 0]
            for rank in range(1, phrases.shape[1]):
                within_slack = (
                    self._gap(
                        sorted_terms[phrase_ids, rank],
                        starts + term_offsets[phrase_ids, rank],
                    )
                    <= slack
                )
                phrase_ids = phrase_ids[within_slack]
                starts = starts[within_slack]
            if slack:
                ends = self._end_in_order(phrases[phrase_ids], starts)
            else:
                ends = starts + phrases.shape[1]
            document_ends = self._document_ends[
                np.searchsorted(self._document_ends, starts, "right")
            ]
            in_bounds = ends <= np.minimum(
                document_ends, starts + phrases.shape[1] + slack
            )
            yield phrase_ids[in_bounds], starts[in_bounds], ends[in_bounds]

    def _end_in_order(self, phrases: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the earliest end of each match anchored at `starts`, or `_POSITION_MASK` if none."""
        ends = np.where(self._gap(phrases[:, 0], starts) == 0, starts, _POSITION_MASK)
        for term_ids in phrases.T:
            ends = np.minimum(ends + self._gap(term_ids, ends) + 1, _POSITION_MASK)
        return ends

    def _gap(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each position's distance to the term's next occurrence; out of range if none."""
        search_keys = terms << 32 | positions
        return self._entries[np.searchsorted(self._entries, search_keys)] - search_keys


def _iter_candidate_windows(
    queries: Passages, segment_term_ids: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query ids, term ids) for windows whose terms all occur in the segment."""
    word_counts = np.diff(queries.bounds)
    for batch in slices(word_counts, _WINDOWS_PER_BATCH):
        term_ids = segment_term_ids[
            queries.words[queries.bounds[batch.start] : queries.bounds[batch.stop]]
        ]
        cumulative_missing = offsets(term_ids < 0)
        query_offsets = offsets(word_counts[batch])
        widths = np.minimum(word_counts[batch], window_size)
        for width in np.unique(widths[widths > 0]):
            indices = np.flatnonzero(widths == width)
            window_counts = word_counts[batch][indices] - width + 1
            starts = ranges(query_offsets[indices], window_counts)
            has_all_terms = (
                cumulative_missing[starts] == cumulative_missing[starts + width]
            )
            query_ids = np.repeat(batch.start + indices, window_counts)
            yield query_ids[has_all_terms], term_ids[
                starts[has_all_terms, None] + np.arange(width)
            ]
