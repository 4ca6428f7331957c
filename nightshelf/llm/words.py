"""Vectorized word splitting for a batch of texts, without creating a Python object per word."""

import numpy as np
import pyarrow as pa

from nightshelf.llm.tasks import (
    to_binary_array,
    from_binary_array,
    offsets,
    ranges,
    segment_sums,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"


class Words:
    """The dictionary-encoded words of a batch, in order. A word is a run of non-separator bytes.

    `ids` are indices into `vocabulary`, and `bounds` are the `offsets` of each text's words.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITE_SPACE) -> None:
        self._content = separators[:1].join([b"", *texts, b""])
        in_word = ~self._bytes_among(separators)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        word_bytes = np.frombuffer(self._content, np.uint8)[in_word]
        encoded = to_binary_array(
            word_bytes, offsets(boundaries[1::2] - self._starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(
            self._starts, offsets([len(text) + 1 for text in texts])
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def goes_on(self, delimiters: bytes = b"") -> np.ndarray:
        """Return a mask of words followed by another in the same text with no delimiter between."""
        has_next = np.ones(len(self.ids) + 1, bool)
        has_next[self.bounds] = False
        if delimiters:
            positions = np.flatnonzero(self._bytes_among(delimiters))
            has_next[np.searchsorted(self._starts, positions)] = False
        return has_next[1:]

    def _bytes_among(self, byte_values: bytes) -> np.ndarray:
        lookup_table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self._content.translate(lookup_table), bool)


def quick_hashes(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string, suitable for filters that verify their matches."""
    content, bounds = from_binary_array(values.cast(pa.large_binary()))
    positions = ranges(np.ones(len(values), np.int64), np.diff(bounds))
    return segment_sums(mix64((positions << 8 | content).view(np.uint64)), bounds)
