"""Exact corpus counts of words, and of n-grams that extend given phrases by one word."""

from collections.abc import Iterator
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from nightshelf.llm.tasks import release_memory, mix64, ship_library, text_slices
from nightshelf.llm.words import Words, quick_hashes
from nightshelf.operators.columns import aggregate
from nightshelf.storage.scratch import WorkingTable

# Both sets of bytes delimit words; phrases never span a byte in STOPS.
SPACES = b" \t"
STOPS = b".,;:!?\n\v\f\r"
# The Bloom filter uses one 64-bit cell per three phrases, capped at this many cells (32 MB).
MAX_FILTER_CELLS = 1 << 22

_COMBINED_BYTES = 1 << 20
_BITS_PER_PHRASE = 4


def count_words(corpus: DataFrame) -> DataFrame:
    """Return each word (as `phrase`) and its `count` per `lang`. `lang` and `text` are binary."""
    return _count_ngrams(corpus, 1, None, False)


def count_extensions(
    corpus: DataFrame, seed_phrases: WorkingTable, ngram_size: int, at_both_ends: bool
) -> DataFrame:
    """Count the phrases that add one word before or after a seed `phrase` of `ngram_size` words.

    With `at_both_ends`, a phrase must both start and end with a seed. Seeds are broadcast as a
    Bloom filter of bounded size, so the result may include false positives, increasingly so as the
    filter saturates. Every returned count is exact.
    """
    seed_filter = corpus.sparkSession.sparkContext.broadcast(
        _BloomFilter.of(seed_phrases, ngram_size)
    )
    return _count_ngrams(corpus, ngram_size + 1, seed_filter, at_both_ends)


def _count_ngrams(
    corpus: DataFrame,
    ngram_size: int,
    seed_filter: Broadcast | None,
    at_both_ends: bool,
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_text_chunks(batches):
            starts = chunk.phrase_starts(ngram_size)
            if seed_filter:
                is_seed = seed_filter.value.holds(chunk.phrase_hashes(ngram_size - 1))
                prefix_hit = is_seed[starts]
                suffix_hit = is_seed[starts + 1]
                starts = starts[
                    prefix_hit & suffix_hit if at_both_ends else prefix_hit | suffix_hit
                ]
            yield from chunk.counts(starts, ngram_size).to_batches()

    ship_library(corpus.sparkSession)
    partial_counts = corpus.mapInArrow(
        count_partition, "lang binary, phrase binary, count long"
    )
    return aggregate(partial_counts, ["lang", "phrase"], count="sum(count)")


class _TextChunk:
    """A few megabytes of lowercased, tokenized text, with the language of each word."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self._words = Words(
            [text.lower() for text in rows["text"].to_pylist()], SPACES + STOPS
        )
        languages = rows["lang"].dictionary_encode()
        self._languages = languages.dictionary
        self._language_ids = languages.indices.to_numpy()[self._words.owners()]

    def phrase_starts(self, ngram_size: int) -> np.ndarray:
        can_extend = self._words.goes_on(STOPS)
        starts = np.arange(len(can_extend))
        for offset in range(ngram_size - 1):
            starts = starts[can_extend[starts + offset]]
        return starts

    def phrase_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the language and the `ngram_size` words starting at each word position."""
        word_hashes = quick_hashes(self._words.vocabulary)[self._words.ids]
        hashes = quick_hashes(self._languages)[self._language_ids]
        for offset in range(ngram_size):
            hashes = mix64(hashes + np.roll(word_hashes, -offset))
        return hashes

    def counts(self, starts: np.ndarray, ngram_size: int) -> pa.Table:
        word_cols = {
            str(offset): self._words.ids[starts + offset]
            for offset in range(ngram_size)
        }
        ngrams = pa.table({"lang": self._language_ids[starts], **word_cols})
        counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        words = (
            self._words.vocabulary.take(counts[col_name]) for col_name in word_cols
        )
        phrases = pc.binary_join_element_wise(
            *words, pa.scalar(b" ", pa.large_binary())
        )
        columns = [
            self._languages.take(counts["lang"]),
            phrases.cast("binary"),
            counts["count_all"],
        ]
        return pa.table(columns, ["lang", "phrase", "count"])


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TextChunk]:
    for batch in batches:
        release_memory()
        for row_slice in text_slices(batch["text"], _COMBINED_BYTES):
            yield _TextChunk(batch[row_slice])


class _BloomFilter:
    """A blocked Bloom filter of phrase hashes that stores all bits for a phrase in one cell."""

    def __init__(self, cells: np.ndarray) -> None:
        self._cells = cells

    @classmethod
    def of(cls, phrases: WorkingTable, ngram_size: int) -> Self:
        cells = np.zeros(min(phrases.row_count // 3 + 1, MAX_FILTER_CELLS), np.int64)
        texts = phrases.rows.selectExpr("lang", "phrase AS text")
        masks = texts.mapInArrow(
            partial(cls._marks, ngram_size, len(cells)), "cell long, bits long"
        )
        merged = aggregate(masks, ["cell"], bits="bit_or(bits)").toArrow()
        cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
        return cls(cells)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        cell_indices, masks = self._places(hashes, len(self._cells))
        return self._cells[cell_indices] & masks == masks

    @classmethod
    def _marks(
        cls, ngram_size: int, size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_text_chunks(batches):
            hashes = chunk.phrase_hashes(ngram_size)[chunk.phrase_starts(ngram_size)]
            yield pa.record_batch(list(cls._places(hashes, size)), ["cell", "bits"])

    @staticmethod
    def _places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        signed_hashes = hashes.view(np.int64)
        masks = np.zeros_like(signed_hashes)
        for probe in range(_BITS_PER_PHRASE):
            masks |= 1 << (signed_hashes >> 6 * probe & 63)
        return (signed_hashes >> 32 & 0xFFFFFFFF) * size >> 32, masks
