"""Detect and collapse consecutively repeated word sequences in text.

These are common in generated and scraped text. A run is a maximal repetition: words one minimal
period apart are equal, and the span cannot be extended in either direction. No shuffle is required.
"""

import re
from dataclasses import dataclass
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.sql import quoted
from nightshelf.llm.lyndon import compute_runs
from nightshelf.llm.tasks import offsets, apply_text_udf, ranges, mix64
from nightshelf.llm.words import Words

_RUNS_RESULT_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: {}>"
_SPACE_AND_WORD = re.compile(rb"\s*+\S*+")


@dataclass(frozen=True)
class RepetitionThresholds:
    """Detection thresholds: a run must span at least `min_repeats` periods and `min_words` words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")

    def findings(self, texts: list[bytes]) -> pa.StructArray:
        """Return the `runs` and `collapsed` form of each text."""
        words = Words(texts)
        starts, periods, lengths = self._runs(words)
        run_offsets = np.searchsorted(starts, words.bounds)
        relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
        fields = {"start": relative_starts, "length": lengths, "period": periods}
        runs = pa.ListArray.from_arrays(
            run_offsets, pa.record_batch(fields).to_struct_array()
        )
        collapsed = _join_kept_words(
            words, _build_keep_mask(words, starts, periods, lengths)
        )
        return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])

    def trimmed(self, texts: list[bytes]) -> pa.Array:
        """Remove repeats and their leading whitespace. Return null for texts without repeats."""
        words = Words(texts)
        keep_masks = np.split(
            _build_keep_mask(words, *self._runs(words)), words.bounds[1:-1]
        )
        return pa.array(map(_remove_words, texts, keep_masks), pa.binary())

    def _runs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, periods and lengths of all runs, using batch-wide word positions."""
        positions = self._repetitive_stretches(words)
        # Separate candidate spans with unique sentinels so that no run can cross between them.
        symbols = -1 - np.arange(len(positions))
        symbols[positions >= 0] = words.ids[positions[positions >= 0]]
        starts, periods, lengths = compute_runs(
            symbols, self.min_repeats, self.min_words
        ).T
        return positions[starts], periods, lengths

    def _repetitive_stretches(self, words: Words) -> np.ndarray:
        """Return the word positions of candidate spans that may contain a run, delimited by -1.

        Every bigram in a run occurs at least `min_repeats` - 1 times in its text, so splitting at
        rarer bigrams never loses a run. Hash collisions only result in fewer splits.
        """
        ids = words.ids.astype(np.uint64)
        bigram_hashes = mix64(
            ids << np.uint64(32) | np.roll(ids, -1)
        ) + words.owners().view(np.uint64)
        buckets = (bigram_hashes % np.uint64(4 * len(ids) + 1)).view(np.int64)
        is_candidate = words.goes_on() & (
            np.bincount(buckets)[buckets] >= self.min_repeats - 1
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_candidate, prepend=False)).reshape(-1, 2).T
        )
        lengths = ends - starts + 1
        starts = starts[lengths >= self.min_words]
        lengths = lengths[lengths >= self.min_words]
        return np.insert(ranges(starts, lengths), offsets(lengths), -1)


def _build_keep_mask(
    words: Words, starts: np.ndarray, periods: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of words to keep, excluding those in any run after its first period."""
    size = len(words.ids) + 1
    start_counts, end_counts = (
        np.bincount(starts + offset, minlength=size) for offset in (periods, lengths)
    )
    return np.cumsum(start_counts - end_counts)[:-1] == 0


def _remove_words(text: bytes, kept: np.ndarray) -> bytes | None:
    if kept.all():
        return None
    return b"".join(
        compress(_SPACE_AND_WORD.findall(text), chain(kept.tolist(), repeat(True)))
    )


def _join_kept_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Join each text's kept words with single spaces."""
    kept_words = words.vocabulary.take(words.ids[kept])
    words_by_text = pa.LargeListArray.from_arrays(
        offsets(kept)[words.bounds], kept_words
    )
    return pc.binary_join(words_by_text, pa.scalar(b" ", pa.large_binary())).cast(
        pa.binary()
    )


def find_runs(
    df: DataFrame,
    text: str = "text",
    output: str = "repeats",
    thresholds: RepetitionThresholds = RepetitionThresholds(),
) -> DataFrame:
    """Add a struct column with each text's `runs` and its `collapsed` form.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs have a
    `start`, `length` and `period` in words, and are sorted by start, then period. They may
    overlap. The collapsed text omits every word that falls in a run after its first period.

    Null, empty or blank text has no runs and collapses to ''. Texts are not truncated; a fully
    periodic one costs a few microseconds and a few hundred bytes per word. Duplicate rows are
    processed independently, empty input stays empty, and an existing `output` column is overwritten.
    """
    result_col = apply_text_udf(
        df.sparkSession, thresholds.findings, _RUNS_RESULT_TYPE.format("binary"), text
    )
    return df.withColumn(output, result_col.cast(_RUNS_RESULT_TYPE.format("string")))


def remove_repeats(
    df: DataFrame,
    text: str = "text",
    thresholds: RepetitionThresholds = RepetitionThresholds(),
) -> DataFrame:
    """Collapse every run to its first period, preserving the text's formatting.

    Removes the same words as `find_runs`, along with their leading whitespace. Other line breaks
    and indentation are preserved, and text without runs, including null and empty text, is
    byte-for-byte unchanged. All rows and other columns are retained, and texts are not truncated.
    """
    trimmed_col = apply_text_udf(df.sparkSession, thresholds.trimmed, "binary", text)
    return df.withColumn(
        text, F.coalesce(trimmed_col.cast("string"), F.col(quoted(text)))
    )


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest exponent (length / period), or null if there is none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)
