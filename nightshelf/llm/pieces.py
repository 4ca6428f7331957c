"""Encode text into its n-best SentencePiece segmentations, and decode piece ids back to text.

A segmentation's score is the sum of its pieces' log-probabilities. A unigram model stores these
directly. A BPE model stores only merge ranks, which are converted to probabilities using Zipf's
law; pieces that violate the merge order are penalized (see `lattice`). For both model types the
best segmentation matches the `sentencepiece` library, and all decode to the same text.
"""

from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nightshelf.functions.sql import quoted
from nightshelf.llm.lattice import Lattice, MergeOrder, PieceTrie
from nightshelf.llm.tasks import (
    to_binary_array,
    from_binary_array,
    offsets,
    apply_text_udf,
    release_memory,
    segment_sums,
    ship_library,
    text_slices,
)

BEST_PATHS = 4

ENCODING_TYPE = (
    "struct<ids: array<int>, score: double, round_trip: boolean,"
    " alternatives: array<struct<score: double, edits: array<struct<at: int, drop: int,"
    " ids: array<int>>>>>>"
)
_EDIT = pa.struct({"at": pa.int32(), "drop": pa.int32(), "ids": pa.list_(pa.int32())})
_ALTERNATIVES = pa.list_(pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT)}))
_SPACE_MARK = "▁"
# Scores are quantized to this step so sums are exact and ties do not depend on summation order.
_SCORE_STEP = 2.0**-16
# Large text batches deduplicate more words, while small lattice batches fit in the CPU cache.
_TEXT_BYTES = 1 << 20
_LATTICE_BYTES = 1 << 16

# Segmentations of a word, as (score loss relative to the best path, piece ids).
Paths = list[tuple[float, list[int]]]


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: each id's bytes and score, and the prefix added to every text."""

    spellings: list[bytes]
    scores: list[float]
    matchable: dict[bytes, int]
    byte_pieces: list[int]
    prefix: bytes
    merge_ranks: dict[str, float] | None

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Load a model, which must use byte fallback, split on spaces and not normalize text."""
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        byte_pieces = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        sample = "A  ﬁ\n"
        normalized = processor.normalize(sample).replace(_SPACE_MARK, " ")
        if (
            normalized.removeprefix(" ") != sample
            or not all(map(processor.is_byte, byte_pieces))
            or any(" " in text.lstrip(" ") for text in vocab)
            or not set("".join(vocab)) <= vocab.keys()
        ):
            raise ValueError(f"{path} is not a lossless model that splits at spaces")
        matchable = {text.encode(): piece_id for text, piece_id in vocab.items()}
        bytes_by_id = {piece_id: text for text, piece_id in matchable.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_pieces)
        }
        spellings = [
            bytes_by_id.get(piece_id) or processor.decode([piece_id]).encode()
            for piece_id in ids
        ]
        raw_scores = np.array(
            [processor.get_score(piece_id) for piece_id in vocab.values()]
        )
        # The library does not expose the model type, but all-integer scores imply BPE merge ranks.
        ranks = (
            dict(zip(vocab, (-raw_scores).tolist()))
            if np.all(raw_scores % 1 == 0)
            else None
        )
        log_probs = _zipf_log_probs(raw_scores) if ranks else raw_scores
        scores = np.full(len(ids), log_probs.min() - 1)
        scores[list(vocab.values())] = log_probs
        scores = np.round(scores / _SCORE_STEP) * _SCORE_STEP
        prefix = normalized.removesuffix(sample).encode()
        return cls(spellings, scores.tolist(), matchable, byte_pieces, prefix, ranks)

    @cached_property
    def _merge_order(self) -> MergeOrder | None:
        return (
            MergeOrder(self.spellings, self.merge_ranks) if self.merge_ranks else None
        )

    @cached_property
    def _trie(self) -> PieceTrie:
        return PieceTrie(self.matchable, self.byte_pieces, self.scores)

    @cached_property
    def _spelling_table(self) -> pa.Array:
        return pa.array(self.spellings, pa.large_binary())

    def encode(self, texts: list[bytes], n_best: int) -> pa.StructArray:
        """Encode each text. Pieces never span words, so each distinct word is segmented once."""
        words, word_offsets = self._split(texts)
        pieces, scores, margins = self._best_paths(words.dictionary)
        word_ids = words.indices.to_numpy()
        word_pieces = pieces.take(words.indices)
        piece_offsets = word_pieces.offsets.to_numpy()
        ids = pa.ListArray.from_arrays(piece_offsets[word_offsets], word_pieces.values)
        text_scores = segment_sums(scores[word_ids], word_offsets)

        # The n-best paths differ from the best only in the n - 1 words with the smallest margins:
        # changing any other word costs at least as much as each of those n - 1 single changes.
        candidate_indices = [
            start
            + np.sort(
                np.argsort(margins[word_ids[start:end]], kind="stable")[: n_best - 1]
            )
            for start, end in zip(word_offsets, word_offsets[1:])
        ]
        next_best_paths = self._runners_up(
            words.dictionary, word_ids[np.concatenate(candidate_indices)], n_best
        )
        alternatives = []
        for score, start, indices in zip(
            text_scores.tolist(), word_offsets, candidate_indices
        ):
            starts = piece_offsets[indices] - piece_offsets[start]
            sizes = piece_offsets[indices + 1] - piece_offsets[indices]
            spans = zip(starts.tolist(), sizes.tolist())
            paths_by_span = dict(
                zip(spans, map(next_best_paths.get, word_ids[indices].tolist()))
            )
            alternatives.append(_find_alternatives(score, paths_by_span, n_best))

        round_trip = [decoded == text for decoded, text in zip(self.decode(ids), texts)]
        return pa.StructArray.from_arrays(
            [ids, text_scores, round_trip, pa.array(alternatives, _ALTERNATIVES)],
            ["ids", "score", "round_trip", "alternatives"],
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to bytes. Nulls and control pieces decode to empty bytes."""
        content, bounds = from_binary_array(self._spelling_table.take(ids.flatten()))
        ends = bounds[offsets(ids.value_lengths().fill_null(0).to_numpy())].tolist()
        return [
            content[a:b].tobytes().removeprefix(self.prefix)
            for a, b in zip(ends, ends[1:])
        ]

    def _lattice(self, words: pa.Array) -> Lattice:
        return Lattice(self._trie, self._merge_order, *from_binary_array(words))

    def _best_paths(
        self, words: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each word's best segmentation, its score, and its margin over the second best."""
        batches = list(text_slices(words, _LATTICE_BYTES)) or [slice(0)]
        results = (self._lattice(words[batch]).best_paths() for batch in batches)
        pieces, counts, scores, margins = map(np.concatenate, zip(*results))
        return pa.ListArray.from_arrays(offsets(counts), pieces), scores, margins

    def _runners_up(
        self, words: pa.Array, word_ids: np.ndarray, n_best: int
    ) -> dict[int, Paths]:
        word_ids = np.unique(word_ids)
        lattice = self._lattice(words.take(word_ids))
        paths = (list(lattice.paths(i, n_best))[1:] for i in range(len(word_ids)))
        return dict(zip(word_ids.tolist(), paths))

    def _split(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words, including leading spaces, and the index of each text's first word."""
        prefixed = [text and self.prefix + text for text in texts]
        content = np.frombuffer(b"".join(prefixed), np.uint8)
        bounds = offsets([len(text) for text in prefixed])
        is_space = content == ord(" ")
        is_word_start = np.zeros(len(content) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[bounds] = True
        starts = np.flatnonzero(is_word_start)
        return to_binary_array(content, starts).dictionary_encode(), np.searchsorted(
            starts, bounds
        )


def _zipf_log_probs(scores: np.ndarray) -> np.ndarray:
    """Return Zipf log-probabilities, weighting each score by 1 / rank, highest score first."""
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())


def _find_alternatives(
    best_score: float, paths_by_span: dict[tuple[int, int], Paths], n_best: int
) -> list[tuple[float, list]]:
    """Return the 2nd to nth best combinations of per-span paths, as edits to the best path."""
    beam = [(0.0, [])]
    for span, paths in paths_by_span.items():
        candidates = [
            (loss + path_loss, [*edits, (*span, pieces)])
            for loss, edits in beam
            for path_loss, pieces in paths
        ]
        beam = sorted(beam + candidates, key=itemgetter(0))[:n_best]
    return [(best_score - loss, edits) for loss, edits in beam[1:]]


def encode_pieces(
    df: DataFrame,
    model_file: str,
    text: str = "text",
    output: str = "encoding",
    n_best: int = BEST_PATHS,
) -> DataFrame:
    """Add each full text's n-best segmentations as an `ENCODING_TYPE` struct, without a shuffle.

    `ids` and `score` describe the best segmentation; `round_trip` is true if it decodes to the input.
    `alternatives` holds the next best, up to `n_best` in total; expand one with `alternative_ids`.
    Ties prefer the longer last piece. Null or empty text has no pieces and no alternatives. Unlike
    the `sentencepiece` library, this distinguishes a literal U+2581 from a space. All rows are
    preserved, including duplicates; an existing `output` column is overwritten.

    Runtime is linear in text length. Prose takes a fraction of a second per megabyte. A megabyte
    with no spaces, or of one repeated character, takes several seconds and about 200 MB of memory.
    """
    if n_best < 1:
        raise ValueError("best_paths must be at least 1")
    model = df.sparkSession.sparkContext.broadcast(PieceModel.from_file(model_file))

    def encode(texts: list[bytes]) -> pa.Array:
        release_memory()
        return model.value.encode(texts, n_best)

    encoding = apply_text_udf(df.sparkSession, encode, ENCODING_TYPE, text, _TEXT_BYTES)
    return df.withColumn(output, encoding)


def decode_pieces(
    df: DataFrame, model_file: str, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Decode each array of piece ids to text, adding or overwriting the `output` column.

    Null decodes to an empty string, invalid UTF-8 is replaced with U+FFFD, and an
    out-of-vocabulary id raises an error.
    """
    ship_library(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(PieceModel.from_file(model_file))

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        texts = (
            content.decode(errors="replace") for content in model.value.decode(id_lists)
        )
        return pa.array(texts, pa.string())

    return df.withColumn(output, decode(quoted(ids)))


def alternative_ids(ids: Column, edits: Column) -> Column:
    """Apply an alternative's edits to the best `ids`. Each replaces `drop` ids from offset `at`."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["at"] + edit["drop"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["at"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, apply_edit)
