"""Task-local steps of near-duplicate detection based on word shingles.

Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
size produces a single shingle, and a text with no words produces none. Sketches only select
candidate pairs; matches are verified on the actual words, never on hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain
from math import sqrt

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from nightshelf.llm import set_sketch
from nightshelf.llm.tasks import offsets, ranges, mix64, text_slices

MANY_GROUPS = -1

_COMBINED_BYTES = 4 << 20
# Skip verification if the Jaccard estimate is over this many standard errors below the threshold.
_ESTIMATE_MARGIN = 6
_FILLER = b" "


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings for near-duplicate detection.

    Two texts match if their shingle sets, with `words` words per shingle, have a Jaccard similarity
    of at least `percent` percent. A pair at threshold t misses every band with probability
    (1 - t ** band_width) ** bands, or one in eight million with the defaults. Lower thresholds
    require narrower bands.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    band_width: int = 5

    @property
    def registers(self) -> int:
        """Number of registers per sketch."""
        return self.bands * self.band_width

    def hashed_shingles(self, texts: list[bytes]) -> pa.ListArray:
        """Return the 64-bit hashes of each text's distinct shingles."""
        tokenized = [self._words(text) for text in texts]
        bounds = offsets([len(words) for words in tokenized])
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, chain(*tokenized)), np.uint64, bounds[-1]
        )
        counts = np.maximum(np.diff(bounds) - self.words + 1, 0)
        starts = ranges(bounds[:-1], counts)
        shingles = word_hashes[starts]
        for i in range(1, self.words):
            shingles = mix64(shingles) + word_hashes[starts + i]
        bounds = offsets(counts)
        for start, stop in zip(bounds, bounds[1:]):
            shingles[start:stop].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[bounds[:-1][counts > 0]] = True
        return pa.ListArray.from_arrays(
            offsets(is_first)[bounds], shingles[is_first].view(np.int64)
        )

    def sketches(self, texts: list[bytes]) -> pa.StructArray:
        """Return the cardinality (`size`) and sketch `registers` of each text's shingle set."""
        sets = self.hashed_shingles(texts)
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        registers = set_sketch.sketch(
            sets.values.to_numpy().view(np.uint64), sizes, self.registers
        )
        return pa.StructArray.from_arrays(
            [sizes, list(map(bytes, registers))], ["size", "registers"]
        )

    def shingle_owners(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each `text` into one row per hashed `shingle`, with its `node` and `group`.

        A shingle found in multiple groups within a chunk is collapsed to a single row with group
        `MANY_GROUPS`.
        """
        for batch in batches:
            for chunk in text_slices(batch["text"], _COMBINED_BYTES):
                sets = self.hashed_shingles(batch["text"][chunk].to_pylist())
                hashes, rows = (
                    sets.values.to_numpy(),
                    sets.value_parent_indices().to_numpy(),
                )
                nodes, groups = (
                    batch[name][chunk].to_numpy()[rows] for name in ("node", "group")
                )
                _, first_idx, inverse = np.unique(
                    hashes, return_index=True, return_inverse=True
                )
                is_multi_group = (
                    np.bincount(inverse, groups != groups[first_idx][inverse]) > 0
                )
                groups[first_idx[is_multi_group]] = MANY_GROUPS
                postings = pa.record_batch(
                    {"shingle": hashes, "node": nodes, "group": groups}
                )
                yield postings.filter(
                    ~is_multi_group[inverse] | (groups == MANY_GROUPS)
                )

    def linked_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs and yield the matches as edges.

        The `one` and `other` columns are structs with `node`, `sketch` and `text` fields.
        """
        get_shingles = lru_cache(4)(self._shingles)
        for batch in batches:
            left, right = batch["one"], batch["other"]
            edges = []
            for i in np.flatnonzero(
                self._plausible(*self._unpack(left), *self._unpack(right))
            ):
                left_set, right_set = (
                    get_shingles(side[i]["text"].as_py()) for side in (left, right)
                )
                if self._is_link(
                    len(left_set & right_set), len(left_set) + len(right_set)
                ):
                    edges.append((left[i]["node"].as_py(), right[i]["node"].as_py()))
            yield _links_to_record_batch(edges)

    def spanning_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the edges of a spanning forest over the matching groups in each row.

        `one` and `other` are lists of node structs as in `linked_pairs`, plus a `group` field.
        """
        for batch in batches:
            block_pairs = zip(batch["one"], batch["other"])
            yield _links_to_record_batch(
                [
                    edge
                    for a, b in block_pairs
                    for edge in self._span(a.values, b.values)
                ]
            )

    def _span(
        self, left: pa.StructArray, right: pa.StructArray
    ) -> Iterator[tuple[int, int]]:
        members = pa.concat_arrays([left, right])
        nodes, groups = (
            members.field(name).to_numpy().copy() for name in ("node", "group")
        )
        groups_differ = groups[: len(left), None] != groups[len(left) :]
        src, dst = np.nonzero(
            np.triu(groups_differ) if left.equals(right) else groups_differ
        )
        dst += len(left)
        registers, sizes = self._unpack(members)
        is_candidate = self._plausible(
            registers[src], sizes[src], registers[dst], sizes[dst]
        )
        shingle_ids: dict[tuple[bytes, ...], int] = {}

        @cache
        def get_bitset(member_idx: int) -> tuple[int, int]:
            """Return a member's shingles as a bitset, along with the shingle count."""
            shingles = self._shingles(members[member_idx]["text"].as_py())
            bits = np.bincount(
                [shingle_ids.setdefault(s, len(shingle_ids)) for s in shingles]
            )
            return int.from_bytes(np.packbits(bits, bitorder="little"), "little"), len(
                shingles
            )

        for i, j in zip(src[is_candidate].tolist(), dst[is_candidate].tolist()):
            if groups[i] != groups[j]:
                (left_bits, left_size), (right_bits, right_size) = get_bitset(
                    i
                ), get_bitset(j)
                if self._is_link(
                    (left_bits & right_bits).bit_count(), left_size + right_size
                ):
                    groups[groups == groups[j]] = groups[i]
                    yield nodes[i], nodes[j]

    def _is_link(self, intersection_size: int, total_size: int) -> bool:
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def _words(self, text: bytes) -> list[bytes]:
        words = text.lower().split()
        return words and words + [_FILLER] * (self.words - len(words))

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = self._words(text)
        return set(zip(*(words[i:] for i in range(self.words))))

    def _unpack(self, nodes: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        sketches = nodes.field("sketch")
        registers = np.frombuffer(
            b"".join(sketches.field("registers").to_pylist()), np.uint16
        )
        return registers.reshape(-1, self.registers), sketches.field("size").to_numpy()

    def _plausible(
        self,
        left: np.ndarray,
        left_size: np.ndarray,
        right: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        threshold = self.percent / 100
        std_error = sqrt(threshold * (1 - threshold) / self.registers)
        num_greater = (left > right).sum(axis=1)
        num_less = (left < right).sum(axis=1)
        estimate = set_sketch.estimate_jaccard(
            num_greater, num_less, self.registers, left_size, right_size
        )
        min_size = np.minimum(left_size, right_size)
        max_size = np.maximum(left_size, right_size)
        is_candidate = estimate >= threshold - max(
            _ESTIMATE_MARGIN * std_error, 1 / self.registers
        )
        return is_candidate & (100 * min_size >= self.percent * max_size)


def _links_to_record_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["src", "dst"]
    )
