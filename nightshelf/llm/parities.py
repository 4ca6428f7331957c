"""Bitmap filter that prunes most candidate pairs among similar texts, with no false negatives.

Each shingle flips one bit of its text's bitmap. Shared shingles cancel out, so the Hamming distance
between two bitmaps is at most the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
"Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020). A bitmap is
about a tenth of the size of its text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BITS_PER_SHINGLE = 4
_WORDS_PER_BATCH = 1 << 18


def bitmaps(hash_sets: pa.ListArray) -> pa.Array:
    """Build a bitmap per hash set. Sizes are powers of two, so bitmaps can be XOR-folded."""

    def build_bitmap(hashes: np.ndarray) -> bytes:
        num_bits = max(1 << (_BITS_PER_SHINGLE * len(hashes)).bit_length(), 64)
        return np.packbits(
            np.bincount(hashes % num_bits, minlength=num_bits) % 2
        ).tobytes()

    return pa.array(
        (build_bitmap(hashes.values.to_numpy()) for hashes in hash_sets), pa.binary()
    )


def closest_partners(
    batches: Iterator[pa.RecordBatch], percent: int, partners: int
) -> Iterator[pa.RecordBatch]:
    """Yield (`node`, `partner`, `distance`) rows for the nearest candidates across two node lists.

    The input columns `one` and `other` are lists of `node`, `group`, set `size` and `bitmap`. A
    node gets fewer than `partners` rows only if no further node from another group can match it.
    """
    for batch in batches:
        for tile_a, tile_b in zip(batch["one"], batch["other"]):
            for sources, targets in [(tile_a, tile_b), (tile_b, tile_a)][
                : 1 if tile_a == tile_b else 2
            ]:
                for left in _group_by_width(sources.values):
                    for right in _group_by_width(targets.values):
                        yield from _find_nearest_neighbors(
                            left, right, percent, partners
                        )


def _group_by_width(nodes: pa.StructArray) -> Iterator[dict[str, np.ndarray]]:
    node_bitmaps = nodes.field("bitmap").to_pylist()
    widths = np.array(list(map(len, node_bitmaps)))
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        words = np.frombuffer(b"".join(node_bitmaps[row] for row in rows), np.uint64)
        fields = {
            name: nodes.field(name).to_numpy()[rows]
            for name in ("node", "group", "size")
        }
        yield fields | {"bitmap": words.reshape(len(rows), -1)}


def _find_nearest_neighbors(
    left: dict[str, np.ndarray],
    right: dict[str, np.ndarray],
    percent: int,
    partners: int,
) -> Iterator[pa.RecordBatch]:
    width = min(side["bitmap"].shape[1] for side in (left, right))
    left_bits, right_bits = (
        np.bitwise_xor.reduce(
            side["bitmap"].reshape(len(side["node"]), -1, width), axis=1
        )
        for side in (left, right)
    )
    batch_size = max(_WORDS_PER_BATCH // right_bits.size, 1)
    for start in range(0, len(left_bits), batch_size):
        rows = slice(start, start + batch_size)
        hamming = np.bitwise_count(left_bits[rows, None] ^ right_bits).sum(
            axis=2, dtype=np.int64
        )
        sizes = left["size"][rows, None]
        distances = np.maximum(hamming, abs(sizes - right["size"]))
        is_candidate = (100 + percent) * distances <= (100 - percent) * (
            sizes + right["size"]
        )
        is_candidate &= left["group"][rows, None] != right["group"]
        masked_distances = np.where(is_candidate, distances, np.inf)
        nearest = np.argpartition(
            masked_distances, min(partners, len(right_bits)) - 1, axis=1
        )[:, :partners]
        source, neighbor_idx = np.nonzero(
            np.take_along_axis(is_candidate, nearest, axis=1)
        )
        if len(source):
            target = nearest[source, neighbor_idx]
            columns = [
                left["node"][rows][source],
                right["node"][target],
                distances[source, target],
            ]
            yield pa.record_batch(columns, ["node", "partner", "distance"])
