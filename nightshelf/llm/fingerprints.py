"""Locality-sensitive digests of full texts, based on Oliver, Cheng and Chen, "TLSH" (2013).

Byte triplets from a sliding window are hashed into buckets and counted. A digest records the
quartile of each bucket's count, so an edit shifts only a few buckets to an adjacent quartile. The
hash functions are specific to this module, so digests are not compatible with other tools.

A digest is 72 hexadecimal digits: one byte each for a checksum, the logarithm of the length and
two quartile ratios, followed by the high bits and the low bits of the 128 bucket codes.
"""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightshelf.llm.tasks import offsets, apply_text_udf, mix64

BUCKETS = 128
WINDOW = 5
# Unrelated texts score about 100 or more. Distances above this cap carry no extra information.
MAX_DIFFERENCE = 400

# Each triplet is the last byte of the window plus two earlier bytes at these backward offsets.
TRIPLETS = tuple(combinations(range(1, WINDOW), 2))
MULTIPLIERS = (
    mix64(np.arange(1, len(TRIPLETS) + 1, dtype=np.uint64)).astype(np.uint32) | 1
)

_HEADER_BYTES = 4
_PLANE_BYTES = BUCKETS // 8
_LENGTH_STEP = 1.3
_BLOCK_BYTES = 1 << 16


def add_fingerprints(
    df: DataFrame, text: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add a digest of each row's full text, without a shuffle.

    Texts of any length get a digest, and identical texts get identical digests. Null is treated as
    empty text. All rows are preserved, including duplicates. An existing `output` is replaced.
    """
    return df.withColumn(
        output, apply_text_udf(df.sparkSession, digests, "string", text)
    )


def digests(texts: list[bytes]) -> pa.Array:
    """Compute each text's digest. A count equal to a quartile boundary gets the lower code."""
    counts = bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    fields = (
        [zlib.crc32(text) & 0xFF for text in texts],
        np.log1p([len(text) for text in texts]) // np.log(_LENGTH_STEP),
        16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
        np.packbits(codes >> 1, axis=1),
        np.packbits(codes & 1, axis=1),
    )
    return pa.array(
        [row.tobytes().hex() for row in np.column_stack(fields).astype(np.uint8)]
    )


def bucket_counts(texts: list[bytes]) -> np.ndarray:
    """Count each text's triplets per bucket, zero-padding its start so every byte ends a window."""
    padding = WINDOW - 1
    content = np.frombuffer(bytes(padding).join([b"", *texts]), np.uint8)
    # Padding and text runs alternate. Both are counted, and the padding rows are dropped on return.
    bounds = offsets([size for text in texts for size in (padding, len(text))])
    counts = np.zeros((2 * len(texts), BUCKETS), np.int64)
    for start in range(padding, len(content), _BLOCK_BYTES):
        stop = min(start + _BLOCK_BYTES, len(content))
        first_run, last_run = np.searchsorted(bounds, (start, stop - 1), "right") - 1
        counts_view = counts[first_run : last_run + 1].reshape(-1)
        run_sizes = np.diff(bounds[first_run : last_run + 2].clip(start, stop))
        row_starts = np.repeat(np.arange(0, len(counts_view), BUCKETS), run_sizes)
        block = content[start - padding : stop].astype(np.uint32)
        for (near_lag, far_lag), multiplier in zip(TRIPLETS, MULTIPLIERS):
            triplets = (
                block[padding:] << 16 | block[padding - near_lag : -near_lag] << 8
            )
            hashes = ((triplets | block[padding - far_lag : -far_lag]) + 1) * multiplier
            buckets = (
                (hashes ^ hashes >> 15) * multiplier // np.uint32(2**32 // BUCKETS)
            )
            counts_view += np.bincount(row_starts + buckets, minlength=len(counts_view))
    return counts[1::2]


def difference(left: Column, right: Column) -> Column:
    """Return the digest distance, from 0 (identical) to `MAX_DIFFERENCE`; null if either is null.

    Each bucket adds the absolute difference of its codes, or 6 if they are opposite extremes. The
    length and ratio fields add 1 for the first unit of difference and 12 for each additional unit.
    """
    checksum_diff, *diffs = (
        F.abs(_read_digest_field(left, i, 1) - _read_digest_field(right, i, 1))
        for i in range(4)
    )
    header_score = (checksum_diff > 0).cast("long") + sum(
        F.greatest(d, 12 * d - 11) for d in diffs
    )

    def add_bucket_distances(acc: Column, offset: Column) -> Column:
        high = _read_digest_field(left, offset, 4)
        low = _read_digest_field(left, offset + _PLANE_BYTES, 4)
        high_differs = high.bitwiseXOR(_read_digest_field(right, offset, 4))
        low_differs = low.bitwiseXOR(
            _read_digest_field(right, offset + _PLANE_BYTES, 4)
        )
        differs_by_two = high_differs.bitwiseAND(F.bitwise_not(low_differs))
        is_extreme = F.bitwise_not(high.bitwiseXOR(low))
        is_opposite = high_differs.bitwiseAND(low_differs).bitwiseAND(is_extreme)
        penalty = 2 * F.bit_count(differs_by_two) + 5 * F.bit_count(is_opposite)
        return acc + F.bit_count(low_differs) + penalty

    word_offsets = F.lit(list(range(_HEADER_BYTES, _HEADER_BYTES + _PLANE_BYTES, 4)))
    score = F.least(
        F.aggregate(word_offsets, header_score, add_bucket_distances),
        F.lit(MAX_DIFFERENCE),
    )
    return F.when(left.isNotNull() & right.isNotNull(), score)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Convert `difference` to a similarity between 0 and 1, where 1 means identical digests."""
    return (MAX_DIFFERENCE - difference(left, right)) / MAX_DIFFERENCE


def _read_digest_field(digest: Column, offset: Column | int, size: int) -> Column:
    return F.conv(F.substring(digest, 2 * offset + 1, 2 * size), 16, 10).cast("long")
