"""Near-duplicate text clustering by Hamming distance between 64-bit SimHash fingerprints.

If two fingerprints differ in at most k bits, one of their k // 2 + 1 segments differs in at most
one bit. Each fingerprint is therefore indexed by every segment, both exactly and with a one-bit
wildcard. A self-join on these signatures finds candidate pairs and verifies their distance.

Identical fingerprints are deduplicated into a single node. Buckets that are still oversized are not
joined directly, but recursively split on their remaining bits until they are small enough. No
matches are lost, and the work per fingerprint is bounded independently of the data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.sql import quoted
from nightshelf.llm.joins import BloomFilterLookup, unused_name
from nightshelf.llm.span_hashes import span_hashes
from nightshelf.llm.tasks import offsets, apply_text_udf, ranges, segment_sums, utf8
from nightshelf.llm.words import WHITE_SPACE
from nightshelf.operators.columns import aggregate
from nightshelf.operators.graph import connected_components
from nightshelf.storage.scratch import WorkingTable, materialize

BITS = 64
SEED = 42
# Buckets with more fingerprints than this are split further instead of self-joined.
BUCKET_SIZE = 64

_SIGNATURE = ["fixed", "wild", "value"]
_NORMALIZATION_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE)).lower()
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


@dataclass(frozen=True)
class SimHash:
    """SimHash with `words` words per shingle and a maximum Hamming `distance` for matches."""

    words: int = 5
    distance: int = 2

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 <= self.distance <= 3:
            raise ValueError(
                "shingles have at least one word, and the distance is 0 to 3 bits"
            )

    def fingerprints(self, texts: list[bytes]) -> pa.Array:
        """Compute each text's fingerprint by bitwise majority vote of its XXH64 shingle hashes."""
        content, word_starts, word_bounds = _normalize_texts(texts)
        word_counts = np.diff(word_bounds)
        widths = np.minimum(word_counts, self.words)
        counts = word_counts - widths + (word_counts > 0)
        word_idx = ranges(word_bounds[:-1], counts)
        starts = word_starts[word_idx]
        stops = word_starts[word_idx + np.repeat(widths, counts)] - 1
        votes = _count_set_bits(
            span_hashes(content, starts, stops - starts, SEED), offsets(counts)
        )
        return pa.array(
            np.packbits(2 * votes > counts[:, None], bitorder="little").view("<i8")
        )


def _normalize_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Lowercase and concatenate all words, each followed by a space, so shingles are contiguous.

    Returns the buffer, the byte offsets of the words, and the word offsets of the texts.
    """
    content = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = content != ord(" ")
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    word_bounds = np.searchsorted(
        transitions[::2], offsets([len(text) + 1 for text in texts])
    )
    normalized = content[1:][in_word[1:] | in_word[:-1]]
    return (
        normalized.tobytes(),
        offsets(transitions[1::2] - transitions[::2] + 1),
        word_bounds,
    )


def _count_set_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count, for each text and bit position, how many of the text's hashes have that bit set.

    Each addition updates eight packed one-byte counters. Blocks are kept short to avoid overflow.
    """
    block_bounds = np.union1d(bounds, np.arange(0, len(hashes), 255))
    bit_counts = np.zeros((len(block_bounds), BITS), np.int64)
    for bit in range(8):
        sums = segment_sums(
            hashes >> np.uint64(bit) & _LOWEST_BIT_OF_EACH_BYTE, block_bounds
        )
        bit_counts[1:, bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.diff(
        bit_counts.cumsum(axis=0)[np.searchsorted(block_bounds, bounds)], axis=0
    )


def simhash_groups(
    df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    simhash: SimHash = SimHash(),
) -> DataFrame:
    """Return each row's key, hex `fingerprint`, near-duplicate `component_id` and `kept` flag.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts, and a text shorter than the shingle size produces a single shingle. Null or blank texts
    get fingerprint zero and are matched like any other. Long texts are never truncated.

    `component_id` is the smallest key in the connected component, and rows with that key are kept.
    Rows with duplicate keys are evaluated independently. A null key is never a component ID and is
    never kept. Other columns are ignored, and empty input returns no rows.
    """
    node = apply_text_udf(
        df.sparkSession, simhash.fingerprints, "long", text_col
    ).alias("node")
    # Salt the join key with the input partition ID so that duplicate texts don't cause skew.
    salt = F.spark_partition_id().alias("share")
    docs_df = materialize(
        df.select(F.col(quoted(key_col)).alias("key"), node, salt), "fingerprints"
    )
    salted = WorkingTable(
        aggregate(docs_df, ["node", "share"], key="min(key)"), "shares"
    )
    groups_df = connected_components(
        find_hamming_pairs(salted.rows.select("node"), simhash.distance)
    )
    grouped_df = salted.rows.join(groups_df, "node", "left").selectExpr(
        "node", "share", "key", "coalesce(group_id, node) AS group"
    )
    grouped = WorkingTable(grouped_df, "grouped-shares")
    labels = WorkingTable(
        aggregate(grouped.rows, ["group"], component_id="min(key)"), "names"
    )
    components_df = materialize(
        grouped.rows.join(labels.rows, "group").drop("key", "group"), "components"
    )
    for table in (salted, grouped, labels):
        table.drop()
    return docs_df.join(components_df, ["node", "share"]).selectExpr(
        f"key AS {quoted(key_col)}",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "component_id",
        "coalesce(key = component_id, false) AS kept",
    )


def drop_simhash_duplicates(
    df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    simhash: SimHash = SimHash(),
) -> DataFrame:
    """Deduplicate to the first row of each `simhash_groups` component, preserving all columns.

    Rows are ordered by key ascending with nulls last, then by the SHA-256 of the text. Rows tied on
    both are kept or dropped together. Null, empty and blank texts belong to the same group. Most
    retained rows are never shuffled, and empty input returns no rows.
    """
    key = F.col(quoted(key_col))
    digest = F.unhex(F.sha2(utf8(text_col), 256))
    sort_key = F.struct(
        key.isNull().alias("last"), key.alias("key"), digest.alias("digest")
    )
    texts_df = df.select(sort_key.alias("identity"), utf8(text_col).alias("text"))
    groups_df = simhash_groups(texts_df, "identity", "text", simhash)
    duplicates_df = groups_df.filter("NOT kept").select("identity").distinct()
    lookup = BloomFilterLookup(materialize(duplicates_df, "duplicates"), ["identity"])
    match_col = unused_name("duplicate")
    return (
        lookup.attach(df, [sort_key], match_col)
        .filter(F.col(match_col).isNull())
        .drop(match_col)
    )


def find_hamming_pairs(
    nodes_df: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Find all pairs of distinct 64-bit `node` values within Hamming distance `max_distance`.

    Pairs are returned with `src` < `dst` and may appear once per matching segment.
    """
    distinct = WorkingTable(
        nodes_df.selectExpr("node", "0L fixed", "0L wild").distinct(), "nodes"
    )
    pending_df, patterns, tables, edge_dfs = (
        distinct.rows,
        [Pattern(0, 0)],
        [distinct],
        [],
    )
    while patterns:
        signatures_df = _build_signatures(pending_df, patterns, max_distance)
        bucket_stats_df = aggregate(
            signatures_df,
            _SIGNATURE,
            size="count(*)",
            varying="bit_or(node) ^ bit_and(node)",
        ).filter("size > 1 AND varying & wild = wild")
        is_oversized = f"size > {bucket_size} AND fixed | wild <> -1 AS crowded"
        buckets = WorkingTable(
            bucket_stats_df.selectExpr(*_SIGNATURE, is_oversized), "buckets"
        )
        index = WorkingTable(signatures_df.join(buckets.rows, _SIGNATURE), "signatures")
        tables += (buckets, index)
        edge_dfs.append(_verified(index.rows.filter("NOT crowded"), max_distance))
        pending_df = index.rows.filter("crowded")
        patterns = [
            Pattern(*row)
            for row in pending_df.select("fixed", "wild").distinct().collect()
        ]
    pairs_df = materialize(reduce(DataFrame.union, edge_dfs), "links")
    for table in tables:
        table.drop()
    return pairs_df


class Pattern(NamedTuple):
    """Matches fingerprint pairs that agree on all `fixed` bits and differ on all `wild` bits.

    Both are signed 64-bit masks. There are fewer than 3,000 patterns for distance 2 and fewer than
    100,000 for distance 3, which bounds the amount of data collected and broadcast.
    """

    fixed: int
    wild: int

    def variants(self, max_distance: int) -> Iterator[Self]:
        """Yield subpatterns that together cover all this pattern's pairs within `max_distance`."""
        free_bits = [
            _bit_mask(i) for i in range(BITS) if not (self.fixed | self.wild) >> i & 1
        ]
        remaining_distance = max_distance - (self.wild % 2**BITS).bit_count()
        num_segments = remaining_distance // 2 + 1
        if len(free_bits) <= num_segments:
            yield from self._bit_by_bit(free_bits[0], remaining_distance)
            return
        for i in range(num_segments):
            segment = free_bits[
                i
                * len(free_bits)
                // num_segments : (i + 1)
                * len(free_bits)
                // num_segments
            ]
            fixed_mask = self.fixed | sum(segment)
            yield Pattern(fixed_mask, self.wild)
            # If two mismatches per earlier segment use up the distance, only exact matches remain.
            if 2 * i < remaining_distance:
                yield from (
                    Pattern(fixed_mask ^ bit, self.wild | bit) for bit in segment
                )

    def _bit_by_bit(self, bit: int, remaining_distance: int) -> Iterator[Self]:
        yield Pattern(self.fixed | bit, self.wild)
        if remaining_distance:
            yield Pattern(self.fixed, self.wild | bit)


def _bit_mask(position: int) -> int:
    return 1 << position if position < BITS - 1 else -(1 << position)


def _build_signatures(
    nodes_df: DataFrame, patterns: list[Pattern], max_distance: int
) -> DataFrame:
    """Expand each `node` to one row per pattern variant, with its fixed bits in `value`."""
    rows = [
        (*pattern, *variant)
        for pattern in patterns
        for variant in pattern.variants(max_distance)
    ]
    table = pa.table(list(zip(*rows)), ["fixed", "wild", "next_fixed", "next_wild"])
    variants_df = F.broadcast(nodes_df.sparkSession.createDataFrame(table))
    return nodes_df.join(variants_df, ["fixed", "wild"]).selectExpr(
        "node", "next_fixed AS fixed", "next_wild AS wild", "node & next_fixed AS value"
    )


def _verified(index_df: DataFrame, max_distance: int) -> DataFrame:
    src_df, dst_df = (
        index_df.selectExpr(*_SIGNATURE, f"node AS {col}") for col in ("src", "dst")
    )
    is_match = f"src < dst AND (src ^ dst) & wild = wild AND bit_count(src ^ dst) <= {max_distance}"
    return src_df.join(dst_df, _SIGNATURE).filter(is_match).select("src", "dst")
