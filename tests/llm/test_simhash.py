from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_digest

from nightshelf.llm.plans import simhash_documents
from nightshelf.llm.simhash import (
    Pattern,
    SimHash,
    find_hamming_pairs,
    drop_simhash_duplicates,
    simhash_groups,
)
from tests.llm.texts import documents, make_edge_case_rows, generate_words
from tests.support import collect_multiset, create_df


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = b"".join(xxh64_digest(b" ".join(shingle), seed=42) for shingle in shingles)
    bit_counts = (
        np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0)
    )
    return int.from_bytes(np.packbits(2 * bit_counts > len(shingles)))


def reference_groups(rows):
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    groups = {fp: fp for fp in fingerprints}
    for left, right in combinations(set(fingerprints), 2):
        if (left ^ right).bit_count() <= 2:
            groups = {
                fp: groups[left] if g == groups[right] else g
                for fp, g in groups.items()
            }
    expected = Counter()
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = (
            k
            for (k, _), fp in zip(rows, fingerprints)
            if k is not None and groups[fp] == groups[fingerprint]
        )
        min_id = min(member_ids, default=None)
        expected[
            doc_id,
            f"{fingerprint:016x}",
            min_id,
            doc_id is not None and doc_id == min_id,
        ] += 1
    return expected


def test_fingerprints_are_exact_for_any_shingle_count():
    sizes = (0, 1, 4, 256, 257, 258, 0, 513, 70_000)
    texts = [
        text
        for size in sizes
        for text in ("same " * size, " ".join(generate_words(size, size)))
    ]
    for batch in (texts, ["", " "]):
        actual = (
            SimHash(words=3).fingerprints([text.encode() for text in batch]).to_pylist()
        )
        assert [value % 2**64 for value in actual] == list(
            map(plain_fingerprint, batch)
        )


def test_sample_documents_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = reference_groups(list(zip(table["doc_id"], table["text"])))
    assert collect_multiset(simhash_documents(spark, sample_dir)) == expected


def test_transitive_duplicates_and_edge_case_rows_match_brute_force(
    spark, only_shuffles
):
    words = generate_words(1, 1_500)
    sliding_windows = [(100 + n, " ".join(words[n : n + 1_200])) for n in range(120)]
    duplicates = [(300 + n, "Two  WORDS" if n % 2 else "two\twords") for n in range(60)]
    rows = sliding_windows + duplicates + make_edge_case_rows()
    actual = collect_multiset(
        simhash_groups(documents(spark, rows), simhash=SimHash(words=3))
    )
    assert actual == reference_groups(rows)
    same_group_pairs = (
        pair for pair in combinations(actual, 2) if pair[0][2] == pair[1][2]
    )
    assert (
        max((int(a[1], 16) ^ int(b[1], 16)).bit_count() for a, b in same_group_pairs)
        > 4
    )
    assert simhash_groups(documents(spark, [])).collect() == []


def test_deduplication_keeps_first_row_per_group_with_all_columns(spark):
    words = generate_words(2, 1_230)
    sliding_windows = [(100 + n, " ".join(words[n : n + 1_200])) for n in range(30)]
    canonical_ids = {
        doc_id
        for doc_id, _, _, is_canonical in reference_groups(sliding_windows)
        if is_canonical
    }
    assert len(canonical_ids) < len(sliding_windows)
    duplicates = [(8, "TWICE"), (None, "twice"), (1, ""), (2, " \n"), (None, None)]
    rows = [*sliding_windows, *make_edge_case_rows(), *duplicates]
    expected = [row for row in make_edge_case_rows() if row not in duplicates]
    expected += [row for row in sliding_windows if row[0] in canonical_ids]
    deduplicated_df = drop_simhash_duplicates(
        documents(spark, rows), simhash=SimHash(words=3)
    )
    assert collect_multiset(deduplicated_df) == collect_multiset(
        documents(spark, expected)
    )
    assert drop_simhash_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "distance, bucket_size", [(0, 64), (1, 64), (2, 999), (2, 2), (3, 30)]
)
def test_finds_all_hamming_pairs_including_in_split_buckets(
    spark, distance, bucket_size
):
    rng = Random(distance)
    base_hash = rng.getrandbits(64)
    dense_flips = (
        rng.sample([0, 1, 2, 3, 17, 31, 32, 40, 62, 63], n % 7) for n in range(400)
    )
    sparse_flips = (rng.sample(range(64), n % 4) for n in range(300))
    hashes = {
        base_hash ^ sum(1 << bit for bit in flips)
        for flips in (*dense_flips, *sparse_flips)
    }
    signed_hashes = sorted(np.array(list(hashes), np.uint64).view(np.int64).tolist())
    pairs = combinations(signed_hashes, 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    nodes_df = create_df(spark, "node long", [(value,) for value in signed_hashes * 2])
    assert (
        set(collect_multiset(find_hamming_pairs(nodes_df, distance, bucket_size)))
        == expected
    )


@pytest.mark.parametrize("distance, most", [(2, 3_000), (3, 100_000)])
def test_bucket_splitting_generates_bounded_number_of_patterns(distance, most):
    patterns = [Pattern(0, 0)]
    for pattern in patterns:
        if pattern.fixed | pattern.wild != -1:
            patterns.extend(pattern.variants(distance))
        assert len(patterns) < most
