import math
import zlib
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from nightshelf.llm.fingerprints import (
    MULTIPLIERS,
    TRIPLETS,
    add_fingerprints,
    bucket_counts,
    difference,
    digests,
    fingerprint_similarity,
)
from tests.llm.texts import documents, make_edge_case_rows, generate_words
from tests.support import collect_multiset, create_df


def reference_counts(text):
    counts, padded = [0] * 128, bytes(4) + text
    for pos in range(4, len(padded)):
        for (near_offset, far_offset), multiplier in zip(
            TRIPLETS, MULTIPLIERS.tolist()
        ):
            triplet = int.from_bytes(
                [padded[pos], padded[pos - near_offset], padded[pos - far_offset]]
            )
            hashed = (triplet + 1) * multiplier % 2**32
            counts[(hashed ^ hashed >> 15) * multiplier % 2**32 >> 25] += 1
    return counts


def unpack_digest(digest):
    digest_bytes = np.frombuffer(bytes.fromhex(digest), np.uint8)
    high_bits, low_bits = np.unpackbits(digest_bytes[4:]).astype(int).reshape(2, -1)
    return digest_bytes[:4].astype(int), 2 * high_bits + low_bits


def reference_distance(left, right):
    (checksum_diff, *header_diffs), code_diffs = (
        abs(a - b) for a, b in zip(unpack_digest(left), unpack_digest(right))
    )
    header_distance = bool(checksum_diff) + sum(
        diff if diff <= 1 else 1 + 12 * (diff - 1) for diff in header_diffs
    )
    return min(
        header_distance + sum(6 if diff == 3 else diff for diff in code_diffs), 400
    )


def test_digest_fields_match_reference_implementation():
    texts = [
        b"",
        b"a",
        b"ab" * 300,
        *(" ".join(generate_words(n, n * n)).encode() for n in range(1, 20)),
    ]
    for text, digest in zip(texts, digests(texts).to_pylist(), strict=True):
        counts = reference_counts(text)
        q1, q2, q3 = (sorted(counts)[rank] for rank in (31, 63, 95))
        ratios = [16 * quartile // max(q3, 1) for quartile in (q1, q2)]
        header, codes = map(list, unpack_digest(digest))
        assert header == [
            zlib.crc32(text) % 256,
            int(math.log(len(text) + 1, 1.3)),
            *ratios,
        ]
        assert codes == [(count > q1) + (count > q2) + (count > q3) for count in counts]


def test_bucket_counts_match_reference_across_blocks():
    texts = [
        b"",
        b"a",
        " ".join(generate_words(1, 11_000)).encode(),
        b"",
        "é".encode() * 50,
    ]
    assert bucket_counts(texts).tolist() == [reference_counts(text) for text in texts]


def test_codes_encode_bucket_count_quartiles():
    text = " ".join(generate_words(2, 3_000)).encode()
    counts = reference_counts(text)
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    _, codes = unpack_digest(digests([text])[0].as_py())
    assert codes.tolist() == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    words = generate_words(3, 600)
    replacements = generate_words(4, 600)
    edited_texts = [
        " ".join(replacements[:n] + words[n:]).encode() for n in (0, 6, 100, 600)
    ]
    fingerprints = digests(edited_texts).to_pylist()
    pairs_df = create_df(
        spark,
        "a string, b string",
        [(fingerprints[0], other) for other in fingerprints],
    )
    scores = [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] >= 0
    assert scores[1] > 0.9


def test_difference_is_bounded_symmetric_and_propagates_nulls(spark):
    texts = [
        b"",
        b"ab",
        *(
            " ".join(generate_words(seed, 40 * seed**2)).encode()
            for seed in range(1, 7)
        ),
    ]
    pairs = list(combinations(digests(texts).to_pylist(), 2))
    pairs_df = create_df(spark, "a string, b string", [*pairs, (pairs[0][0], None)])
    distances_df = pairs_df.select(
        difference(F.col("a"), F.col("b")), difference(F.col("b"), F.col("a"))
    )
    expected = [*(reference_distance(*pair) for pair in pairs), None]
    assert [tuple(row) for row in distances_df.collect()] == list(
        zip(expected, expected)
    )


def test_fingerprints_edge_case_rows_and_preserves_other_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    result_df = add_fingerprints(docs_df.withColumn("fingerprint", F.lit(0)))
    assert collect_multiset(result_df.drop("fingerprint")) == collect_multiset(docs_df)
    for row in result_df.collect():
        assert row.fingerprint == digests([(row.text or "").encode()])[0].as_py()


def test_empty_input_returns_no_rows(spark):
    assert add_fingerprints(documents(spark, [])).collect() == []
