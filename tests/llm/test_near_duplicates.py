import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from nightshelf.llm import near_duplicates, set_sketch
from nightshelf.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from nightshelf.llm.shingles import SimilarityConfig
from nightshelf.llm.tasks import mix64
from tests.llm.texts import documents, make_edge_case_rows, generate_words
from tests.support import collect_multiset


def sketches(*sets, num_registers=200):
    hashes = mix64(np.array([element for s in sets for element in s], np.uint64))
    return set_sketch.sketch(hashes, np.array([len(s) for s in sets]), num_registers)


def brute_force_clusters(texts, width):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        num_shingles = max(len(words) - width + 1, 1) if words else 0
        shingle_sets.append(
            {tuple(words[pos : pos + width]) for pos in range(num_shingles)}
        )
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    )


def generate_near_duplicate_texts():
    """Generate variants around the threshold, a transitive chain, and texts sharing one passage."""
    rng, texts = Random(5), []
    for seed in range(3):
        for variant in range(40):
            words = generate_words(seed, 150)
            for _ in range(rng.randint(2, 5)):
                pos = rng.randrange(15) * 10
                words[pos] = f"edit{rng.randrange(2)}"
            texts.append(words)
    texts += [
        generate_words(10, 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    texts += [
        generate_words(11, 100) + generate_words(100 + n, rng.randint(10, 40))
        for n in range(60)
    ]
    return [" ".join(words) for words in texts]


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = sketches(range(3), range(2, 5_000), range(5_000), [])
    assert np.array_equal(set_sketch.merge(left, right), union)
    assert np.array_equal(set_sketch.merge(left, empty), left)


@pytest.mark.parametrize(
    ("left", "right", "shared"), [(9, 9, 8), (500, 400, 400), (900, 700, 300)]
)
def test_jaccard_estimate_is_no_worse_than_register_match_rate(left, right, shared):
    starts = range(0, 300 * 2_000, 2_000)
    left_sketches = sketches(*(range(start, start + left) for start in starts))
    right_sketches = sketches(
        *(range(s + left - shared, s + left - shared + right) for s in starts)
    )
    sizes = np.full(300, left), np.full(300, right)
    estimates = set_sketch.estimate_jaccard(
        (left_sketches > right_sketches).sum(1),
        (left_sketches < right_sketches).sum(1),
        200,
        *sizes,
    )
    exact_jaccard = shared / (left + right - shared)
    match_rates = (left_sketches == right_sketches).mean(axis=1)
    assert abs(match_rates.mean() - exact_jaccard) < 0.01
    assert np.mean((estimates - exact_jaccard) ** 2) <= 1.02 * np.mean(
        (match_rates - exact_jaccard) ** 2
    )


@pytest.mark.parametrize(("width", "tile_shingles"), [(4, 65_536), (5, 2_000)])
def test_groups_match_brute_force(spark, width, tile_shingles):
    texts = generate_near_duplicate_texts()
    docs_df = documents(spark, list(enumerate(texts)))
    groups_df = near_duplicate_groups(
        docs_df, similarity=SimilarityConfig(width), tile_shingles=tile_shingles
    )
    assert collect_multiset(groups_df) == brute_force_clusters(texts, width)


def test_tiled_comparison_alone_finds_all_edges_in_large_candidate_group(
    spark, monkeypatch
):
    def build_group_with_unrelated_pivot(search, nodes_df):
        pivot = nodes_df.filter("key = 0").first().node
        members_df = nodes_df.filter("key > 0")
        return members_df.selectExpr(
            "node", "sketch.size", "0 AS centrality", f"{pivot}L AS pivot"
        )

    monkeypatch.setattr(
        near_duplicates._NearDuplicateSearch, "_stars", build_group_with_unrelated_pivot
    )
    texts = ["like no other", *generate_near_duplicate_texts()]
    groups_df = near_duplicate_groups(
        documents(spark, list(enumerate(texts))), tile_shingles=8_000
    )
    assert collect_multiset(groups_df) == brute_force_clusters(texts, 5)


def test_templated_pages_match_brute_force_with_few_texts_shuffled_to_tiles(
    spark, monkeypatch
):
    rng, template = Random(7), generate_words(7, 300)
    texts = [
        " ".join(
            w if pos % 20 != 9 else str(rng.randrange(6))
            for pos, w in enumerate(template)
        )
        for _ in range(600)
    ]
    build_tiles = near_duplicates._NearDuplicateSearch._meetings
    shuffled_counts = Counter()

    def spy_build_tiles(members, candidates, payload_columns):
        tiles_df = build_tiles(members, candidates, payload_columns)
        shuffled_counts[payload_columns] = tiles_df.selectExpr(
            "coalesce(sum(size(one) + size(other)), 0)"
        ).first()[0]
        return tiles_df

    monkeypatch.setattr(
        near_duplicates._NearDuplicateSearch, "_meetings", staticmethod(spy_build_tiles)
    )
    docs_df = documents(spark, list(enumerate(texts)))
    groups_df = near_duplicate_groups(
        docs_df, similarity=SimilarityConfig(4), tile_shingles=3_000
    )
    assert collect_multiset(groups_df) == brute_force_clusters(texts, 4)
    assert shuffled_counts["sketch, text"] < SimilarityConfig().bands * len(texts)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark, only_shuffles):
    words = generate_words(1, 103)
    texts = [" ".join(words), " ".join(words[:83]), " ".join(words[21:])]
    texts += [
        "One\tTWO",
        " one two\n",
        "one two three",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "a a a a a",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    groups = sorted(
        near_duplicate_groups(docs_df, similarity=SimilarityConfig(4)).collect()
    )
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9, 10]


def test_edge_case_rows_are_evaluated_independently(spark):
    groups_df = near_duplicate_groups(
        documents(spark, [*make_edge_case_rows(), (9, "No key")])
    )
    assert collect_multiset(groups_df) == Counter(
        [
            (0, 0, 0, True),
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 1, 3, True),
            (4, 1, 4, True),
        ]
        + [
            (5, 2_000, 5, True),
            (None, 1, 9, False),
            (None, 0, None, False),
            (9, 1, 9, True),
        ]
        + [(7, 1, 7, True)] * 3
    )


def test_keeps_one_row_per_group_when_a_third_of_rows_are_duplicates(spark):
    duplicate_rows = [
        (100 + n, " ".join([*generate_words(1, 80), f"end{n % 50}"]))
        for n in range(300)
    ]
    unique_rows = [
        (1_000 + n, " ".join(generate_words(10 + n, 20))) for n in range(600)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, make_edge_case_rows() + duplicate_rows + unique_rows)
    )
    assert collect_multiset(deduplicated_df) == collect_multiset(
        documents(spark, [*set(make_edge_case_rows()), duplicate_rows[0], *unique_rows])
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
