import re
from collections import Counter
from random import Random

import pytest

from nightshelf.llm.decontamination import (
    PositionalIndex,
    measure_contamination,
    drop_contaminated,
    build_index_rows,
)
from nightshelf.storage.scratch import materialize
from tests.llm.texts import documents, make_edge_case_rows, generate_words
from tests.support import collect_multiset, create_df

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_contaminated_words(text, item, window, slack):
    words = tokenize_words(text)
    item = tokenize_words(item)
    hit_positions = set()
    for offset in range(max(len(item) - window + 1, 1) if item else 0):
        phrase = item[offset : offset + window]
        for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
            matched = 0
            for end, word in enumerate(
                words[start : start + len(phrase) + slack], start + 1
            ):
                matched += word == phrase[matched]
                if matched == len(phrase):
                    hit_positions.update(range(start, end))
                    break
    return hit_positions


def generate_repetitive_text(rng, num_words):
    """Generate text from a tiny vocabulary so phrases repeat, overlap and cross document boundaries."""
    return "".join(rng.choice("aAbcÉé") + rng.choice(" ,_\n") for _ in range(num_words))


@pytest.mark.parametrize(("slack", "block_bytes"), [(0, 100), (2, 100), (1, 1 << 20)])
def test_search_matches_brute_force_across_segments_and_blocks(
    spark, only_shuffles, slack, block_bytes
):
    rng = Random(slack)
    texts = [generate_repetitive_text(rng, rng.randrange(60)) for _ in range(60)]
    items = [generate_repetitive_text(rng, size) for size in (0, 1, 3, 4, 5, 9, 30)] + [
        "a b unheard c a"
    ]
    index_df = build_index_rows(
        documents(spark, list(enumerate(texts))), segment_bytes=500
    )
    spans_df = PositionalIndex(materialize(index_df, "index")).search(
        create_df(spark, ITEM_SCHEMA, list(enumerate(items))), 5, slack, block_bytes
    )
    actual = Counter(
        (row.key, row.item_id, pos)
        for row in spans_df.collect()
        for pos in range(row.start, row.end)
    )
    assert actual == Counter(
        (doc_id, item_id, pos)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for pos in find_contaminated_words(text, item, 5, slack)
    )


def test_words_matching_multiple_items_are_counted_once(spark):
    words = generate_words(1, 40)
    items = [
        (10, words[:15]),
        (9, words[5:20]),
        (8, words[7:9]),
        (7, words[25:34] + ["else"]),
    ]
    benchmark_df = create_df(
        spark, ITEM_SCHEMA, [(item_id, " ".join(item)) for item_id, item in items]
    )
    result_df = measure_contamination(
        documents(spark, [(1, "; ".join(words))]), benchmark_df
    )
    assert tuple(result_df.first()) == (1, 40, 20, [8, 9, 10])


def test_single_search_counts_exact_and_near_matches_separately(spark):
    words = generate_words(1, 30)
    text = " ".join(
        [*words[:10], "between", *words[15:20], "um", "er", *words[20:25], "after"]
    )
    benchmark_df = create_df(
        spark, ITEM_SCHEMA, [(1, " ".join(words[:12])), (2, " ".join(words[15:]))]
    )
    result = measure_contamination(
        documents(spark, [(1, text)]), benchmark_df, near_slack=2
    ).first()
    assert (result.n_words, result.n_hit, result.n_near, result["items"]) == (
        24,
        10,
        22,
        [1],
    )


def test_edge_case_rows_are_evaluated_independently(spark):
    items = [
        (1, "Twice!"),
        (1, "twice"),
        (None, "key"),
        (2, None),
        (3, ""),
        (4, generate_words(0, 1)[0]),
    ]
    docs_df = documents(spark, make_edge_case_rows())
    benchmark_df = create_df(spark, ITEM_SCHEMA, items)
    actual = Counter(
        (*row[:3], *row.items)
        for row in measure_contamination(docs_df, benchmark_df).collect()
    )
    assert actual == Counter(
        [
            (0, 0, 0),
            (1, 0, 0),
            (2, 0, 0),
            (3, 1, 0),
            (4, 3, 0),
            (5, 200_000, 100, 4),
            (None, 2, 1),
        ]
        + [(None, 0, 0), (7, 1, 1, 1), (7, 1, 1, 1), (7, 1, 0)]
    )
    clean_rows = [
        row
        for row in make_edge_case_rows()
        if row[0] != 5 and row[1] not in ("twice", "no key")
    ]
    assert collect_multiset(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_multiset(documents(spark, clean_rows))


def test_persisted_index_can_be_reopened_and_searched(spark, tmp_path):
    PositionalIndex.create(
        documents(spark, [(4, "one two three")]), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    spans_df = index.search(
        create_df(spark, "item_id string, text string", [("q", "two three")])
    )
    assert collect_multiset(spans_df, "key", "item_id", "start", "end") == {
        (4, "q", 1, 3): 1
    }


def test_empty_tables_and_unknown_terms_return_no_matches(spark):
    docs_df = documents(spark, [(1, "some words")])
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, "others")])
    assert measure_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert tuple(measure_contamination(docs_df, benchmark_df.limit(0)).first()) == (
        1,
        2,
        0,
        [],
    )
    assert tuple(measure_contamination(docs_df, benchmark_df).first()) == (1, 2, 0, [])
