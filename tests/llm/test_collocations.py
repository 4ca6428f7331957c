import re
from collections import Counter, defaultdict
from random import Random

import pytest

from nightshelf.llm import collocations, phrase_counts
from nightshelf.llm.collocations import (
    SelectionCriteria,
    mine_collocations,
    collocation_score,
)
from tests.llm.texts import documents, make_edge_case_rows
from tests.support import collect_multiset, create_df


def reference_ranking(rows, selection):
    """Compute the expected ranking by brute force, counting and scoring every phrase."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for ngram_size in (1, 2, 3):
                phrases = zip(*(words[offset:] for offset in range(ngram_size)))
                counts["und" if lang is None else lang].update(phrases)
    ranking = Counter()
    for lang, freq in counts.items():
        candidates = {
            p
            for p, count in freq.items()
            if len(p) > 1 and count >= selection.min_count
        }
        subsumed = {
            bigram
            for trigram in candidates
            for bigram in (trigram[:-1], trigram[1:])
            if 100 * freq[trigram] >= selection.absorbing_percent * freq[bigram]
        }
        scored = []
        for phrase in candidates - subsumed:
            splits = (
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            )
            score, _, *part_counts = min(
                (10**6 * freq[phrase] ** 2 // (s[1] * s[2]), *s) for s in splits
            )
            scored.append((-score, -freq[phrase], b" ".join(phrase), *part_counts))
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        for rank, (score, count, phrase, *part_counts) in enumerate(
            sorted(scored)[: selection.top], 1
        ):
            ranking[
                lang, rank, phrase.decode(), -count, *part_counts, -score, total_words
            ] += 1
    return ranking


def generate_mixed_corpus(seed):
    """Generate texts mixing stop words with fixed phrases of varying frequency, some sharing words."""
    rng = Random(seed)
    rare_words = [f"{letter}{number}" for letter in "kÉé" for number in range(40)]
    phrases = [" ".join(rng.sample(rare_words, rng.randint(1, 4))) for _ in range(60)]
    fragments = [*phrases, "The", "the", "of", "a a a", "\t", *".,;:!?\n\v\f\r"]
    weights = [rng.randint(1, 5) for _ in phrases] + [40, 40, 40, 9, 9] + [2] * 10
    texts = (" ".join(rng.choices(fragments, weights, k=40)) for _ in range(150))
    return [(rng.choice(["en", "en", "de", "", None, "und"]), text) for text in texts]


def collect_collocations(spark, rows, selection):
    corpus_df = create_df(spark, "lang string, text string", rows).repartition(3)
    return collect_multiset(mine_collocations(corpus_df, selection=selection))


@pytest.fixture
def grown(monkeypatch):
    """Record the number of bigrams extended to trigrams in each pass."""
    bigrams_per_pass = []

    def spy_count_extensions(corpus, stems, width, at_both_ends):
        bigrams_per_pass.extend([stems.row_count] * (width == 2))
        return phrase_counts.count_extensions(corpus, stems, width, at_both_ends)

    monkeypatch.setattr(collocations, "count_extensions", spy_count_extensions)
    return bigrams_per_pass


def test_ranking_matches_brute_force_while_pruning_most_bigrams(spark, grown):
    rows = generate_mixed_corpus(1)
    all_phrases = SelectionCriteria(top=9_999, min_count=2)
    top_five = SelectionCriteria(top=5, min_count=2)
    assert collect_collocations(spark, rows, all_phrases) == reference_ranking(
        rows, all_phrases
    )
    total_bigrams = grown.pop()
    assert collect_collocations(spark, rows, top_five) == reference_ranking(
        rows, top_five
    )
    assert sum(grown) < total_bigrams / 4


def test_later_pass_finds_trigram_tied_with_score_threshold(spark, grown):
    low_score_bigrams = [f"w{n} z" for n in range(8)] * 2 + ["z"] * 99
    segments = [*low_score_bigrams, *["p q", "q"] * 2, *["a b c", "a"] * 3]
    ranking = collect_collocations(
        spark, [("en", ".".join(segments))], SelectionCriteria(top=1, min_count=2)
    )
    assert list(ranking) == [("en", 1, "a b c", 3, 6, 3, 500_000, 149)]
    assert grown == [10, 1]


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "MAX_FILTER_CELLS", 2)
    rows = generate_mixed_corpus(2)
    selection = SelectionCriteria(top=12, min_count=3, absorbing_percent=90)
    assert collect_collocations(spark, rows, selection) == reference_ranking(
        rows, selection
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**14 + 1, 9 * 10**15 - 7, 10**15 + 3),
        (7, 7, 7),
    ]
    scores_df = create_df(spark, "a long, l long, r long", counts).selectExpr(
        collocation_score("a", "l", "r")
    )
    assert collect_multiset(scores_df) == Counter(
        (10**6 * c[0] ** 2 // (c[1] * c[2]),) for c in counts
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(spark, make_edge_case_rows())
    selection = SelectionCriteria(top=300, min_count=1)
    expected = reference_ranking(
        [("extra", text) for _, text in make_edge_case_rows()], selection
    )
    assert (
        collect_multiset(
            mine_collocations(docs_df, language="a.b", selection=selection)
        )
        == expected
    )
    assert mine_collocations(docs_df.limit(0), language="a.b").collect() == []
