from collections import Counter
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from nightshelf.llm.lyndon import lyndon_array
from nightshelf.llm.plans import build_repetition_report
from nightshelf.llm.runs import RepetitionThresholds, find_runs, remove_repeats
from tests.llm.texts import documents, make_edge_case_rows
from tests.support import collect_multiset


def reference_runs(words, min_repeats=4, min_words=6):
    """Find runs by trying every period, keeping the smallest period for each span."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if words[pos] != (
                words[pos + period] if pos + period < len(words) else None
            ):
                if pos + period - start >= max(min_words, min_repeats * period):
                    periods.setdefault((start, pos + period - start), period)
                start = pos + 1
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return b" ".join(word for pos, word in enumerate(words) if pos not in dropped)


def reference_report(words):
    runs = reference_runs(words)
    start, length, period = max(
        runs, key=lambda run: run[1] / run[2], default=(None,) * 3
    )
    runs_csv = "".join(f"{run[0]},{run[1]},{run[2]}\n" for run in runs).encode()
    digests = (
        sha256(text).hexdigest() for text in (runs_csv, reference_collapse(words, runs))
    )
    return (
        len(runs),
        start,
        length,
        period,
        period and 1000 * length // period,
        *digests,
    )


def generate_nested_repeats(rng, depth):
    """Generate a word sequence with nested repetitions, some of them truncated."""
    if not depth:
        return rng.choices(["a", "A", "b", "é"], k=rng.randint(1, 3))
    parts = (
        generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
        for _ in range(rng.randint(1, 2))
    )
    return [word for part in parts for word in part[rng.randint(0, 1) :]]


def test_lyndon_array_matches_brute_force():
    def is_lyndon(word):
        return all(word < word[i:] for i in range(1, len(word)))

    for symbols in (s for size in range(8) for s in product((5, -1, 2), repeat=size)):
        suffixes = (symbols[start:] for start in range(len(symbols)))
        expected = [
            max(n for n in range(len(suffix) + 1) if is_lyndon(suffix[:n]))
            for suffix in suffixes
        ]
        assert lyndon_array(list(symbols)) == expected


@pytest.mark.parametrize("limits", [(4, 6), (3, 10), (2, 2)])
def test_runs_and_collapsed_texts_match_brute_force(limits):
    rng = Random(1)
    sequences = [
        *product("ab", repeat=10),
        *(generate_nested_repeats(rng, n % 4) for n in range(300)),
    ]
    texts = [
        rng.choice([" ", "\t\n", " \f"]).join(words).encode() for words in sequences
    ]
    for text, actual in zip(
        texts, RepetitionThresholds(*limits).findings(texts).to_pylist(), strict=True
    ):
        expected = reference_runs(text.split(), *limits)
        assert [tuple(run.values()) for run in actual["runs"]] == expected
        assert actual["collapsed"] == reference_collapse(text.split(), expected)


def test_runs_do_not_cross_text_boundaries():
    for texts in ([b"a a a", b"a a a", b"", b"a a a a a"], [b"", b" "]):
        assert RepetitionThresholds().findings(texts).field("runs").to_pylist() == [
            []
        ] * len(texts)


def test_report_selects_first_run_with_most_repeats(spark):
    rng = Random(2)
    tied_text = "x y " * 6 + "z " * 6
    texts = [
        tied_text,
        None,
        *(" ".join(generate_nested_repeats(rng, 3)) for _ in range(50)),
    ]
    expected = Counter(
        (n, *reference_report((t or "").encode().split())) for n, t in enumerate(texts)
    )
    assert (
        collect_multiset(
            build_repetition_report(documents(spark, list(enumerate(texts))))
        )
        == expected
    )
    assert reference_report(tied_text.encode().split())[:5] == (2, 0, 12, 2, 6000)


def test_find_runs_preserves_edge_case_rows_and_collapses_long_run(spark):
    df = documents(spark, make_edge_case_rows())
    result_df = find_runs(df, output="size")
    assert collect_multiset(result_df.drop("size")) == collect_multiset(df.drop("size"))
    for text, (runs, collapsed) in result_df.select("text", "size").collect():
        words = (text or "").split()
        assert runs == ([(0, 200_000, 2_000)] if len(words) > 100 else [])
        assert collapsed == " ".join(words[:2_000])
    assert find_runs(df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="twice"):
        RepetitionThresholds(min_repeats=1)


def test_trimmed_words_match_brute_force():
    rng = Random(3)
    sequences = (
        [rng.choice(" \n\t") + word for word in generate_nested_repeats(rng, n % 4)]
        for n in range(200)
    )
    texts = [b"", *("".join(words).encode() for words in sequences)]
    for text, trimmed in zip(
        texts, RepetitionThresholds().trimmed(texts).to_pylist(), strict=True
    ):
        runs = reference_runs(text.split())
        assert (trimmed is None) == (not runs)
        assert (trimmed or text).split() == reference_collapse(
            text.split(), runs
        ).split()


def test_remove_repeats_preserves_whitespace_and_rows_without_runs(spark):
    repetitive_text = "  Title\n\n" + "Buy  now\n" * 5 + "\tThe end.\n"
    cleaned_df = remove_repeats(
        documents(spark, [(9, repetitive_text), *make_edge_case_rows()])
    )
    expected_edge_cases = [
        (doc_id, text and " ".join(text.split(" ")[:2_000]))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_multiset(cleaned_df) == collect_multiset(
        documents(
            spark, [(9, "  Title\n\nBuy  now\n\tThe end.\n"), *expected_edge_cases]
        )
    )
    assert remove_repeats(cleaned_df.limit(0), text="a.b").collect() == []
