from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nightshelf.llm.plans import BYTE_TOKENIZER, get_tokenizer_path
from nightshelf.llm.token_counts import add_token_counts, count_tokens, prefix_scan
from nightshelf.llm.transducer import CountingTransducer
from tests.llm.texts import documents, make_edge_case_rows
from tests.support import collect_multiset

FRAGMENTS = [
    *" \n\t'lrevsa1!<|>é梦😀\u00a0\u3000\x85\x1c\0²",
    *(
        "  ",
        "'s",
        "'re",
        "'ll",
        " the",
        "23",
        "<|endoftext|>",
        "<|end",
        "-" * 7,
        "aaaa",
        "tion",
    ),
]


@pytest.fixture(scope="module")
def transducer():
    return CountingTransducer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    ("chunk_bytes", "window_bytes"), [(1, 512), (9, 900), (128, 1 << 20)]
)
def test_counts_match_reference_regardless_of_chunk_boundaries(
    transducer, chunk_bytes, window_bytes
):
    rng = Random(chunk_bytes)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1_000)]
    counts = count_tokens(
        transducer, [text.encode() for text in texts], chunk_bytes, window_bytes
    )
    assert counts.tolist() == reference_token_counts(texts)


def test_counts_are_exact_for_alignment_sensitive_repetitions(transducer):
    texts = [
        "x" + "a" * 5_001,
        "ab " + "-" * 9_999,
        " " * 3_000 + "x",
        "=-" * 3_000,
        "\n" * 999,
    ]
    assert count_tokens(
        transducer, [t.encode() for t in texts]
    ).tolist() == reference_token_counts(texts)


@pytest.mark.parametrize("rows", [1, 2, 7, 64])
def test_prefix_scan_matches_sequential_composition(rows):
    exit_states, counts = np.random.default_rng(rows).integers(0, 5, (2, rows, 5))
    scanned_states, scanned_counts = prefix_scan(exit_states, counts)
    states, totals = np.arange(5), 0
    for row in range(rows):
        states, totals = exit_states[row, states], totals + counts[row, states]
        assert np.array_equal(
            [scanned_states[row], scanned_counts[row]], [states, totals]
        )


def test_counts_edge_case_rows_when_transition_table_is_always_trimmed(spark):
    df = documents(spark, make_edge_case_rows())
    clashing_df = df.withColumn("n_tokens", F.lit("old"))
    result_df = add_token_counts(
        clashing_df, get_tokenizer_path(BYTE_TOKENIZER), max_transitions=0
    )
    assert collect_multiset(result_df.drop("n_tokens")) == collect_multiset(df)
    rows = result_df.collect()
    assert [row.n_tokens for row in rows] == reference_token_counts(
        row.text or "" for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        add_token_counts(
            documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CountingTransducer.from_file(get_tokenizer_path("word_bpe_49k.json"))
