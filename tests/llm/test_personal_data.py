"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from nightshelf.llm.personal_data import (
    RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from nightshelf.llm.plans import personal_data_report
from tests.llm.texts import documents, make_edge_case_rows
from tests.support import collect_multiset, collect_dict, physical_plan

FRAGMENTS = [
    *"a@.-_+ ()1907\n😀\x01",
    *("4111 1111 1111 1111", "378282246310005", "+44 20 7946 0958"),
    *("10.0.0.1", "256", "0.", "x@y.z"),
]


def digits(span):
    return [int(char) for char in span if char.isdigit()]


def luhn(span):
    digit_sums = (
        sum(divmod(digit << pos % 2, 10))
        for pos, digit in enumerate(digits(span)[::-1])
    )
    return 14 <= len(digits(span)) <= 19 and sum(digit_sums) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 10 <= len(digits(span)) <= 15),
}


def plain_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, validator) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if validator(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **options):
    spans_df = find_personal_data(documents(spark, list(enumerate(texts))), **options)
    return [
        spans for _, spans in sorted(collect_dict(spans_df, "doc_id", "spans").items())
    ]


def test_common_pii_types_match_reference_regexes(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=size)) for size in [*range(40)] * 30 + [20_000]
    ]
    actual = collect_spans(spark, texts, recognizers=RECOGNIZERS[:4])
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(plain_spans, texts)
    )


def test_report_counts_and_hashes_common_pii_types_and_lists_all_spans(spark, tmp_path):
    rng = Random(2)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=size)) + "; SSN 078-05-1120"
        for size in range(40)
    ]
    documents(spark, [*enumerate(texts), (99, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    *rows, null_text_row = sorted(personal_data_report(spark, str(tmp_path)).collect())
    assert null_text_row[1:7] == (0, 0, 0, 0, sha256().hexdigest(), "")
    for row, text in zip(rows, texts, strict=True):
        spans = plain_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(pii_type) for pii_type in REFERENCE_RULES
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans.split(",") == [
            *serialized_spans,
            f"ssn:{len(text) - 11}:{len(text)}",
        ]


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 3, 30, 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 6, 28, 1.0)],
        "IBAN: DE88370400440532013000": [],
        "IBAN BE68 5390 0754 7034 BIC GKCCBEBB": [("iban", 5, 24, 1.0)],
        "IBAN AT61 1904 3002 3457 3201 EUR": [("iban", 5, 29, 1.0)],
        "IBAN ES9121000418450200051332 100 EUR": [("iban", 5, 29, 1.0)],
        "BE68539007547034 BE68539007547034": [
            ("iban", 0, 16, 0.8),
            ("iban", 17, 33, 0.8),
        ],
        "4111-1111-1111-1111": [("card", 0, 19, 0.7)],
        "4111-1111-1111-1111 (Visa)": [("card", 0, 19, 1.0)],
        "order 4111-1111-1111-1111": [("card", 6, 25, 0.5)],
        "discard 4111-1111-1111-1111": [("card", 8, 27, 0.7)],
        "card 4111-1111-1111-1112": [],
        "SSN 078-05-1120": [("ssn", 4, 15, 0.7)],
        "SSN 666-05-1120": [],
        "SSN" + " " * 40 + "078-05-1120": [],
        "call (202) 555-0143 or 202.555.0144, tel": [
            ("local_phone", 5, 19, 0.7),
            ("local_phone", 23, 35, 0.7),
        ],
        "call +1 202-555-0143": [("phone", 5, 20, 1.0)],
        "202-555-0143": [],
    }
    actual = collect_spans(spark, list(expected))
    assert {
        text: list(map(tuple, spans)) for text, spans in zip(expected, actual)
    } == expected


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["1 " * 500_000, "7" * 10**6, "a" * 10**6 + " @", "x@y" + ".z" * 300_000]
    texts.append("a@b.c " * 30_000)
    assert [len(spans) for spans in collect_spans(spark, texts)] == [0, 0, 0, 1, 30_000]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        "😀 a@b.org\ufeff, 10.0.0.1 é": "😀 [EMAIL]\ufeff, [IP] é",
        "root@10.0.0.1.example!": "[EMAIL]!",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "\x01+44 20 7946 0958\x02": "\x01[PHONE]\x02",
    }
    masked_df = mask_personal_data(documents(spark, list(enumerate(expected))))
    assert collect_dict(masked_df, "doc_id", "text") == dict(
        enumerate(expected.values())
    )


def test_edge_case_rows_are_unchanged_and_plans_have_no_python_udfs(spark):
    docs_df = documents(spark, make_edge_case_rows())
    spans_df = find_personal_data(docs_df.withColumn("spans", F.lit(0)))
    masked_df = mask_personal_data(docs_df)
    assert (
        collect_multiset(masked_df)
        == collect_multiset(spans_df.drop("spans"))
        == collect_multiset(docs_df)
    )
    assert set(collect_multiset(spans_df.selectExpr("size(spans)"))) == {(0,)}
    assert not re.search(
        "Python|Arrow|Pandas", physical_plan(spans_df) + physical_plan(masked_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
