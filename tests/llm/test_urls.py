from random import Random

import pytest

from nightshelf.llm.urls import ALLOW, BLOCK, classify_urls
from tests.support import collect_multiset, create_df

RULE_SCHEMA = "rule string, verdict string"
WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 0]
)


def brute_force_match(host, path, rules):
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=(ALLOW, None))
    return host, path, rule, verdict


@WITH_AND_WITHOUT_BROADCAST
def test_verdicts_match_brute_force(spark, max_broadcast_bytes):
    rng = Random(2)

    def generate_address(depth):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, depth)))
        return host, rng.choice(["", "/" + "".join(rng.choices("a/b", k=depth))[1:]])

    rules = [
        (*generate_address(rng.randint(2, 4)), rng.choice([ALLOW, BLOCK]))
        for _ in range(50)
    ]
    addresses = {generate_address(rng.randint(1, 7)) for _ in range(1_500)}
    classified_df = classify_urls(
        create_df(
            spark,
            "url string",
            [(f"https://{host}{path}?a/b",) for host, path in addresses],
        ),
        create_df(
            spark,
            RULE_SCHEMA,
            [(domain + prefix, verdict) for domain, prefix, verdict in rules],
        ),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert collect_multiset(classified_df.drop("url")) == {
        brute_force_match(*address, rules): 1 for address in addresses
    }


@WITH_AND_WITHOUT_BROADCAST
def test_edge_case_urls_and_rules(spark, max_broadcast_bytes):
    rules = [("org/", ALLOW), ("X.org/en/1", ALLOW), ("X.org/en/1", BLOCK)]
    rules += [(None, BLOCK), ("a", None)]
    expected = {
        None: ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        "x.org/en/1": ("", "", None, BLOCK),
        "http://x.org#/en/1": ("x.org", "", None, BLOCK),
        "HTTP://É.X.ORG/en/12://b": ("É.x.org", "/en/12://b", "X.org/en/1", BLOCK),
        "http://xx.org/en/1": ("xx.org", "/en/1", "org/", ALLOW),
        "http://x.org/EN/1"
        + "/a" * 50_000: ("x.org", "/EN/1" + "/a" * 50_000, "org/", ALLOW),
    }
    df = create_df(
        spark, "url string, domain int, rule int", [(url, 1, 2) for url in expected] * 2
    )
    classified_df = classify_urls(
        df, create_df(spark, RULE_SCHEMA, rules), "url", BLOCK, max_broadcast_bytes
    )
    actual = collect_multiset(
        classified_df, "url", "domain", "host", "path", "rule", "verdict"
    )
    assert actual == {
        (url, 1, *classification): 2 for url, classification in expected.items()
    }


def test_empty_tables(spark):
    df = create_df(spark, "url string", [("a://b",)])
    rules_df = create_df(spark, RULE_SCHEMA, [("b", BLOCK)])
    assert classify_urls(df.limit(0), rules_df).collect() == []
    assert classify_urls(df, rules_df.limit(0)).first().verdict == ALLOW


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="deny"):
        classify_urls(
            create_df(spark, "url string", []),
            create_df(spark, RULE_SCHEMA, [("org/", "deny")]),
        )
