"""Sketches stay within their error bounds, and the distributed median is exact."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from nightshelf.operators.quantiles import exact_median
from nightshelf.plans import audits, audits_sql, responses, responses_sql
from tests.support import collect_dict, create_df, run_sql


@pytest.fixture(params=["large", "awkward"])
def tables_dir(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def near(expected, rel_tolerance):
    return pytest.approx(expected, rel=rel_tolerance, abs=3 if expected else 0)


def test_snapshot_profile(spark, tables_dir):
    _, exact = run_sql(audits_sql.EXACT_SNAPSHOT_PROFILE_SQL, tables_dir)
    actual = audits.approx_snapshot_profile(spark, tables_dir).collect()
    assert {row[:4]: row[4] for row in actual} == {
        row[:4]: near(row[4], 0.1) for row in exact
    }


def test_weekly_products(spark, tables_dir):
    _, exact = run_sql(responses_sql.EXACT_WEEKLY_PRODUCTS_SQL, tables_dir)
    actual = responses.approx_weekly_products(spark, tables_dir).collect()
    assert {row[:3]: row[3:] for row in actual} == {
        row[:3]: (near(row[3], 0.05), near(row[4], 0.05)) for row in exact
    }


def test_price_quantiles(spark, tables_dir):
    groups = {
        row[:2]: row[2] for row in run_sql(audits_sql.SORTED_PRICES_SQL, tables_dir)[1]
    }
    actual = audits.approx_price_quantiles(spark, tables_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(groups.keys())
    for row in actual:
        amounts = groups[row[:2]]
        assert (row.amounts, row.lowest, row.highest) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            rank_error = min(abs(rank - quantile * row.amounts) for rank in ranks)
            assert rank_error <= row.amounts / 100 + 1


def test_exact_median(spark):
    rng = random.Random(3)
    groups = {
        "one": [2.5],
        "far apart": [-1e9, 0.0, 1e-9, 1e12],
        "mostly equal": [1.05] * 500 + [0.5, 2.0],
        "half and half": [1.0] * 7 + [3.0] * 7,
        "one bucket": [1 + rng.random() * 1e-7 for _ in range(200)],
        None: [rng.gauss(0, 5) for _ in range(301)],
    }
    counts = [
        (name, *pair)
        for name, values in groups.items()
        for pair in Counter(values).items()
    ]
    df = create_df(
        spark, "name string, ratio double, n long", [*counts, ("one", None, 9)]
    )
    assert collect_dict(exact_median(df, ["name"], "ratio", "n"), "name", "median") == {
        name: statistics.median(values) for name, values in groups.items()
    }
