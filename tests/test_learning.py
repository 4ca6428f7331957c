"""The models beat naive baselines on held-out products and never train on them."""

import math
import statistics
import zlib
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from nightshelf.learning import categories
from nightshelf.learning.categories import suggest_categories
from nightshelf.learning.risk import learn_rejection_rules, score_rejection_risk
from nightshelf.learning.weights import estimate_ship_weights
from nightshelf.model.schemas import PIM_RESPONSE, SNAPSHOT
from nightshelf.plans import predictions
from tests.support import collect_multiset, collect_dict, create_df, physical_plan

CODES = [f"P-{i}" for i in range(300)]


def is_held_out(code):
    return zlib.crc32(code.encode()) % 5 == 0


def split(rows):
    for row in rows:
        expected_split = "test" if is_held_out(row.item_code) else "train"
        assert row.split == ("unlabelled" if row.label is None else expected_split)
    return ([row for row in rows if row.split == name] for name in ("train", "test"))


def answers(spark, statuses):
    defaults = {"phase": "values", "received_at": datetime(2025, 1, 1)}
    rows = [
        defaults
        | {"response_id": response_id, "identifier": code, "status_code": status}
        for response_id, (code, status) in enumerate(statuses.items())
    ]
    return create_df(spark, PIM_RESPONSE, rows)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_category_model_beats_majority_class_baseline(spark, data_dir, size):
    train, test = split(
        predictions.category_suggestions(spark, str(data_dir / size)).collect()
    )
    ((majority_class, _),) = Counter(row.label for row in train).most_common(1)
    baseline_accuracy = statistics.mean(row.label == majority_class for row in test)
    assert (
        statistics.mean(row.label == row.predicted for row in test)
        >= baseline_accuracy + 0.35
    )


def test_pruning_skips_most_scores_without_changing_suggestions(
    spark, data_dir, monkeypatch
):
    original_scores = categories._scores
    pair_counts = []
    results = []

    def scores_spy(products, gains):
        scored_df = original_scores(products, gains)
        pair_counts.append(scored_df.count())
        return scored_df

    monkeypatch.setattr(categories, "_scores", scores_spy)
    for top_k, odds in (
        (categories.LEADING_CATEGORIES, categories.NEGLIGIBLE_ODDS),
        (99, 1e300),
    ):
        monkeypatch.setattr(categories, "LEADING_CATEGORIES", top_k)
        monkeypatch.setattr(categories, "NEGLIGIBLE_ODDS", odds)
        suggestions_df = predictions.category_suggestions(
            spark, str(data_dir / "sf0.1")
        )
        results.append(
            sorted(
                suggestions_df.select("item_code", "predicted", "confidence").collect()
            )
        )
    assert pair_counts[0] < pair_counts[1] / 2
    assert all(
        a[:2] == b[:2] and abs(a[2] - b[2]) < 0.05
        for a, b in zip(*results, strict=True)
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_weight_model_beats_median_baseline(spark, data_dir, size):
    train, test = split(
        predictions.ship_weight_estimates(spark, str(data_dir / size)).collect()
    )
    median = float(statistics.median(row.label for row in train))
    baseline_error = statistics.median(
        abs(math.log(median / float(row.label))) for row in test
    )
    error = statistics.median(
        abs(math.log(row.predicted / float(row.label))) for row in test
    )
    assert error <= 0.6 * baseline_error


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_risk_model_meets_minimum_auc(spark, data_dir, size, least):
    _, test = split(predictions.rejection_risk(spark, str(data_dir / size)).collect())
    rejected, accepted = (
        [row.risk for row in test if row.label is label] for label in (True, False)
    )
    assert (
        statistics.fmean((r > a) + (r == a) / 2 for r in rejected for a in accepted)
        >= least
    )


def test_all_edge_case_products_get_valid_predictions(spark, awkward_dir):
    categories = predictions.category_suggestions(spark, awkward_dir).collect()
    train_labels = {row.label for row in next(split(categories))}
    assert all(
        row.predicted in train_labels and 0 <= row.confidence <= 1 for row in categories
    )
    weights = predictions.ship_weight_estimates(spark, awkward_dir).collect()
    assert all(0 < row.predicted < math.inf for row in weights)
    risks = predictions.rejection_risk(spark, awkward_dir).collect()
    assert all(0 <= row.risk <= 1 for row in risks)
    assert len(categories) == len(weights) == len(risks)


def collect_predictions(spark, codes, test_label):
    """Return the outputs of all three models with every held-out product labelled `test_label`."""
    labels = {c: test_label if is_held_out(c) else i % 2 for i, c in enumerate(codes)}
    rows = [
        {
            "item_code": code,
            "header_text": ("lamp", "cable")[i % 2],
            "google_product_category": f"Root {label}",
            "ship_weight": Decimal(1 + label),
        }
        for i, (code, label) in enumerate(labels.items())
    ]
    products_df = create_df(spark, SNAPSHOT, rows)
    responses_df = answers(
        spark, {code: 422 if label else 204 for code, label in labels.items()}
    )
    # Null out ship_weight: it is the weight model's label but would be a risk model feature.
    null_weight_df = create_df(
        spark, SNAPSHOT, [row | {"ship_weight": None} for row in rows]
    )
    return (
        collect_dict(suggest_categories(products_df), "item_code", "confidence"),
        collect_dict(estimate_ship_weights(products_df), "item_code", "predicted"),
        collect_dict(
            score_rejection_risk(null_weight_df, responses_df), "item_code", "risk"
        ),
    )


def test_held_out_labels_do_not_leak_into_predictions(spark):
    for original, flipped in zip(
        collect_predictions(spark, CODES, 0), collect_predictions(spark, CODES, 1)
    ):
        assert original == pytest.approx(flipped)


def test_predictions_are_null_without_training_rows(spark):
    held_out = list(filter(is_held_out, CODES))
    assert collect_predictions(spark, held_out, 1) == (dict.fromkeys(held_out),) * 3


def test_single_training_row_yields_predictions(spark):
    codes = [
        next(code for code in CODES if is_held_out(code) is held_out)
        for held_out in (False, True)
    ]
    assert all(
        None not in result.values() for result in collect_predictions(spark, codes, 1)
    )


def test_learns_each_rule_type_from_all_products_with_responses(spark):
    defects = [
        {"title70": "x" * 71},
        {"udf_upc": "1"},
        {"product_line": "NEW"},
        {"keywords": None},
    ]
    defects.append({"standard_unit_price": Decimal("-12.50")})
    valid_row = {
        "title70": "x" * 70,
        "udf_upc": "1" * 12,
        "product_line": "OLD",
        "keywords": "k",
    }
    valid_row["standard_unit_price"] = Decimal(20)
    defect_by_code = dict(zip(CODES, defects * 15))
    products = [
        {"item_code": code} | valid_row | defect_by_code.get(code, {}) for code in CODES
    ]
    responses_df = answers(
        spark, {code: 422 if code in defect_by_code else 204 for code in CODES}
    )
    rules_df = learn_rejection_rules(create_df(spark, SNAPSHOT, products), responses_df)
    assert set(
        collect_multiset(
            rules_df, "attribute", "test", "limit", "unit", "option", "products"
        )
    ) == {
        ("Title70", "at_least", 71, "characters", None, 15),
        ("UPC", "at_most", 1, "characters", None, 15),
        ("SalePrice", "at_most", Decimal("-12.50"), "USD", None, 15),
        ("Brand", "equals", None, None, "NEW", 15),
        ("Keywords", "missing", None, None, None, 15),
    }


def test_all_300_rejected_brands_score_high_risk(spark):
    brand_ids = {f"P-{i}": i % 1_200 for i in range(24_000)}
    products = [
        {"item_code": code, "product_line": f"B{n}"} for code, n in brand_ids.items()
    ]
    responses_df = answers(
        spark, {code: 422 if n < 300 else 204 for code, n in brand_ids.items()}
    )
    risks = collect_dict(
        score_rejection_risk(create_df(spark, SNAPSHOT, products), responses_df),
        "item_code",
        "risk",
    )
    assert all(
        risk > 0.9 if brand_ids[code] < 300 else risk < 0.01
        for code, risk in risks.items()
    )


def test_classifies_hundreds_of_categories_correctly(spark):
    words = ["".join(letters) for letters in product("abcdefghi", repeat=3)]
    rows = [
        {
            "item_code": f"{word}-{i}",
            "title70": word,
            "google_product_category": f"{word}>x",
        }
        for word in words
        for i in range(9)
    ]
    suggestions_df = suggest_categories(create_df(spark, SNAPSHOT, rows))
    assert collect_multiset(suggestions_df.selectExpr("label = predicted")) == {
        (True,): len(rows)
    }


def test_scores_are_partially_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(categories, "PRODUCTS_PER_BLOCK", 7)
    train = [code for code in CODES if not is_held_out(code)][:20]
    rows = [
        {"item_code": c, "keywords": "lamp", "google_product_category": c}
        for c in train
    ]
    rows[0]["keywords"] = "lamp cable"
    rows += [{"item_code": "bare"}, {"item_code": "wired", "keywords": "cable"}]
    suggestions_df = suggest_categories(create_df(spark, SNAPSHOT, rows))
    plan_after_scoring = physical_plan(suggestions_df).partition(
        "FlatMapGroupsInArrow"
    )[0]
    assert "partial_sum" in plan_after_scoring.rpartition("Exchange")[2]

    actual = {
        row.item_code: (row.predicted, row.confidence)
        for row in suggestions_df.collect()
    }
    assert len(actual) == len(rows) and all(
        predicted in train for predicted, _ in actual.values()
    )
    assert actual["bare"] == (
        min(train),
        pytest.approx(1 / categories.LEADING_CATEGORIES),
    )
    odds = 1 + 9 * 21 / 2
    other_labels = set(sorted(train)[: categories.LEADING_CATEGORIES]) - {train[0]}
    assert actual["wired"] == (
        train[0],
        pytest.approx(odds / (odds + len(other_labels))),
    )
