"""Predict which products the PIM will reject, since its validation rules are unknown.

A PIM validates one attribute at a time: text is too long or too short, an amount is out of
range, a required value is missing, or an option is not configured. The model is therefore a table
of such rules. All candidate rules are counted in one aggregation, and those with a significantly
elevated rejection rate are kept.
"""

from pyspark.sql import DataFrame

from nightshelf.functions.sql import array_of, literal, named_struct, quoted, text_at
from nightshelf.functions.status import rejected, unanswered
from nightshelf.learning.examples import IS_TRAIN, store_examples, join_predictions
from nightshelf.model.attributes import (
    ATTRIBUTES,
    DEFAULT_MAP,
    Attribute,
    AttributeKind,
)
from nightshelf.model.phases import VALUES
from nightshelf.model.schemas import AMOUNT, KEY
from nightshelf.operators.columns import aggregate
from nightshelf.operators.dedupe import keep_first_per_key
from nightshelf.operators.documents import RowMapping
from nightshelf.operators.responses import response_sort_struct_sql
from nightshelf.storage.scratch import WorkingTable, materialize

# Attributes whose values come from an option list in the PIM.
OPTION_ATTRIBUTES = ("Brand", "COO", "ProductType", "Condition", "MainOrAccessory")

# Minimum log-likelihood ratio. About 1 in 3,000 candidate rules reaches it by chance.
_MIN_EVIDENCE = 8

_AMOUNT_KINDS = (AttributeKind.PRICE, AttributeKind.MEASURE)
_VIOLATES_LIMIT = """CASE test WHEN 'missing' THEN size IS NULL
                             WHEN 'at_least' THEN size >= bound ELSE size <= bound END"""


def learn_rejection_rules(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Infer the PIM's validation rules, with the number of labelled `products` that violate each.

    `test` is 'missing', 'equals' an `option`, or 'at_least' or 'at_most' a `limit`. A limit is a
    length in characters or an amount in the attribute's `unit`, and is always an observed value.
    Candidate limits on amounts are binned by powers of two.
    """
    code_expr = text_at("place", (attribute.code for attribute in ATTRIBUTES))
    unit_expr = text_at(
        "place", (attribute.unit or "characters" for attribute in ATTRIBUTES)
    )
    return _learn_rules(
        _build_examples(products, responses).rows.filter("label IS NOT NULL")
    ).selectExpr(
        f"{code_expr} AS attribute",
        "test",
        "value AS `limit`",
        f"IF(value IS NULL, NULL, {unit_expr}) AS unit",
        "option",
        "n AS products",
        "k AS rejected",
        "risk",
        "evidence",
    )


def score_rejection_risk(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each product's rejection `risk`, and whether it was last rejected as `label`.

    The risk is the highest among the rules the product violates, or else the baseline rejection
    rate of products that violate none.
    """
    examples = _build_examples(products, responses)
    if not examples.row_count:
        return join_predictions(examples.rows, "double(NULL) AS risk")
    rules = materialize(_learn_rules(examples.rows.filter(IS_TRAIN)), "rules")
    features = _cells(examples.rows, KEY)
    # Only these rules are broadcast: at most three per attribute, versus one 'equals' per option.
    limit_rules = rules.filter("test <> 'equals'").selectExpr(
        "place", "test", "size AS bound", "risk"
    )
    limit_violations = features.join(limit_rules.hint("broadcast"), "place").filter(
        _VIOLATES_LIMIT
    )
    option_violations = features.join(
        rules.select("place", "option", "risk"), ["place", "option"]
    )
    violations = limit_violations.select(KEY, "risk").union(
        option_violations.select(KEY, "risk")
    )
    scored = examples.rows.join(
        aggregate(violations, [KEY], worst="max(risk)"), KEY, "left"
    )
    scored = materialize(scored.drop("traits"), "judged")
    base_rate = _rejection_rate(scored.filter(f"{IS_TRAIN} AND worst IS NULL"))
    return join_predictions(scored, f"greatest(worst, {base_rate}D) AS risk")


def _build_examples(products: DataFrame, responses: DataFrame) -> WorkingTable:
    outcomes = responses.filter(
        f"phase = '{VALUES}' AND NOT {unanswered()}"
    ).selectExpr("*", f"identifier AS {KEY}", f"{rejected()} AS refused")
    labels = aggregate(
        outcomes, [KEY], label=f"max({response_sort_struct_sql('refused')}).refused"
    )
    mapping = RowMapping(DEFAULT_MAP, products.schema)

    def build_feature_struct(attribute: Attribute) -> str:
        text = mapping.text(attribute)
        amount = quoted(attribute.column)
        size = value = f"length({text})"
        if attribute.kind in _AMOUNT_KINDS:
            size = f"int(signum({amount}) * ceil(log2(1 + 100 * abs({amount}))))"
            value = amount
        option = text if attribute.code in OPTION_ATTRIBUTES else literal(None)
        value = f"CAST({value} AS {AMOUNT.simpleString()})"
        return named_struct({"size": size, "value": value, "option": option})

    features = f"{array_of(map(build_feature_struct, ATTRIBUTES))} AS traits"
    return store_examples(products.join(labels, KEY, "left"), features)


def _rejection_rate(examples: DataFrame) -> float:
    """Return the rejection rate, smoothed to lie strictly between 0 and 1."""
    return examples.selectExpr("(count_if(label) + 0.5D) / (count(*) + 1)").first()[0]


def _cells(examples: DataFrame, column: str) -> DataFrame:
    exploded = examples.selectExpr(column, "posexplode(traits) AS (place, trait)")
    return exploded.selectExpr(column, "place", "trait.*")


def _learn_rules(train: DataFrame) -> DataFrame:
    """Learn rules per attribute index `place`, each violated by `n` products, `k` of them rejected."""
    feature_stats = aggregate(
        _cells(train, "label"),
        ["place", "size", "option"],
        n="count(*)",
        k="count_if(label)",
        least="min(value)",
        most="max(value)",
    )
    feature_stats = materialize(feature_stats, "tallies")
    sum_exprs = {"n": "sum(n)", "k": "sum(k)"}

    def build_limit_rules(test: str, direction: str, value_expr: str) -> DataFrame:
        window = f"OVER (PARTITION BY place ORDER BY size {direction})"
        running_totals = (
            f"{expr} {window} AS {name}" for name, expr in sum_exprs.items()
        )
        size_stats = aggregate(
            feature_stats.filter("size IS NOT NULL"),
            ["place", "size"],
            value=value_expr,
            **sum_exprs,
        )
        return size_stats.selectExpr(
            "place", f"'{test}' AS test", "size", "value", *running_totals
        )

    single_value_rules = feature_stats.filter(
        "size IS NULL OR option IS NOT NULL"
    ).selectExpr(
        "place", "IF(size IS NULL, 'missing', 'equals') AS test", "option", "n", "k"
    )
    limit_rules = build_limit_rules("at_most", "ASC", "max(most)").union(
        build_limit_rules("at_least", "DESC", "min(least)")
    )
    base_rate = f"{_rejection_rate(train)}D"
    evidence = f"k * ln(k / n / {base_rate}) + IF(k = n, 0, (n - k) * ln((1 - k / n) / (1 - {base_rate})))"
    significant_rules = (
        limit_rules.unionByName(single_value_rules, allowMissingColumns=True)
        .filter(f"k / n > {base_rate}")
        .selectExpr("*", f"{evidence} AS evidence")
        .filter(f"evidence >= {_MIN_EVIDENCE}")
    )
    best_rules = keep_first_per_key(
        significant_rules, ["place", "test", "option"], ["evidence DESC", "size"]
    )
    return best_rules.selectExpr("*", f"(k + {base_rate}) / (n + 1) AS risk")
