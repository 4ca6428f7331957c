"""Validation of documents against the PIM's known rules before they are sent."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nightshelf.functions.sql import array_of, literal, named_struct, quoted
from nightshelf.functions.text import is_digits
from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap, AttributeKind
from nightshelf.operators.documents import extract_attribute_text_sql


@dataclass(frozen=True)
class ValidationRule:
    """A validation rule for one field, which is an attribute code or an association list name.

    `broken` takes a SQL expression for the attribute's text, or the list's array, and returns a SQL
    predicate that is true when the rule is violated.
    """

    name: str
    field: str
    broken: Callable[[str], str]


def barcode(field: str, num_digits: int) -> ValidationRule:
    """Require the attribute to be exactly `num_digits` ASCII digits."""
    return ValidationRule(
        "bad_barcode", field, lambda text: f"NOT {is_digits(text, num_digits)}"
    )


def max_length(field: str, limit: int) -> ValidationRule:
    """Require the attribute to have at most `limit` code points."""
    return ValidationRule("too_long", field, lambda text: f"length({text}) > {limit}")


def not_negative(field: str) -> ValidationRule:
    """Require the price or measure to be non-negative."""
    return ValidationRule(
        "negative_amount", field, lambda text: f"try_cast({text} AS DOUBLE) < 0"
    )


def no_empty_token(field: str) -> ValidationRule:
    """The list must not hold an empty product code."""
    return ValidationRule(
        "empty_token", field, lambda tokens: f"array_contains({tokens}, '')"
    )


DEFAULT_RULES = (
    barcode("UPC", 12),
    barcode("GTIN", 14),
    *(max_length(f"Title{limit}", limit) for limit in (70, 100, 150)),
    *(
        not_negative(attribute.code)
        for attribute in DEFAULT_MAP.of_kind(AttributeKind.PRICE, AttributeKind.MEASURE)
    ),
    *(no_empty_token(association.name) for association in DEFAULT_MAP.associations),
)


def check_documents(
    documents: DataFrame,
    rules: Sequence[ValidationRule] = DEFAULT_RULES,
    attribute_map: AttributeMap = DEFAULT_MAP,
) -> DataFrame:
    """Add a `violations` array of field, rule and data structs. Missing values pass validation."""
    attribute_exprs = {
        attribute.code: extract_attribute_text_sql(attribute)
        for attribute in attribute_map.attributes
    }
    field_exprs = attribute_exprs | {
        association.name: f"{quoted(association.name, 'associations')}.products"
        for association in attribute_map.associations
    }
    if unknown_fields := sorted({rule.field for rule in rules}.difference(field_exprs)):
        raise ValueError(f"rules name unknown fields: {', '.join(unknown_fields)}")

    def build_violation_sql(rule: ValidationRule) -> str:
        data_expr = attribute_exprs.get(rule.field, "NULL")
        violation_fields = {
            "field": literal(rule.field),
            "rule": literal(rule.name),
            "data": data_expr,
        }
        return f"IF({rule.broken(field_exprs[rule.field])}, {named_struct(violation_fields)}, NULL)"

    violations_expr = f"array_compact({array_of(map(build_violation_sql, rules))})"
    violations_schema = "ARRAY<STRUCT<field: STRING, rule: STRING, data: STRING>>"
    return documents.selectExpr(
        "*", f"CAST({violations_expr} AS {violations_schema}) AS violations"
    )
