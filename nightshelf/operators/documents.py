"""Map snapshot rows to PIM documents using only projections, with no shuffles or UDFs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from nightshelf.functions.product import (
    enabled_flag,
    split_list,
    product_link,
    yes_no_to_boolean,
)
from nightshelf.functions.sql import (
    array_of,
    literal,
    lookup,
    named_struct,
    quoted,
    struct_of,
)
from nightshelf.functions.text import as_text, blank_to_null
from nightshelf.model.attributes import (
    DEFAULT_MAP,
    Association,
    Attribute,
    AttributeMap,
    AttributeKind,
)
from nightshelf.model.phases import ASSOCIATIONS, PHASES, VALUES, WHOLE_DOCUMENT
from nightshelf.model.schemas import TEXT
from nightshelf.operators.columns import melt

# The fields of each payload type, in serialization order.
PAYLOAD_FIELDS = {
    VALUES: ("identifier", "enabled", "values"),
    ASSOCIATIONS: ("identifier", "associations"),
    WHOLE_DOCUMENT: ("identifier", "enabled", "values", "associations"),
}


class RowMapping:
    """Builds the SQL expressions that map rows of a given schema to document fields.

    If `parent` is given, source columns are read from the struct column of that name.
    """

    def __init__(
        self, attribute_map: AttributeMap, schema: StructType, parent: str | None = None
    ) -> None:
        key_outside_struct = [attribute_map.key_column] if parent else []
        attribute_map.check_columns(schema.names + key_outside_struct)
        self._map = attribute_map
        self._schema = schema
        self._parent = parent
        self.identifier = quoted(attribute_map.key_column)
        self.enabled = enabled_flag(quoted(attribute_map.inactive_column, parent))

    def value(self, attribute: Attribute) -> str:
        """Return SQL for an attribute value: boolean for flags, else string; null if missing."""
        source_column = quoted(attribute.column, self._parent)
        if attribute.kind is AttributeKind.FLAG:
            return yes_no_to_boolean(source_column)
        if attribute.is_link:
            return product_link(
                source_column,
                quoted(self._map.item_pages_column, self._parent),
                self.identifier,
                base=self._map.link_base,
                suffix=self._map.link_suffix,
            )
        data_type = self._schema[attribute.column].dataType
        if data_type == TEXT:
            return blank_to_null(source_column, self._map.blank_texts)
        return as_text(source_column, data_type)

    def text(self, attribute: Attribute) -> str:
        """Like `value`, but cast flags to the strings 'true' and 'false'."""
        value_expr = self.value(attribute)
        return (
            f"CAST({value_expr} AS STRING)"
            if attribute.kind is AttributeKind.FLAG
            else value_expr
        )

    def texts(self) -> str:
        """Return SQL for an array of all attribute values as strings, in attribute map order."""
        return array_of(map(self.text, self._map.attributes))

    def tokens(self, association: Association) -> str:
        """Return SQL that splits an association list into a non-null array of entries."""
        return split_list(
            quoted(association.column, self._parent), self._map.blank_texts
        )

    def lists(self) -> str:
        """Return SQL for the document's `associations` struct."""
        association_exprs = {
            a.name: named_struct({"products": self.tokens(a)})
            for a in self._map.associations
        }
        return named_struct(association_exprs)


def attribute_values(
    df: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Return one row per product and non-null attribute, with its kind, string value and unit."""
    mapping = RowMapping(attribute_map, df.schema)
    attributes = attribute_map.attributes
    wide_df = df.selectExpr(
        f"{mapping.identifier} AS identifier",
        *(f"{mapping.text(a)} AS {quoted(a.code)}" for a in attributes),
    )
    long_df = wide_df.unpivot("identifier", None, "attribute", "data").filter(
        "data IS NOT NULL"
    )
    return long_df.selectExpr(
        "identifier",
        "attribute",
        f"{lookup('attribute', {a.code: a.kind for a in attributes})} AS kind",
        "data",
        f"{lookup('attribute', {a.code: a.unit for a in attributes})} AS unit",
    )


def build_documents(
    df: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP, carry: Sequence[str] = ()
) -> DataFrame:
    """Build one nested document per row: `identifier`, `enabled`, `values` and `associations`.

    `values` has one field per attribute, null where the product has no value. Columns listed
    in `carry` are passed through.
    """
    mapping = RowMapping(attribute_map, df.schema)
    value_exprs = {
        a.code: wrap_value_sql(a, mapping.value(a)) for a in attribute_map.attributes
    }
    return df.selectExpr(
        f"{mapping.identifier} AS identifier",
        f"{mapping.enabled} AS enabled",
        f"{named_struct(value_exprs)} AS `values`",
        f"{mapping.lists()} AS associations",
        *map(quoted, carry),
    )


def wrap_value_sql(
    attribute: Attribute, value_expr: str, include_condition: str | None = None
) -> str:
    """Return SQL that wraps a non-null value as [{"data": ..., "locale": null, "scope": null}].

    If given, `include_condition` replaces the null check, and a missing value yields null data.

    The envelope is a map because `to_json` keeps a map's null values while it drops a struct's
    null fields: one call writes the explicit nulls and omits the missing attributes.
    """
    data_expr = value_expr
    if attribute.kind is AttributeKind.PRICE:
        data_expr = array_of(
            [named_struct({"amount": value_expr, "currency": literal(attribute.unit)})]
        )
    elif attribute.kind is AttributeKind.MEASURE:
        data_expr = named_struct(
            {"amount": value_expr, "unit": literal(attribute.unit)}
        )
    if include_condition:
        data_expr = f"IF({value_expr} IS NULL, NULL, {data_expr})"
    envelope_expr = f"array(map('data', {data_expr}, 'locale', NULL, 'scope', NULL))"
    return (
        f"IF({include_condition or f'{value_expr} IS NOT NULL'}, {envelope_expr}, NULL)"
    )


def extract_attribute_text_sql(attribute: Attribute) -> str:
    """Return SQL that extracts an attribute value from a document as a string."""
    amount_path = {
        AttributeKind.PRICE: "[0].amount",
        AttributeKind.MEASURE: ".amount",
    }.get(attribute.kind, "")
    return f"CAST({quoted(attribute.code, '`values`')}[0].data{amount_path} AS STRING)"


def attribute_count(attribute_map: AttributeMap = DEFAULT_MAP) -> str:
    """Return SQL that counts a document's non-null attributes."""
    null_checks = (
        f"{quoted(a.code, '`values`')} IS NULL" for a in attribute_map.attributes
    )
    return f"size(array_remove({array_of(null_checks)}, true))"


def payload_json_sql(phase: str = WHOLE_DOCUMENT) -> str:
    """Return SQL that serializes a whole document, or one phase's fields, as compact JSON."""
    return (
        f"to_json({struct_of(PAYLOAD_FIELDS[phase])}, map('ignoreNullFields', 'true'))"
    )


def split_payload_phases(documents: DataFrame) -> DataFrame:
    """Split each document into two rows, one per `phase`, each with its JSON `payload`."""
    payload_exprs = {phase: payload_json_sql(phase) for phase in PHASES}
    return melt(documents, ["identifier"], payload_exprs, "phase", "payload")


def flatten_measures(
    df: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Return measures in the PIM's flat layout, with `CODE` and `CODE-unit` columns for each."""
    columns = [f"{quoted(attribute_map.key_column)} AS identifier"]
    for measure in attribute_map.of_kind(AttributeKind.MEASURE):
        amount_expr = quoted(measure.column)
        unit_expr = f"IF({amount_expr} IS NULL, NULL, {literal(measure.unit)})"
        columns.append(f"{amount_expr} AS {quoted(measure.code)}")
        columns.append(f"{unit_expr} AS {quoted(measure.code + '-unit')}")
    return df.selectExpr(*columns)
