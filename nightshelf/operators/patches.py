"""Patch documents for partial product updates, as opposed to the nightly sync's full documents.

They use the same schema as `build_documents`. Null sections are not sent, and an attribute with
null data clears the existing value in the PIM.
"""

from pyspark.sql import DataFrame

from nightshelf.functions.sql import array_of, literal, lookup, named_struct, quoted
from nightshelf.functions.status import accepted
from nightshelf.model.attributes import DEFAULT_MAP, Attribute, AttributeMap
from nightshelf.operators.catalog import (
    detect_catalog_drift,
    pack_values_sql,
    unpack_values_sql,
)
from nightshelf.operators.columns import aggregate
from nightshelf.operators.documents import (
    RowMapping,
    wrap_value_sql,
    extract_attribute_text_sql,
)
from nightshelf.operators.skew import with_shuffle_join_hint

# Rollback actions, keyed by the change type that returns a product to the earlier snapshot.
ROLLBACK_ACTIONS = {"insert": "restore", "update": "revert", "delete": "disable"}

_ATTRIBUTE_CHANGE_TYPES = ("added", "changed", "cleared")


def find_required_repairs(
    current: DataFrame, catalog: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Return the current products that are missing from the catalog or differ from it.

    Each `identifier` has `is_new`, `needs_values`, `needs_associations` and the codes of its
    `drifted` attributes. Association lists are compared as sets. Pass materialized inputs.
    """
    mapping = RowMapping(attribute_map, current.schema)
    mismatches = detect_catalog_drift(current, catalog, attribute_map).filter(
        "problem <> 'only_in_pim'"
    )
    drift = aggregate(mismatches, ["identifier"], drifted="collect_list(attribute)")

    def sets_differ_sql(expected: str, actual: str) -> str:
        actual = f"array_compact(coalesce({actual}, array()))"
        return f"size(array_union({expected}, {actual})) > size(array_intersect({expected}, {actual}))"

    associations_differ_sql = " OR ".join(
        sets_differ_sql(
            f"{quoted(a.name, 'wanted')}.products",
            quoted(a.catalog_field, "associations"),
        )
        for a in attribute_map.associations
    )
    return (
        current.selectExpr(
            f"{mapping.identifier} AS identifier", f"{mapping.lists()} AS wanted"
        )
        .join(catalog, "identifier", "left")
        .join(with_shuffle_join_hint(drift), "identifier", "left")
        .selectExpr(
            "identifier",
            "enabled IS NULL AS is_new",
            "drifted IS NOT NULL AS needs_values",
            f"enabled IS NULL OR {associations_differ_sql} AS needs_associations",
            "drifted",
        )
        .filter("needs_values OR needs_associations")
    )


def build_repair_documents(
    current: DataFrame, repairs: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Build documents for the output of `find_required_repairs`.

    New products get a full document, and existing products get only the fields that have drifted.
    """
    mapping = RowMapping(attribute_map, current.schema)

    def attribute_patch_sql(attribute: Attribute) -> str:
        value_sql = mapping.value(attribute)
        code_sql = literal(attribute.code)
        should_send_sql = (
            f"IF(is_new, {value_sql} IS NOT NULL, array_contains(drifted, {code_sql}))"
        )
        return wrap_value_sql(attribute, value_sql, should_send_sql)

    values_sql = named_struct(
        {a.code: attribute_patch_sql(a) for a in attribute_map.attributes}
    )
    products = current.selectExpr("*", f"{mapping.identifier} AS identifier")
    return products.join(with_shuffle_join_hint(repairs), "identifier").selectExpr(
        "identifier",
        f"IF(needs_values, {mapping.enabled}, NULL) AS enabled",
        f"IF(needs_values, {values_sql}, NULL) AS `values`",
        f"IF(needs_associations, {mapping.lists()}, NULL) AS associations",
    )


def accepted_parts(
    documents: DataFrame, outcomes: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Return the document sections that the PIM accepted, in the catalog schema.

    `outcomes` is the output of `get_product_outcomes`.
    """

    def catalog_entry_sql(attribute: Attribute) -> str:
        code_sql = literal(attribute.code)
        unit_sql = literal(attribute.unit)
        struct_sql = named_struct(
            {
                "code": code_sql,
                "data": extract_attribute_text_sql(attribute),
                "unit": unit_sql,
            }
        )
        return f"IF({quoted(attribute.code, '`values`')} IS NULL, NULL, {struct_sql})"

    entries_sql = (
        f"array_compact({array_of(map(catalog_entry_sql, attribute_map.attributes))})"
    )
    association_exprs = {
        a.catalog_field: f"{quoted(a.name, 'associations')}.products"
        for a in attribute_map.associations
    }
    values_accepted_sql = accepted("values_status")
    associations_accepted_sql = accepted("associations_status")
    # Strip the value envelopes before the join to reduce shuffle size.
    packed_documents = documents.selectExpr(
        "*", f"{entries_sql} AS entries"
    ).selectExpr(
        "identifier",
        "enabled",
        f"{pack_values_sql('entries')} AS packed",
        f"{named_struct(association_exprs)} AS lists",
    )
    accepted_documents = packed_documents.join(
        outcomes.filter(f"{values_accepted_sql} OR {associations_accepted_sql}"),
        "identifier",
    )
    return accepted_documents.selectExpr(
        "identifier",
        f"IF({values_accepted_sql}, enabled, NULL) AS enabled",
        f"IF({values_accepted_sql}, {unpack_values_sql('packed')}, array()) AS attribute_values",
        f"IF({associations_accepted_sql}, lists, NULL) AS associations",
    )


def build_rollback_documents(
    row_pairs: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Build documents that update changed products from their `previous` to their `current` rows.

    Values present only in the previous row are cleared, and a product without a current row is
    disabled. `action` is looked up in `ROLLBACK_ACTIONS`.
    """
    source_mapping, target_mapping = (
        RowMapping(attribute_map, row_pairs.schema[side].dataType, side)
        for side in ("previous", "current")
    )

    def attribute_patch_sql(attribute: Attribute) -> str:
        should_send_sql = f"coalesce({target_mapping.value(attribute)}, {source_mapping.value(attribute)}) IS NOT NULL"
        return wrap_value_sql(
            attribute, target_mapping.value(attribute), should_send_sql
        )

    values_sql = named_struct(
        {a.code: attribute_patch_sql(a) for a in attribute_map.attributes}
    )
    return row_pairs.selectExpr(
        f"{target_mapping.identifier} AS identifier",
        f"current IS NOT NULL AND {target_mapping.enabled} AS enabled",
        f"IF(current IS NULL, NULL, {values_sql}) AS `values`",
        f"IF(current IS NULL, NULL, {target_mapping.lists()}) AS associations",
        f"{lookup('change_type', ROLLBACK_ACTIONS)} AS action",
    )


def build_backfill_documents(
    df: DataFrame, old_map: AttributeMap, new_map: AttributeMap
) -> DataFrame:
    """Build a patch per row with the attributes that differ between the two maps, if any.

    Differences are counted as `added`, `changed` and `cleared`. A value also counts as changed if
    its kind or unit changes. Attributes defined identically in both maps are not evaluated.
    """
    old_mapping, new_mapping = (
        RowMapping(attribute_map, df.schema) for attribute_map in (old_map, new_map)
    )
    old_attributes, new_attributes = (
        {a.code: a for a in attribute_map.attributes}
        for attribute_map in (old_map, new_map)
    )
    change_type_exprs, value_exprs = {}, {}
    for code, attribute in (old_attributes | new_attributes).items():
        old_text_sql = (
            old_mapping.text(old_attributes[code])
            if code in old_attributes
            else literal(None)
        )
        new_text_sql = (
            new_mapping.text(attribute) if code in new_attributes else literal(None)
        )
        old_attribute = old_attributes.get(code, attribute)
        same_kind_and_unit = (old_attribute.kind, old_attribute.unit) == (
            attribute.kind,
            attribute.unit,
        )
        change_type_exprs[code] = _attribute_change_type_sql(
            old_text_sql, new_text_sql, same_kind_and_unit
        )
        value_sql = (
            new_mapping.value(attribute) if code in new_attributes else literal(None)
        )
        value_exprs[code] = wrap_value_sql(
            attribute, value_sql, f"{change_type_exprs[code]} IS NOT NULL"
        )

    change_types_sql = array_of(change_type_exprs.values())
    documents = df.selectExpr(
        f"{new_mapping.identifier} AS identifier",
        "CAST(NULL AS BOOLEAN) AS enabled",
        f"{named_struct(value_exprs)} AS `values`",
        f"IF(false, {new_mapping.lists()}, NULL) AS associations",
        *(
            f"size(filter({change_types_sql}, fate -> fate = '{change_type}')) AS {change_type}"
            for change_type in _ATTRIBUTE_CHANGE_TYPES
        ),
    )
    return documents.filter(f"{' + '.join(_ATTRIBUTE_CHANGE_TYPES)} > 0")


def _attribute_change_type_sql(
    old_text_sql: str, new_text_sql: str, same_kind_and_unit: bool
) -> str:
    if old_text_sql == new_text_sql and same_kind_and_unit:
        return literal(None)
    return f"""CASE WHEN {old_text_sql} IS NULL THEN IF({new_text_sql} IS NULL, NULL, 'added')
                    WHEN {new_text_sql} IS NULL THEN 'cleared'
                    WHEN {old_text_sql} <> {new_text_sql} OR NOT {same_kind_and_unit} THEN 'changed' END"""
