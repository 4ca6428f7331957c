"""Upserts and reconciliation for the catalog table that mirrors the PIM.

A catalog has the columns of `schemas.PIM_PRODUCT` and one row per identifier.
"""

from pyspark.sql import DataFrame

from nightshelf.functions.sql import (
    array_of,
    is_one_of,
    literal,
    named_struct,
    quoted,
    text_at,
)
from nightshelf.functions.text import is_numerically_equal
from nightshelf.model.attributes import (
    ASSOCIATIONS,
    DEFAULT_MAP,
    AttributeMap,
    AttributeKind,
)
from nightshelf.operators.columns import aggregate, join_null_safe
from nightshelf.operators.documents import RowMapping
from nightshelf.operators.erp import get_item_codes
from nightshelf.storage.scratch import materialize

_VALUE_FIELDS = ("code", "data", "unit")
_ASSOCIATION_COLUMNS = {
    a.catalog_field: quoted(a.catalog_field, "associations") for a in ASSOCIATIONS
}
_ALL_TARGETS_SQL = f"concat({', '.join(f'coalesce({ids}, array())' for ids in _ASSOCIATION_COLUMNS.values())})"


def _comma_join_sql(array_sql: str) -> str:
    return f"concat_ws(',', {array_sql})"


def pack_values_sql(column: str) -> str:
    """Return SQL that packs attribute values into one array per field to reduce shuffle size."""
    fields = {field: f"{column}.{field}" for field in _VALUE_FIELDS}
    return named_struct(fields | {"filled": f"transform({column}, v -> v IS NOT NULL)"})


def unpack_values_sql(column: str) -> str:
    """Return SQL that restores the attribute values from a column packed by `pack_values_sql`."""
    entry_sql = named_struct({field: f"{column}.{field}[i]" for field in _VALUE_FIELDS})
    return f"transform({column}.filled, (is_filled, i) -> IF(is_filled, {entry_sql}, NULL))"


def build_catalog_products(
    snapshot: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Convert snapshot rows into products with the catalog schema."""
    mapping = RowMapping(attribute_map, snapshot.schema)
    values_sql = array_of(
        named_struct(
            {"code": literal(a.code), "data": mapping.text(a), "unit": literal(a.unit)}
        )
        for a in attribute_map.attributes
    )
    associations = {
        a.catalog_field: mapping.tokens(a) for a in attribute_map.associations
    }
    return snapshot.selectExpr(
        f"{mapping.identifier} AS identifier",
        f"{mapping.enabled} AS enabled",
        f"filter({values_sql}, v -> v.data IS NOT NULL) AS attribute_values",
        f"{named_struct(associations)} AS associations",
    )


def with_effective_values(catalog: DataFrame) -> DataFrame:
    """Add a `held` column with the first `attribute_values` entry with non-null data per code."""
    non_null_sql = (
        "filter(attribute_values, v -> v.code IS NOT NULL AND v.data IS NOT NULL)"
    )
    deduplicated_sql = (
        "filter(usable, (v, i) -> array_position(usable.code, v.code) = i + 1)"
    )
    has_duplicates = "size(array_distinct(usable.code)) < size(usable)"
    return (
        catalog.selectExpr("*", f"coalesce({non_null_sql}, array()) AS usable")
        .selectExpr("*", f"IF({has_duplicates}, {deduplicated_sql}, usable) AS held")
        .drop("usable")
    )


def merge_into_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the catalog using the PIM's merge semantics.

    `enabled`, supplied attributes and all association lists are overwritten. Omitted attributes
    are preserved, and attributes supplied with null data are removed. A null `enabled` or
    `associations` counts as omitted, and no product is inserted without `enabled`. The merge is
    idempotent and never deletes products.

    `updates` is read three times, so pass a materialized table. If it is small enough to broadcast,
    unmatched catalog rows are never shuffled. Otherwise the joins reuse one shuffle of the catalog,
    because null-safe joins do not push their own filters down to the scan.
    """
    unmatched, matched = (
        join_null_safe(catalog, updates.select("identifier"), ["identifier"], how)
        for how in ("left_anti", "left_semi")
    )
    payload_sql = f"struct(enabled, associations, {pack_values_sql('attribute_values')} AS packed)"
    incoming = updates.selectExpr("identifier", f"{payload_sql} AS new")
    new_values_sql = (
        f"filter({unpack_values_sql('new.packed')}, v -> v.data IS NOT NULL)"
    )
    is_omitted = "v -> NOT array_contains(new.packed.code, v.code)"
    preserved_values_sql = f"filter(coalesce(attribute_values, array()), {is_omitted})"
    merged = join_null_safe(incoming, matched, ["identifier"], "left").selectExpr(
        "identifier",
        "coalesce(new.enabled, enabled) AS enabled",
        f"{new_values_sql} || {preserved_values_sql} AS attribute_values",
        "coalesce(new.associations, associations) AS associations",
    )
    return unmatched.unionByName(merged.filter("enabled IS NOT NULL"))


def get_field_merge_results(
    merged: DataFrame, before: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return one row per product attribute and association list, with its merge outcome."""
    upserted = updates.selectExpr("identifier", "attribute_values.code AS codes").join(
        before.selectExpr("identifier", "true AS existed"), "identifier", "left"
    )
    associations_sql = array_of(
        named_struct(
            {
                "code": literal(a.name),
                "data": _comma_join_sql(_ASSOCIATION_COLUMNS[a.catalog_field]),
                "unit": "NULL",
            }
        )
        for a in ASSOCIATIONS
    )
    is_association = f"place < {len(ASSOCIATIONS)}"
    was_sent = (
        f"codes IS NOT NULL AND ({is_association} OR array_contains(codes, entry.code))"
    )
    return (
        with_effective_values(merged.join(upserted, "identifier", "left"))
        .selectExpr("*", f"posexplode({associations_sql} || held) AS (place, entry)")
        .selectExpr(
            "identifier",
            f"IF({is_association}, 'associations', 'values') AS section",
            "entry.code AS field",
            "entry.data",
            "entry.unit",
            f"IF({was_sent}, 'sent', 'kept') AS origin",
            "enabled",
            """CASE WHEN codes IS NULL THEN 'untouched'
                    WHEN existed THEN 'updated' ELSE 'inserted' END AS action""",
        )
    )


def detect_catalog_drift(
    snapshot: DataFrame, catalog: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Return product and attribute differences between the catalog and the current snapshot.

    Products are joined before their attributes are exploded, so the shuffle moves one row per
    product rather than one per value. Both sides list their values in attribute map order.
    """
    mapping = RowMapping(attribute_map, snapshot.schema)
    expected = snapshot.selectExpr(
        f"{mapping.identifier} AS identifier",
        f"{mapping.enabled} AS source_enabled",
        f"{mapping.texts()} AS texts",
    )
    codes_sql = array_of(literal(a.code) for a in attribute_map.attributes)
    # Wrap the map in explode() so that Spark builds it once per product instead of once per code.
    actual = (
        with_effective_values(catalog)
        .selectExpr("*", "explode(array(map_from_arrays(held.code, held))) AS by_code")
        .selectExpr("*", f"transform({codes_sql}, code -> by_code[code]) AS mapped")
        .selectExpr(
            "identifier",
            "enabled",
            "mapped.data AS pim_texts",
            "mapped.unit AS pim_units",
        )
    )
    # Position 0 is the product-level row; attributes follow only if the product is on both sides.
    entries_sql = (
        "array(NULL) || IF(enabled IS NULL OR source_enabled IS NULL, array(), texts)"
    )
    code_sql = text_at("place", [None, *(a.code for a in attribute_map.attributes)])
    pim_entry_sql = (
        f"struct({code_sql}, get(pim_texts, place - 1), get(pim_units, place - 1))"
    )
    numeric_codes = [
        a.code
        for a in attribute_map.of_kind(AttributeKind.PRICE, AttributeKind.MEASURE)
    ]
    same_amount = f"{is_one_of('attribute', numeric_codes)} AND {is_numerically_equal('source_data', 'pim_data')}"
    same_unit = f"pim_unit <=> {text_at('place - 1', (a.unit for a in attribute_map.attributes))}"
    problem_sql = f"""
        CASE WHEN enabled IS NULL THEN 'not_in_pim'
             WHEN source_enabled IS NULL THEN 'only_in_pim'
             WHEN place = 0 THEN IF(enabled = source_enabled, NULL, 'enabled_differs')
             WHEN pim_data IS NULL THEN IF(source_data IS NULL, NULL, 'value_missing')
             WHEN source_data IS NULL THEN 'value_stale'
             WHEN NOT ({same_unit} AND (source_data = pim_data OR {same_amount}))
                 THEN 'value_differs'
        END"""
    return (
        expected.join(actual, "identifier", "full")
        .selectExpr("*", f"posexplode({entries_sql}) AS (place, source_data)")
        .selectExpr(
            "*", f"inline(array({pim_entry_sql})) AS (attribute, pim_data, pim_unit)"
        )
        .selectExpr(
            "identifier",
            f"{problem_sql} AS problem",
            "attribute",
            "source_data",
            "pim_data",
            "pim_unit",
        )
        .filter("problem IS NOT NULL")
    )


def removed_products(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Return the catalog identifiers that no longer exist in the ERP."""
    erp_identifiers = get_item_codes(items).toDF("identifier")
    return catalog.select("identifier").join(erp_identifiers, "identifier", "left_anti")


def disable_products(catalog: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Disable the given products and remove them from every association list in the catalog."""
    return apply_disable_edits(catalog, compute_disable_edits(catalog, identifiers))


def compute_disable_edits(catalog: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Compute and materialize the catalog edits needed to disable the given products.

    `gone` flags enabled products to disable, and `lost` lists the association targets to remove.
    """
    links = catalog.selectExpr(
        "identifier", f"explode(array_distinct({_ALL_TARGETS_SQL})) AS target"
    )
    # collect_list is memory-safe here: each list is a subset of a single row's associations.
    removed_links = aggregate(
        links.join(identifiers.toDF("target"), "target", "left_semi"),
        ["identifier"],
        lost="collect_list(target)",
    )
    still_enabled = catalog.filter("enabled").join(
        identifiers, "identifier", "left_semi"
    )
    to_disable = still_enabled.selectExpr("identifier", "true AS gone")
    return materialize(
        to_disable.join(removed_links, "identifier", "full"), "catalog-edits"
    )


def apply_disable_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits from `compute_disable_edits` to a catalog or a subset of its rows."""
    remaining_links = {
        field: f"filter({column}, id -> id IS NULL OR NOT array_contains(lost, id))"
        for field, column in _ASSOCIATION_COLUMNS.items()
    }
    return catalog.join(edits, "identifier", "left").selectExpr(
        "identifier",
        "enabled AND gone IS NULL AS enabled",
        "attribute_values",
        f"IF(lost IS NULL, associations, {named_struct(remaining_links)}) AS associations",
    )


def summarize_disable_effects(
    before: DataFrame, after: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Return the products that `disable_products` disabled or removed links from."""
    previous_state = before.selectExpr(
        "identifier", "enabled AS was_enabled", f"size({_ALL_TARGETS_SQL}) AS entries"
    )
    return (
        after.join(previous_state, "identifier")
        .join(
            identifiers.selectExpr("identifier", "true AS gone"), "identifier", "left"
        )
        .selectExpr(
            "identifier",
            "gone IS NOT NULL AS removed",
            "was_enabled",
            "enabled",
            f"entries - size({_ALL_TARGETS_SQL}) AS links_dropped",
            *(
                f"{_comma_join_sql(column)} AS {field}"
                for field, column in _ASSOCIATION_COLUMNS.items()
            ),
        )
        .filter("was_enabled AND NOT enabled OR links_dropped > 0")
    )
