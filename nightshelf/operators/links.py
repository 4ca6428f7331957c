"""Product link extraction and graph analysis of product associations and ERP references."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nightshelf.functions.product import parse_link_targets, split_list
from nightshelf.functions.sql import lookup, quoted
from nightshelf.functions.text import blank_to_null, is_digits, normalize_code
from nightshelf.model.attributes import ASSOCIATIONS, Association
from nightshelf.model.schemas import KEY
from nightshelf.operators import graph
from nightshelf.operators.columns import aggregate, melt, strip_trailing_spaces
from nightshelf.operators.erp import get_item_codes
from nightshelf.operators.skew import join_skewed_to_aggregate, with_shuffle_join_hint
from nightshelf.storage.scratch import materialize

LIST_COLUMNS = tuple(association.column for association in ASSOCIATIONS)


def explode_association_lists(
    df: DataFrame, associations: Sequence[Association] = ASSOCIATIONS
) -> DataFrame:
    """Explode each list into its tokens as sent, with their `position`.

    An empty list produces one row with a null target.
    """
    list_exprs = {a.name: split_list(quoted(a.column)) for a in associations}
    return (
        melt(df, [KEY], list_exprs, "association", "tokens")
        .selectExpr("*", "size(tokens) AS list_size")
        .selectExpr("*", "posexplode_outer(tokens) AS (place, target)")
        .selectExpr(KEY, "association", "place + 1 AS position", "target", "list_size")
    )


def extract_links(
    df: DataFrame, associations: Sequence[Association] = ASSOCIATIONS
) -> DataFrame:
    """Return each link's product key, `association` and non-empty `target`, once per input row."""
    target_exprs = {a.name: parse_link_targets(quoted(a.column)) for a in associations}
    unpivoted = melt(df, [KEY], target_exprs, "association", "targets")
    return unpivoted.selectExpr(KEY, "association", "explode(targets) AS target")


def _get_product_keys(df: DataFrame) -> DataFrame:
    return df.select(KEY).distinct()


def _build_product_graph(
    df: DataFrame, associations: Sequence[Association] = ASSOCIATIONS
) -> tuple[DataFrame, DataFrame]:
    """Return the product keys and the distinct directed edges between them, without self-loops.

    Materializing the products lets Spark split skewed join partitions for heavily linked targets.
    """
    products = materialize(_get_product_keys(df), "products")
    edges = (
        _links_to_edges(extract_links(df, associations)).filter("src <> dst").distinct()
    )
    return products, edges.join(products.toDF("dst"), "dst").select("src", "dst")


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr(f"{KEY} AS src", "target AS dst")


def find_dangling_links(
    current: DataFrame, items: DataFrame, previous: DataFrame
) -> DataFrame:
    """Return link targets missing from the current products, with a referrer count and a reason.

    `current` must have one row per product. Links are aggregated by target before any join, so a
    heavily linked target does not cause skew.
    """
    targets = aggregate(
        extract_links(current),
        ["target", "association"],
        referrers="count(*)",
        first_referrer=f"min({KEY})",
    )
    normalized_codes = current.selectExpr(
        f"{normalize_code(KEY)} AS loose", "true AS mistyped"
    ).distinct()
    return (
        targets.join(current.selectExpr(f"{KEY} AS target"), "target", "left_anti")
        .join(
            get_item_codes(items).selectExpr(f"{KEY} AS target", "true AS in_erp"),
            "target",
            "left",
        )
        .join(
            _get_product_keys(previous).selectExpr(f"{KEY} AS target", "true AS was"),
            "target",
            "left",
        )
        .selectExpr("*", f"{normalize_code('target')} AS loose")
        .join(normalized_codes, "loose", "left")
        .selectExpr(
            "association",
            "target",
            "referrers",
            "first_referrer",
            """CASE WHEN in_erp THEN 'left_out' WHEN was THEN 'removed'
                    WHEN mistyped THEN 'mistyped' ELSE 'unknown' END AS reason""",
        )
    )


def find_one_way_links(
    df: DataFrame, associations: Sequence[Association] = ASSOCIATIONS
) -> DataFrame:
    """Return links between products that have no reciprocal link in `missing_association`."""
    counterpart_sql = lookup(
        "association", {a.name: a.counterpart for a in associations}
    )
    # Emit both directions so that a link and its reversed counterpart share a grouping key.
    bidirectional_links = (
        extract_links(df, associations)
        .filter(f"target <> {KEY}")
        .selectExpr(
            f"stack(2, {KEY}, association, target, true, target, {counterpart_sql}, {KEY}, false)"
            f" AS ({KEY}, association, target, stated)"
        )
    )
    grouped_links = aggregate(
        bidirectional_links, [KEY, "association", "target"], alone="bool_and(stated)"
    )
    one_way_links = join_skewed_to_aggregate(
        grouped_links.filter("alone"), _get_product_keys(df).toDF("target"), "target"
    )
    return one_way_links.selectExpr(
        KEY, "association", "target", f"{counterpart_sql} AS missing_association"
    )


def find_association_groups(df: DataFrame) -> DataFrame:
    """Assign each product to its connected component, ignoring link direction."""
    products, edges = _build_product_graph(df)
    components = graph.connected_components(edges).withColumnRenamed("node", KEY)
    return products.join(components, KEY, "left").selectExpr(
        KEY,
        f"coalesce(group_id, {KEY}) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def compute_association_rank(
    df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank over the links between products."""
    products, edges = _build_product_graph(df)
    ranks = graph.page_rank(products.toDF("node"), edges, iterations, damping)
    return ranks.withColumnRenamed("node", KEY)


def find_root_main_units(df: DataFrame) -> DataFrame:
    """Return each product's nearest root main unit, or null if its links lead only to a cycle."""
    main_unit_associations = [
        association for association in ASSOCIATIONS if association.name == "mainUnit"
    ]
    products, child_to_parent = _build_product_graph(df, main_unit_associations)
    parent_to_child = materialize(
        child_to_parent.selectExpr("dst AS src", "src AS dst"), "edges"
    )
    roots = products.toDF("dst").join(
        parent_to_child.select("dst").distinct(), "dst", "left_anti"
    )
    reachable = graph.breadth_first_search(roots.toDF("node"), parent_to_child)
    product_roots = reachable.selectExpr(
        f"node AS {KEY}", "origin AS top_unit", "depth AS hops"
    )
    return products.join(product_roots, KEY, "left")


def compute_publish_closure(
    changed: DataFrame, current: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the changed products and their transitive dependencies missing from the catalog."""
    catalog_ids = with_shuffle_join_hint(catalog.select("identifier"))
    missing_ids = current.selectExpr(f"{KEY} AS dst").join(
        catalog_ids.toDF("dst"), "dst", "left_anti"
    )
    edges = materialize(
        join_skewed_to_aggregate(
            with_shuffle_join_hint(_links_to_edges(extract_links(current))),
            missing_ids,
            "dst",
        ),
        "edges",
    )
    return (
        graph.breadth_first_search(changed.selectExpr(f"{KEY} AS node"), edges)
        .selectExpr("node AS identifier", "depth", "parent AS needed_by")
        .join(
            catalog_ids.selectExpr("identifier", "true AS in_pim"), "identifier", "left"
        )
        .fillna(False, ["in_pim"])
    )


def resolve_replacement_chains(items: DataFrame) -> DataFrame:
    """Resolve each replaced item to its final replacement code, flagging cycles and dead ends."""
    replacements = strip_trailing_spaces(
        items.select(KEY, "udf_replacement_item")
    ).selectExpr(f"{KEY} AS src", f"{blank_to_null('udf_replacement_item')} AS dst")
    successors = materialize(
        aggregate(replacements.filter("dst IS NOT NULL"), ["src"], dst="min(dst)"),
        "successors",
    )
    chains = graph.resolve_chains(successors).join(successors, "src")
    item_codes = get_item_codes(items).selectExpr(f"{KEY} AS last", "true AS is_item")
    return join_skewed_to_aggregate(chains, item_codes, "last", "left").selectExpr(
        f"src AS {KEY}",
        "dst AS successor",
        """CASE WHEN last IS NULL THEN 'loop'
                WHEN is_item THEN 'resolved' ELSE 'dead_end' END AS status""",
        "last AS final_code",
        "hops",
    )


def duplicate_item_groups(items: DataFrame) -> DataFrame:
    """Return groups of two or more items that are transitively connected by shared barcodes.

    Each item links only to the smallest item code with the same barcode, so a common barcode
    produces a star graph rather than an edge for every pair.
    """
    gtin_sql = f"IF({is_digits('udf_gtin14', 14)}, udf_gtin14, NULL)"
    upc_sql = f"IF({is_digits('udf_upc', 12)}, '00' || udf_upc, NULL)"
    barcodes = (
        strip_trailing_spaces(items.select(KEY, "udf_gtin14", "udf_upc"))
        .selectExpr(
            f"{KEY} AS src", f"explode(array({gtin_sql}, {upc_sql})) AS barcode"
        )
        .filter("barcode <> repeat('0', 14)")
    )
    duplicate_barcodes = aggregate(
        barcodes, ["barcode"], dst="min(src)", uses="count(*)"
    ).filter("uses > 1")
    components = graph.connected_components(
        join_skewed_to_aggregate(barcodes, duplicate_barcodes, "barcode")
    )
    return components.withColumnRenamed("node", KEY)
