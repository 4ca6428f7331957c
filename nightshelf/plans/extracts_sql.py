"""DuckDB SQL equivalents of the plans in `extracts`."""

from nightshelf.model.schemas import ERP_EXTRACT, SNAPSHOT
from nightshelf.operators.erp import FLAG_COLUMNS
from nightshelf.plans.extracts import SHOWN_COLUMNS
from nightshelf.plans.shared_sql import WITH_PRODUCTS, json_object_sql

LISTED_COLUMNS = f"""{", ".join(SHOWN_COLUMNS)},
    {json_object_sql(c for c in SNAPSHOT.names if c not in SHOWN_COLUMNS)} AS other_columns"""

BUILD_SNAPSHOT_SQL = f"{WITH_PRODUCTS} SELECT {LISTED_COLUMNS} FROM today"

IS_SELLABLE = """(category2 = 'NEW' AND inactive_item <> 'Y'
    OR category2 = 'USED' AND product_type <> 'D')"""

SELLABLE_ITEMS_SQL = f"""{WITH_PRODUCTS}
SELECT item_code, product_line, category2, inactive_item, product_type, standard_unit_price
FROM items WHERE {IS_SELLABLE}"""

_FLAGS = ", ".join(
    f"CASE WHEN {column} IN ('Y', 'N') THEN {column} = 'Y' END AS {name}"
    for name, column in FLAG_COLUMNS.items()
)

YES_NO_FLAGS_SQL = f"""{WITH_PRODUCTS}
SELECT item_code, inactive_item IS DISTINCT FROM 'Y' AS enabled, {_FLAGS} FROM items"""

JOIN_OPTIONAL_VENDOR_SQL = f"""{WITH_PRODUCTS}
SELECT item_code, product_line, primary_vendor_no, vendor_no, vendor_alias_item_no,
       standard_unit_price, minimum_order_qty, reorder_point_qty
FROM items JOIN main_stock USING (item_code) JOIN vendors USING (item_code)
JOIN brands USING (product_line)
WHERE {IS_SELLABLE} AND vendor_no = coalesce(primary_vendor_no, vendor_no)"""

_SIDE_COLUMNS = (
    "inactive_item",
    "standard_unit_price",
    "product_line",
    "minimum_order_qty",
    "primary_vendor_no",
    "other_columns",
)

JOIN_BRANCHES_OUTER_SQL = f"""{WITH_PRODUCTS},
folded AS (
    SELECT *, {json_object_sql(c for c in ERP_EXTRACT.names if c not in SHOWN_COLUMNS)} AS other_columns
    FROM erp_rows)
SELECT item_code, x.vendor_alias_item_no,
       {", ".join(f"{side}.{c} AS {c}_{side}" for side in "xy" for c in _SIDE_COLUMNS)}
FROM (FROM folded WHERE primary_vendor_no IS NOT NULL) x
FULL JOIN (FROM folded WHERE primary_vendor_no IS NULL) y USING (item_code)"""
