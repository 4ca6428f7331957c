"""Mapping from snapshot columns to PIM document fields."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Self


class AttributeKind(StrEnum):
    """The format the PIM expects for an attribute value."""

    PLAIN = "plain"
    FLAG = "flag"
    PRICE = "price"
    MEASURE = "measure"


@dataclass(frozen=True)
class Attribute:
    """A PIM attribute. `unit` is the currency of a price or the unit of a measure.

    If `is_link` is set, the source column holds a page URL from which the shop link is built.
    """

    code: str
    column: str
    kind: AttributeKind = AttributeKind.PLAIN
    unit: str | None = None
    is_link: bool = False

    def __post_init__(self) -> None:
        if (self.kind in (AttributeKind.PRICE, AttributeKind.MEASURE)) != (
            self.unit is not None
        ):
            raise ValueError(
                f"{self.code}: prices and measures have a unit, other kinds have none"
            )


@dataclass(frozen=True)
class Association:
    """A type of association between products.

    `name` is its key in documents, `column` is its delimited source column, `catalog_field` is its
    catalog table field, and `counterpart` is the inverse association expected on the target.
    """

    name: str
    column: str
    catalog_field: str
    counterpart: str


# PIM association types, in document order.
ASSOCIATIONS = (
    Association("related", "related_products", "related", counterpart="related"),
    Association("accessory", "accessories", "accessory", counterpart="mainUnit"),
    Association("mainUnit", "main_units", "main_unit", counterpart="accessory"),
)

# PIM attribute codes and their source columns, in document order.
ATTRIBUTES = (
    Attribute("VendorAlias", "vendor_alias_item_no"),
    Attribute("Catalog", "udf_catalog_no"),
    Attribute("UPC", "udf_upc"),
    Attribute("GTIN", "udf_gtin14"),
    Attribute("VendorPriceDate", "udf_vendor_price_date"),
    Attribute("COO", "udf_country_of_origin_temp"),
    Attribute("Brand", "product_line"),
    Attribute("ProductType", "product_type"),
    Attribute("Replacement", "udf_replacement_item"),
    Attribute("freeship_excluded", "udf_shipping_exclusion", AttributeKind.FLAG),
    Attribute("SageCreatedDate", "date_created"),
    Attribute("GsaPriceDate", "udf_gsa_price_date"),
    Attribute("GsaTempPriceDate", "udf_gsa_temp_price_date"),
    Attribute("OnAmazonVendor", "udf_isamaz009", AttributeKind.FLAG),
    Attribute("OnNewEgg", "udf_isnewegg", AttributeKind.FLAG),
    Attribute("OnGlobal", "udf_isglobal", AttributeKind.FLAG),
    Attribute("OnJet", "udf_isjet", AttributeKind.FLAG),
    Attribute("OnWalmart", "udf_iswalmart", AttributeKind.FLAG),
    Attribute("AmazonSKU", "udf_amazon_sku"),
    Attribute("AmazonASIN", "udf_amazon_asin"),
    Attribute("AmazonVendorDiscount", "udf_amazon_vendor_discount"),
    Attribute("AmazonVendorPriceDate", "udf_amazon_vendor_price_date"),
    Attribute("Title70", "title70"),
    Attribute("Title100", "title100"),
    Attribute("Title150", "title150"),
    Attribute("Header", "header_text"),
    Attribute("webCategory1", "category1"),
    Attribute("webCategory2", "category2"),
    Attribute("webCategory3", "category3"),
    Attribute("TextOnlyFeatures", "features"),
    Attribute("TextOnlyDescription", "description"),
    Attribute("ImageUrl", "image_url"),
    Attribute("ProductUrl", "product_url"),
    Attribute("DatasheetUrl", "datasheet_url"),
    Attribute("ManualUrl", "manual_url"),
    Attribute("QuickstartUrl", "quickstart_url"),
    Attribute("BrochureUrl", "brochure_url"),
    Attribute("VideoUrl", "video_url"),
    Attribute("Keywords", "keywords"),
    Attribute("MetaDescription", "meta_description"),
    Attribute("MetaKeywords", "meta_keywords"),
    Attribute("InformationSource", "information_source"),
    Attribute("TextOnlyComponents", "components"),
    Attribute("MainOrAccessory", "main_or_accessory"),
    Attribute("MainUnits", "main_units"),
    Attribute("Accessories", "accessories"),
    Attribute("RelatedProducts", "related_products"),
    Attribute("AdditionalImages", "additional_images"),
    Attribute("Specs", "specs"),
    Attribute("DisplayName", "udf_web_display_model_number"),
    Attribute("Condition", "item_condition"),
    Attribute("ProductFamily", "product_family"),
    Attribute("PriceListDescription", "price_list_description"),
    Attribute("GoogleId", "google_id"),
    Attribute("google_description", "title150"),
    Attribute("google_product_type", "google_product_type"),
    Attribute("google_product_category", "google_product_category"),
    Attribute("google_link", "product_url", is_link=True),
    Attribute("google_mpn", "vendor_alias_item_no"),
    Attribute("Cost", "standard_unit_cost", AttributeKind.PRICE, "USD"),
    Attribute("SalePrice", "standard_unit_price", AttributeKind.PRICE, "USD"),
    Attribute("MSRP", "suggested_retail_price", AttributeKind.PRICE, "USD"),
    Attribute("MAP", "udf_map_price", AttributeKind.PRICE, "USD"),
    Attribute("GsaTempPrice", "udf_gsa_temp_price", AttributeKind.PRICE, "USD"),
    Attribute(
        "AmazonVendorPrice", "udf_amazon_vendor_price", AttributeKind.PRICE, "USD"
    ),
    Attribute("product_weight", "ship_weight", AttributeKind.MEASURE, "POUND"),
    Attribute("ProductLength", "item_length", AttributeKind.MEASURE, "INCH"),
    Attribute("ProductWidth", "item_width", AttributeKind.MEASURE, "INCH"),
    Attribute("ProductHeight", "item_height", AttributeKind.MEASURE, "INCH"),
    Attribute("ShippingLength", "ship_length", AttributeKind.MEASURE, "INCH"),
    Attribute("ShippingWidth", "ship_width", AttributeKind.MEASURE, "INCH"),
    Attribute("ShippingHeight", "ship_height", AttributeKind.MEASURE, "INCH"),
)


@dataclass(frozen=True)
class AttributeMap:
    """Configuration for converting a snapshot row into a PIM document.

    Several attributes may share a column. Strings in `blank_texts` are treated as missing values.
    """

    attributes: tuple[Attribute, ...] = ATTRIBUTES
    associations: tuple[Association, ...] = ASSOCIATIONS
    link_base: str = "http://www.shop.example/products.htm?item="
    link_suffix: str = "?ref=gbase"
    key_column: str = "item_code"
    inactive_column: str = "inactive_item"
    item_pages_column: str = "is_new_style"
    blank_texts: tuple[str, ...] = ("", "nan")

    def __post_init__(self) -> None:
        code_counts = Counter(attribute.code for attribute in self.attributes)
        if duplicates := [code for code, count in code_counts.items() if count > 1]:
            raise ValueError(
                f"the attribute map repeats the codes {', '.join(duplicates)}"
            )

    @property
    def source_columns(self) -> set[str]:
        """The snapshot columns required to build a document."""
        columns = {self.key_column, self.inactive_column}
        columns.update(field.column for field in self.attributes + self.associations)
        if any(attribute.is_link for attribute in self.attributes):
            columns.add(self.item_pages_column)
        return columns

    def of_kind(self, *kinds: AttributeKind) -> list[Attribute]:
        """Return the attributes of the given kinds, in document order."""
        return [attribute for attribute in self.attributes if attribute.kind in kinds]

    def revised(
        self, attributes: Iterable[Attribute] = (), without: Iterable[str] = ()
    ) -> Self:
        """Return a copy with `attributes` upserted by code and the codes in `without` removed.

        Existing codes keep their position; new codes are appended.
        """
        by_code = {
            attribute.code: attribute for attribute in (*self.attributes, *attributes)
        }
        for code in without:
            if by_code.pop(code, None) is None:
                raise ValueError(f"the attribute map has no code {code}")
        return replace(self, attributes=tuple(by_code.values()))

    def check_columns(self, columns: Iterable[str]) -> None:
        """Raise `ValueError` if a required source column is missing from `columns`."""
        if unknown := sorted(self.source_columns.difference(columns)):
            raise ValueError(
                f"the attribute map names unknown columns: {', '.join(unknown)}"
            )


DEFAULT_MAP = AttributeMap()
