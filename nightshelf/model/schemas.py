"""Explicit schemas for the source tables, the product snapshot and the PIM tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
AMOUNT = DecimalType(12, 2)
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()

KEY = "item_code"


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _fields_except(schema: StructType, *names: str) -> list[StructField]:
    return [field for field in schema if field.name not in names]


# An ERP item joined with its primary vendor's item number and its main warehouse quantities.
ERP_EXTRACT = schema_of(
    item_code=TEXT,
    inactive_item=TEXT,
    vendor_alias_item_no=TEXT,
    udf_catalog_no=TEXT,
    udf_upc=TEXT,
    udf_gtin14=TEXT,
    udf_web_display_model_number=TEXT,
    standard_unit_cost=AMOUNT,
    standard_unit_price=AMOUNT,
    suggested_retail_price=AMOUNT,
    category4=TEXT,
    udf_map_price=AMOUNT,
    udf_vendor_price_date=DATE,
    ship_weight=AMOUNT,
    udf_country_of_origin_temp=TEXT,
    udf_eccn=TEXT,
    udf_schedule_b_number=TEXT,
    udf_pack_quantity=INT,
    product_line=TEXT,
    product_type=TEXT,
    udf_replacement_item=TEXT,
    udf_on_clearance=TEXT,
    udf_drp_shp_only=TEXT,
    udf_shipping_exclusion=TEXT,
    minimum_order_qty=INT,
    primary_vendor_no=TEXT,
    reorder_point_qty=INT,
    udf_review_required=TEXT,
    udf_rfq=TEXT,
    udf_discontinued_status=TEXT,
    date_created=DATE,
    udf_lowest_price=AMOUNT,
    udf_gsa_price=AMOUNT,
    udf_gsa_price_date=DATE,
    udf_gsa_temp_price=AMOUNT,
    udf_gsa_temp_price_date=DATE,
    udf_specialorder=TEXT,
    udf_isamaz002=TEXT,
    udf_isamaz009=TEXT,
    udf_isebay=TEXT,
    udf_isnewegg=TEXT,
    udf_isglobal=TEXT,
    udf_isjet=TEXT,
    udf_iswalmart=TEXT,
    udf_amazon_sku=TEXT,
    udf_amazon_asin=TEXT,
    udf_amazon_vendor_discount=AMOUNT,
    udf_amazon_vendor_price=AMOUNT,
    udf_amazon_vendor_price_date=DATE,
)

ERP_ITEM = StructType(
    _fields_except(
        ERP_EXTRACT, "vendor_alias_item_no", "minimum_order_qty", "reorder_point_qty"
    )
    + [StructField("category2", TEXT)]
)
ERP_ITEM_VENDOR = schema_of(item_code=TEXT, vendor_no=TEXT, vendor_alias_item_no=TEXT)
ERP_ITEM_WAREHOUSE = schema_of(
    item_code=TEXT, warehouse_code=TEXT, minimum_order_qty=INT, reorder_point_qty=INT
)
ERP_PRODUCT_LINE = schema_of(product_line=TEXT, product_line_desc=TEXT)

WEB_PRODUCT_INFO = schema_of(
    item_code=TEXT,
    title70=TEXT,
    title100=TEXT,
    title150=TEXT,
    header_text=TEXT,
    category1=TEXT,
    category2=TEXT,
    category3=TEXT,
    features=TEXT,
    description=TEXT,
    image_url=TEXT,
    product_url=TEXT,
    datasheet_url=TEXT,
    manual_url=TEXT,
    quickstart_url=TEXT,
    brochure_url=TEXT,
    video_url=TEXT,
    keywords=TEXT,
    meta_description=TEXT,
    meta_keywords=TEXT,
    information_source=TEXT,
    person_updated=TEXT,
    components=TEXT,
    date_updated=TIME,
    main_or_accessory=TEXT,
    main_units=TEXT,
    accessories=TEXT,
    related_products=TEXT,
    additional_images=TEXT,
    specs=TEXT,
)
WEB_GENERAL = schema_of(
    item_code=TEXT,
    product_line=TEXT,
    magento_id=LONG,
    item_condition=TEXT,
    product_family=TEXT,
    category_id=LONG,
    item_length=AMOUNT,
    item_width=AMOUNT,
    item_height=AMOUNT,
    ship_length=AMOUNT,
    ship_width=AMOUNT,
    ship_height=AMOUNT,
    price_list_description=TEXT,
    clearance_category=TEXT,
    clearance_flag=BOOLEAN,
    rfq_enabled=BOOLEAN,
)
WEB_PRODUCT_LINE = schema_of(product_line=TEXT, is_new_style=BOOLEAN)
WEB_GOOGLE = schema_of(
    item_code=TEXT,
    google_id=TEXT,
    google_product_category=TEXT,
    google_product_type=TEXT,
)

# Columns that the four web tables add to an ERP row.
CONTENT = StructType(
    [
        field
        for table in (WEB_PRODUCT_INFO, WEB_GENERAL, WEB_PRODUCT_LINE, WEB_GOOGLE)
        for field in _fields_except(table, KEY, "product_line")
    ]
)

SNAPSHOT = StructType(ERP_EXTRACT.fields + CONTENT.fields)

# History table of full nightly snapshots.
SNAPSHOT_DATE = "snapshot_date"
SNAPSHOT_ARCHIVE = StructType([*SNAPSHOT.fields, StructField(SNAPSHOT_DATE, DATE)])

PIM_PRODUCT = schema_of(
    identifier=TEXT,
    enabled=BOOLEAN,
    attribute_values=ArrayType(schema_of(code=TEXT, data=TEXT, unit=TEXT)),
    associations=schema_of(
        related=ArrayType(TEXT), accessory=ArrayType(TEXT), main_unit=ArrayType(TEXT)
    ),
)
PIM_RESPONSE = schema_of(
    response_id=LONG,
    run_id=LONG,
    phase=TEXT,
    request_id=LONG,
    identifier=TEXT,
    status_code=INT,
    message=TEXT,
    errors_json=TEXT,
    received_at=TIME,
)
TICKET_RECEIPT = schema_of(
    receipt_id=LONG,
    run_id=LONG,
    kind=TEXT,
    http_status=INT,
    body=TEXT,
    received_at=TIME,
)

TABLES = {
    "erp_item": ERP_ITEM,
    "erp_item_vendor": ERP_ITEM_VENDOR,
    "erp_item_warehouse": ERP_ITEM_WAREHOUSE,
    "erp_product_line": ERP_PRODUCT_LINE,
    "web_general": WEB_GENERAL,
    "web_product_info": WEB_PRODUCT_INFO,
    "web_google": WEB_GOOGLE,
    "web_product_line": WEB_PRODUCT_LINE,
    "last_snapshot": SNAPSHOT,
    "snapshot_archive": SNAPSHOT_ARCHIVE,
    "pim_product": PIM_PRODUCT,
    "pim_response": PIM_RESPONSE,
    "ticket_receipt": TICKET_RECEIPT,
}
