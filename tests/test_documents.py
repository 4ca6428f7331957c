import csv
import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from nightshelf.model.attributes import (
    DEFAULT_MAP,
    Attribute,
    AttributeMap,
    AttributeKind,
)
from nightshelf.model.schemas import SNAPSHOT
from nightshelf.operators import validation
from nightshelf.operators.documents import (
    attribute_values,
    build_documents,
    payload_json_sql,
)
from nightshelf.sinks import exports
from nightshelf.sources.tables import read_table
from nightshelf.storage.published import list_published_versions, locate
from tests.support import collect_multiset, collect_dict, create_df, physical_plan

PRODUCT = {
    "item_code": "SKU-1",
    "inactive_item": "N",
    "product_line": 'Br"é\x1f',
    "udf_upc": "",
    "udf_isjet": "N",
    "standard_unit_price": Decimal("900.1"),
    "ship_weight": Decimal(28),
    "accessories": "SKU-2|SKU-3",
}


def test_document_serializes_to_expected_json(spark):
    payload_df = build_documents(create_df(spark, SNAPSHOT, [PRODUCT])).selectExpr(
        payload_json_sql()
    )
    assert payload_df.first()[0] == (
        '{"identifier":"SKU-1","enabled":true,"values":{'
        '"Brand":[{"data":"Br\\"é\\u001F","locale":null,"scope":null}],'
        '"OnJet":[{"data":false,"locale":null,"scope":null}],'
        '"Accessories":[{"data":"SKU-2|SKU-3","locale":null,"scope":null}],'
        '"SalePrice":[{"data":[{"amount":"900.10","currency":"USD"}],"locale":null,"scope":null}],'
        '"product_weight":[{"data":{"amount":"28.00","unit":"POUND"},"locale":null,"scope":null}]},'
        '"associations":{"related":{"products":[]},"accessory":{"products":["SKU-2","SKU-3"]},'
        '"mainUnit":{"products":[]}}}'
    )


def test_builds_document_for_product_without_values(spark):
    documents_df = build_documents(create_df(spark, SNAPSHOT, [{"item_code": "K"}]))
    assert (
        json.loads(documents_df.selectExpr(payload_json_sql()).first()[0])["values"]
        == {}
    )


def test_mapping_uses_no_shuffle_or_python_udf(spark, sample_dir):
    plan = physical_plan(
        build_documents(read_table(spark, sample_dir, "last_snapshot"))
    )
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_attribute_map_and_link_format_are_configurable(spark):
    custom_map = AttributeMap(
        attributes=(
            Attribute("page", "product_url", is_link=True),
            Attribute("the name", "title70"),
        ),
        link_base="https://own.example/",
        link_suffix="#top",
        blank_texts=("",),
    )
    row = {
        "item_code": "K",
        "product_url": "pricelist",
        "is_new_style": True,
        "title70": "nan",
    }
    values_df = attribute_values(create_df(spark, SNAPSHOT, [row]), custom_map)
    assert collect_dict(values_df, "attribute", "data") == {
        "page": "https://own.example/K#top",
        "the name": "nan",
    }


def test_attribute_map_with_unknown_column_is_rejected(spark):
    invalid_map = replace(DEFAULT_MAP, attributes=(Attribute("Colour", "colour"),))
    with pytest.raises(ValueError, match="unknown columns: colour"):
        build_documents(create_df(spark, SNAPSHOT, []), invalid_map)


def test_missing_unit_and_duplicate_attribute_codes_are_rejected():
    with pytest.raises(ValueError, match="have a unit"):
        Attribute("Cost", "standard_unit_cost", AttributeKind.PRICE)
    with pytest.raises(ValueError, match="repeats the codes A"):
        AttributeMap(attributes=(Attribute("A", "title70"), Attribute("A", "title100")))


def test_reexport_replaces_only_the_published_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for codes in (["A", "B"], ["B", "line\nbreak"]):
        snapshot_df = create_df(
            spark, SNAPSHOT, [{"item_code": code} for code in codes]
        )
        export_df = exports.export_json_lines(
            build_documents(snapshot_df), str(tmp_path)
        )
    assert sorted(collect_dict(export_df, "identifier", "document")) == [
        "B",
        "line\nbreak",
    ]
    assert (tmp_path / "notes.txt").exists()
    previous_version, _ = list_published_versions(spark, f"{tmp_path}/documents.jsonl")
    assert sorted(
        collect_multiset(spark.read.json(previous_version), "identifier")
    ) == [("A",), ("B",)]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    documents_df = build_documents(create_df(spark, SNAPSHOT, [PRODUCT]))
    previous_export_df = exports.export_json_lines(documents_df, str(tmp_path))
    with pytest.raises(Exception, match="no luck"):
        exports.export_json_lines(
            documents_df.filter("raise_error('no luck') IS NULL"), str(tmp_path)
        )
    assert previous_export_df.count() == 1
    assert spark.read.text(locate(spark, f"{tmp_path}/documents.jsonl")).count() == 1


def test_measure_export_prefixes_unit_columns_with_measure_name(spark, tmp_path):
    exports.export_measures(create_df(spark, SNAPSHOT, [PRODUCT]), str(tmp_path))
    part_files = Path(*locate(spark, f"{tmp_path}/measures.csv")).glob("part-*")
    (record,) = (
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    )
    assert list(record.items())[:5] == [
        ("identifier", "SKU-1"),
        ("product_weight", "28.00"),
        ("product_weight-unit", "POUND"),
        ("ProductLength", ""),
        ("ProductLength-unit", ""),
    ]


def test_documents_are_split_into_ready_and_quarantined_by_rules(spark, tmp_path):
    invalid_row = {
        "item_code": "BAD",
        "udf_upc": "12",
        "ship_weight": Decimal(-1),
        "main_units": "A|",
    }
    documents_df = build_documents(create_df(spark, SNAPSHOT, [PRODUCT, invalid_row]))

    result = exports.quarantine_invalid_documents(documents_df, str(tmp_path))
    assert list(collect_multiset(result.ready, "identifier")) == [("SKU-1",)]
    assert set(
        collect_multiset(
            result.quarantined.selectExpr("identifier", "inline(violations)")
        )
    ) == {
        ("BAD", "UPC", "bad_barcode", "12"),
        ("BAD", "product_weight", "negative_amount", "-1.00"),
        ("BAD", "mainUnit", "empty_token", None),
    }

    no_rules_result = exports.quarantine_invalid_documents(
        documents_df, str(tmp_path), rules=[]
    )
    assert (no_rules_result.ready.count(), no_rules_result.quarantined.count()) == (
        2,
        0,
    )


def test_rule_with_unknown_field_is_rejected(spark):
    documents_df = build_documents(create_df(spark, SNAPSHOT, []))
    with pytest.raises(ValueError, match="unknown fields: EAN"):
        validation.check_documents(documents_df, [validation.barcode("EAN", 13)])
