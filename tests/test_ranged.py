from random import Random

import pytest

from nightshelf.model.schemas import PIM_PRODUCT
from nightshelf.operators.catalog import merge_into_catalog
from nightshelf.sinks.catalog import CatalogTable
from tests.support import collect_dict, create_df

CODES = [f"P{number:03d}" for number in range(0, 200, 2)]


def products(spark, codes, title):
    values = [{"code": "Title70", "data": title}]
    rows = [
        {"identifier": code, "enabled": True, "attribute_values": values}
        for code in codes
    ]
    return create_df(spark, PIM_PRODUCT, rows)


def collect_titles(df):
    return collect_dict(
        df.selectExpr("*", "attribute_values[0].data AS title"), "identifier", "title"
    )


@pytest.fixture
def table(spark, tmp_path):
    catalog = CatalogTable(spark, str(tmp_path / "the catalog"), rows_per_file=10)
    catalog.save(products(spark, CODES, "old"))
    return catalog


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    files_before = table.ranges()
    updates_df = products(spark, ["P020", "P038", "P039", "P101", "P198", "Z"], "new")
    assert [file.first for file in table.files_spanning(updates_df)] == [
        b"P020",
        b"P100",
        b"P180",
    ]
    table.merge(updates_df)
    replaced_files = [file for file in files_before if file not in table.ranges()]
    assert [file[1:3] for file in replaced_files] == [
        (b"P020", b"P038"),
        (b"P180", b"P198"),
    ]
    assert collect_titles(table.read()) == collect_titles(
        merge_into_catalog(table.read(1), updates_df)
    )
    assert len(table.ranges()) == len(files_before) + 1
    assert collect_titles(table.read(1)) == dict.fromkeys(CODES, "old")
    assert table.unused_files(keep_versions=1) == sorted(
        file.path for file in replaced_files
    )
    assert table.unused_files(keep_versions=2) == []


def test_merge_matches_products_across_overlapping_key_ranges(spark, table):
    rng = Random(1)
    expected = dict.fromkeys(CODES, "old")
    edge_case_codes = ["", "P0", "P101", "Ａ", "😀"]
    batches = [
        edge_case_codes,
        [],
        rng.sample(CODES, 4),
        edge_case_codes[1:] + CODES[:1],
    ]
    for batch_id, codes in enumerate(batches):
        table.merge(products(spark, codes, str(batch_id)))
        expected |= dict.fromkeys(codes, str(batch_id))
        assert collect_titles(table.read()) == expected

    table.save(table.read())
    ranges = table.ranges()
    assert all(left.last < right.first for left, right in zip(ranges, ranges[1:]))


def test_adopted_table_is_not_copied_or_modified(spark, tmp_path):
    source = str(tmp_path / "their table")
    products(spark, CODES, "old").repartition(4).write.parquet(source)
    table = CatalogTable(spark, str(tmp_path / "ours"))
    table.adopt(source)
    table.merge(products(spark, ["P010"], "new"))
    assert sum("/their table/" in file.path for file in table.ranges()) == 3
    assert collect_titles(table.read()) == collect_titles(
        spark.read.parquet(source)
    ) | {"P010": "new"}


def test_disable_rewrites_product_and_referencing_files_only_once(spark, table):
    table.merge(
        create_df(
            spark, PIM_PRODUCT, [("P190", True, [], {"related": ["P010", "P012"]})]
        )
    )
    removed_df = create_df(spark, "identifier string", [("P010",)])
    before, after_first, after_second = (
        set(table.ranges(v)) for v in (2, *map(table.disable, [removed_df] * 2))
    )
    assert (len(before - after_first), after_first) == (2, after_second)
    updated_df = table.read().filter("NOT enabled OR associations IS NOT NULL")
    assert collect_dict(updated_df, "identifier", "associations.related") == {
        "P010": None,
        "P190": ["P012"],
    }


def test_failed_merge_leaves_catalog_unchanged(spark, table):
    with pytest.raises(Exception, match="the disk is full"):
        keys = products(spark, ["P010"], "new").select("identifier")
        table.rewrite(
            keys, lambda df: df.filter("raise_error('the disk is full') IS NULL")
        )
    assert (table.versions(), table.read().count()) == ([1], 100)


def test_first_merge_creates_catalog(spark, tmp_path):
    table = CatalogTable(spark, str(tmp_path))
    assert collect_titles(table.read(table.merge(products(spark, ["A"], "new")))) == {
        "A": "new"
    }
