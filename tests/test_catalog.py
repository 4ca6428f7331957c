import re

import pytest

from nightshelf.model.schemas import PIM_PRODUCT
from nightshelf.operators import catalog
from nightshelf.operators.snapshot import current_rows
from nightshelf.sources.tables import read_sources, read_table
from nightshelf.storage.scratch import materialize
from tests.support import collect_multiset, physical_plan


@pytest.fixture(scope="module")
def held(spark, awkward_dir):
    return read_table(spark, awkward_dir, "pim_product")


@pytest.fixture(scope="module")
def current(spark, awkward_dir):
    return materialize(current_rows(read_sources(spark, awkward_dir)), "current")


def products(df):
    assert df.schema.simpleString() == PIM_PRODUCT.simpleString()
    return df.orderBy("identifier").collect()


def test_merge_is_idempotent(held, current):
    updates_df = catalog.build_catalog_products(current)
    merged_df = catalog.merge_into_catalog(held, updates_df)
    assert products(merged_df) == products(
        catalog.merge_into_catalog(merged_df, updates_df)
    )


def merge_plan(catalog_df, current_df):
    updates_df = materialize(catalog.build_catalog_products(current_df), "sent")
    merged_df = catalog.merge_into_catalog(catalog_df, updates_df)
    merged_df.collect()
    return physical_plan(merged_df).partition("== Initial Plan ==")[0]


def test_small_change_set_merges_without_shuffle(held, current):
    assert "Exchange hashpartitioning" not in merge_plan(held, current)


def test_large_change_set_shuffles_catalog_once(held, current, only_shuffles):
    # One shuffle each for the catalog, the updates and the updates' identifiers.
    assert (
        len(re.findall(r"- Exchange hashpartitioning", merge_plan(held, current))) == 3
    )


def test_full_sync_leaves_only_stale_values_and_pim_only_products_as_drift(
    held, current
):
    merged_df = catalog.merge_into_catalog(
        held, catalog.build_catalog_products(current)
    )
    problems = set(
        collect_multiset(catalog.detect_catalog_drift(current, merged_df), "problem")
    )
    assert problems == {("only_in_pim",), ("value_stale",)}


def test_disable_is_idempotent_and_preserves_products_and_attributes(
    spark, awkward_dir, held
):
    items_df = read_table(spark, awkward_dir, "erp_item")
    first_df = catalog.disable_products(held, catalog.removed_products(held, items_df))
    second_df = catalog.disable_products(
        first_df, catalog.removed_products(first_df, items_df)
    )
    assert products(first_df) == products(second_df) != products(held)
    assert [p.attribute_values for p in products(first_df)] == [
        p.attribute_values for p in products(held)
    ]
