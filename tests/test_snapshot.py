from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from nightshelf.model import schemas
from nightshelf.operators.audits import encoding_problems
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.snapshot import (
    build_snapshot,
    build_content_extract,
    current_rows,
)
from nightshelf.sources.tables import read_sources
from tests.awkward_tables import write_tables
from tests.support import (
    collect_multiset,
    collect_dict,
    create_df,
    physical_plan,
    make_sources,
)


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    return read_sources(spark, awkward_dir)


def web_tables(sources):
    names = ("web_general", "web_product_info", "web_google", "web_product_line")
    return [getattr(sources, name) for name in names]


def test_snapshot_matches_declared_schema(sources):
    expected_schema = schemas.SNAPSHOT.simpleString()
    assert len(schemas.SNAPSHOT) == 96
    assert build_snapshot(sources).schema.simpleString() == expected_schema
    assert current_rows(sources).schema.simpleString() == expected_schema


def test_missing_column_is_named_in_error(spark, tmp_path):
    write_tables(tmp_path, {})
    path = tmp_path / "web_google.parquet"
    pq.write_table(pq.read_table(path).drop_columns("google_id"), path)
    with pytest.raises(ValueError, match="web_google lacks the columns google_id"):
        read_sources(spark, str(tmp_path))


@pytest.mark.parametrize("require_info", [True, False])
def test_deduplicating_before_and_after_joins_is_equivalent(sources, require_info):
    expected_df = preferred_rows(build_snapshot(sources, require_info=require_info))
    assert collect_multiset(
        current_rows(sources, require_info=require_info)
    ) == collect_multiset(expected_df)


def test_column_pruning_preserves_values_and_skips_long_text_columns(sources):
    columns = ["ship_weight", "title70", "item_width"]
    pruned_df = current_rows(sources, columns)
    assert collect_multiset(pruned_df) == collect_multiset(
        current_rows(sources), "item_code", *columns
    )
    assert "description" not in physical_plan(pruned_df)


def test_general_content_requires_info_row_by_default(spark, tmp_path):
    full_sources = make_sources(spark, tmp_path / "tables", {"A": {"magento_id": 7}})
    sources_without_info = replace(
        full_sources, web_product_info=full_sources.web_product_info.limit(0)
    )
    assert collect_dict(
        build_snapshot(sources_without_info), "item_code", "magento_id"
    ) == {"A": None}
    lenient_df = build_snapshot(sources_without_info, require_info=False)
    assert collect_dict(lenient_df, "item_code", "magento_id") == {"A": 7}


@pytest.mark.parametrize("require_info", [True, False])
def test_salting_hot_keys_preserves_snapshot(sources, require_info):
    salted_df = build_snapshot(sources, require_info=require_info, rows_per_share=1)
    assert collect_multiset(salted_df) == collect_multiset(
        build_snapshot(sources, require_info=require_info)
    )


def test_salting_hot_keys_preserves_content_extract(sources):
    salted_df = build_content_extract(*web_tables(sources), rows_per_share=1)
    assert collect_multiset(salted_df) == collect_multiset(
        build_content_extract(*web_tables(sources))
    )


def test_join_spreads_duplicate_rows_across_tasks(spark, tmp_path, only_shuffles):
    full_sources = make_sources(spark, tmp_path / "tables", {"HOT": {}})
    duplicates_df = create_df(
        spark, schemas.WEB_PRODUCT_INFO, [{"item_code": "HOT"}] * 4000
    )
    snapshot = build_snapshot(
        replace(full_sources, web_product_info=duplicates_df), rows_per_share=50
    )
    rows_per_task = collect_multiset(snapshot.selectExpr("spark_partition_id()"))
    assert rows_per_task.total() == 4000
    assert max(rows_per_task.values()) < 4000 / 3


def test_partially_deduplicates_keys_before_shuffle(sources):
    plan = physical_plan(preferred_rows(sources.web_product_info))
    assert "row_number(), 1, Partial" in plan[plan.index("Exchange") :]


def test_detects_invalid_utf8_split_across_adjacent_columns(spark):
    # Deliberately corrupt text: a two-byte UTF-8 character split across two columns.
    df = spark.sql(
        "SELECT 'A' AS item_code, string(x'01C3') AS one, string(x'A9') AS two"
    )
    assert set(collect_multiset(encoding_problems(df))) == {
        ("A", "one", "invalid_utf8"),
        ("A", "two", "invalid_utf8"),
    }
