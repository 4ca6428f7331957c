"""Verify that each plan with a DuckDB reference query returns the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from nightshelf.cli import get_available_plans
from tests.support import assert_matches_sql, physical_plan

PLANS = get_available_plans()


def get_plan_sql(name):
    module_name = f"{PLANS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), f"{name.upper()}_SQL", None)


def check(spark, name, tables_dir):
    result_df = PLANS[name](spark, tables_dir)
    assert_matches_sql(result_df, get_plan_sql(name), tables_dir)
    for disallowed_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
    ):
        assert disallowed_operator not in physical_plan(result_df)


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir):
    """Yield a future for each selected test case, keyed by plan name and dataset.

    Checks run four at a time because a single check leaves most cores idle.
    """
    dataset_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if getattr(item, "function", None) is test_plan_matches_its_statement
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(check, spark, case[0], dataset_dirs[case[1]])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in PLANS if get_plan_sql(name)])
def test_plan_matches_its_statement(checks, name, tables):
    checks[name, tables].result()


def test_only_exempt_plans_lack_reference_sql():
    assert {name for name in PLANS if not get_plan_sql(name)} == {
        "approx_price_quantiles",
        "approx_snapshot_profile",
        "approx_weekly_products",
        "category_suggestions",
        "publish_to_remote_pim",
        "rejection_risk",
        "rejection_rules",
        "ship_weight_estimates",
        "sync_alerts",
    }
