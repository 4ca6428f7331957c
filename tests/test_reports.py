import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nightshelf.operators import alerts, failures
from nightshelf.operators.responses import error_report
from nightshelf.plans.responses import sync_alerts
from nightshelf.plans.responses_sql import ALERT_TITLES_SQL, REJECTION_EPISODES_SQL
from nightshelf.sinks.outputs import Outputs
from nightshelf.sources.tables import read_table
from tests.support import assert_matches_sql, collect_multiset


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


@pytest.fixture
def log(spark, awkward_dir):
    return read_table(spark, awkward_dir, "pim_response")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_alerts_have_expected_titles_and_existing_report_paths(request, spark, tables):
    tables_dir = request.getfixturevalue(tables)
    alerts_df = sync_alerts(spark, tables_dir)
    titles_df = alerts_df.drop("description", "assignees", "report_path")
    assert_matches_sql(titles_df, ALERT_TITLES_SQL, tables_dir)
    for alert in alerts_df.collect():
        assert alert.description and alert.assignees
        assert f"run={alert.run_id}" in alert.report_path
        assert any(Path(alert.report_path.removeprefix("file:")).glob("part-*.csv"))


def test_report_failures_uses_custom_routes_and_is_idempotent(log, outputs):
    route = alerts.AlertRoute("Title", "Text", "Night desk", ("ann", "bo"))
    routes = dict.fromkeys(alerts.DEFAULT_ROUTES, route)

    def run_report():
        outputs.report_failures(log, alerts.get_run_dates(log), routes)
        return (
            collect_multiset(outputs.alerts()),
            collect_multiset(outputs.error_report()),
            collect_multiset(outputs.transport_errors()),
        )

    assert run_report() == run_report()
    assert set(collect_multiset(outputs.alerts(), "folder", "assignees")) == {
        ("Night desk", "ann,bo")
    }


def test_every_alert_type_requires_a_route(log):
    with pytest.raises(ValueError, match="no route for"):
        alerts.build_alerts(log, {})


def test_each_run_with_rejections_has_a_sorted_report(log, outputs, only_shuffles):
    outputs.write_error_report(
        error_report(log.filter("run_id <> 2 OR status_code = 204"))
    )
    reports = list(map(Path, outputs.locate("error_report")))
    assert [report.name for report in reports] == ["run=1", "run=3", "run=4", "run=5"]
    for report in reports:
        identifiers = []
        for part in sorted(report.glob("part-*")):
            with part.open(newline="") as csv_file:
                identifiers += [row["identifier"] for row in csv.DictReader(csv_file)]
        assert identifiers == sorted(identifiers)


def test_written_documents_are_nested_sorted_and_overwritten_on_rerun(
    spark, awkward_dir, outputs, only_shuffles
):
    snapshot_df = read_table(spark, awkward_dir, "last_snapshot")
    for _ in range(2):
        outputs.write_documents(snapshot_df, run_id=1)
    parts = sorted(Path(*outputs.locate("documents", 1)).glob("part-*"))
    documents = [
        document for part in parts for document in pq.read_table(part).to_pylist()
    ]
    assert len(parts) > 1
    assert [d["identifier"] for d in documents] == sorted(
        row.item_code for row in snapshot_df.collect()
    )
    assert isinstance(documents[0]["associations"]["related"]["products"], list)


@pytest.mark.parametrize("slot_seconds", [1, 1800, 10**9])
def test_rejection_episodes_are_independent_of_time_bucket_size(
    log, awkward_dir, slot_seconds
):
    episodes = failures.find_rejection_episodes(log, slot_seconds)
    assert_matches_sql(episodes, REJECTION_EPISODES_SQL, awkward_dir)
