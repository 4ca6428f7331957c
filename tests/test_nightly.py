from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightshelf import cli
from nightshelf.jobs.nightly import Step, SyncOptions, run_sync, seed_state
from nightshelf.jobs.policies import ContentSyncPolicy, ByKey
from nightshelf.jobs.resend import resend_failures
from nightshelf.jobs.scope import Scope
from nightshelf.jobs.state import snapshot_state
from nightshelf.operators.changes import ClearingLimit, DeletionLimit
from nightshelf.sinks.history import SnapshotHistory
from nightshelf.sinks.publish import RequestLimits
from nightshelf.storage import files
from nightshelf.transports.remote import RemotePim
from nightshelf.transports.stand_in import (
    accepting_pim,
    single_item_pim,
    stand_in_pim,
    with_outage,
)
from tests.recording import RecordingTransport
from tests.support import collect_multiset, collect_dict, physical_plan, make_sources

DAY = date(2025, 3, 7)
NEXT_DAY = date(2025, 3, 8)
OLD, NEW = ({"standard_unit_price": Decimal(price)} for price in (1, 2))
PREVIOUS_PRODUCTS = {"same": OLD, "edited": OLD, "edited badly": OLD, "removed": OLD}
CURRENT_PRODUCTS = {
    "same": OLD,
    "edited": NEW,
    "edited badly": NEW | {"udf_upc": "12"},
    "added": NEW,
    "added badly": NEW | {"accessories": "same|"},
}
CHANGED_CODES = ["added", "added badly", "edited", "edited badly"]
STATE_BEFORE = dict.fromkeys(PREVIOUS_PRODUCTS, 1)
STATE_AFTER = {"same": 1, "edited": 2, "edited badly": 1, "added": 2}


@dataclass
class NightlySyncHarness:
    """Run syncs of today's sources against a state seeded with yesterday's products."""

    spark: SparkSession
    folder: Path

    def __post_init__(self):
        self.state_dir = str(self.folder / "state")
        self.yesterday = self.sources("yesterday", PREVIOUS_PRODUCTS)
        self.today = self.sources("today", CURRENT_PRODUCTS)
        self.pim = RecordingTransport(self.folder / "requests")
        seed_state(self.yesterday, self.state_dir)

    def sources(self, name, products):
        products_with_titles = {
            code: row | {"title70": code} for code, row in products.items()
        }
        return make_sources(self.spark, self.folder / name, products_with_titles)

    def sync(self, day=DAY, transport=None, sources=None, **kwargs):
        dirs = (self.state_dir, str(self.folder / "output"))
        transport = transport or self.pim.transport
        return run_sync(sources or self.today, *dirs, day, transport, **kwargs)

    def saved_prices(self):
        state = snapshot_state(self.spark, self.state_dir)
        return collect_dict(state.read(), "item_code", "standard_unit_price")


@pytest.fixture
def shop(spark, tmp_path):
    return NightlySyncHarness(spark, tmp_path)


def assert_finished_normally(shop, run):
    assert shop.pim.sent("values") == shop.pim.sent("associations") == CHANGED_CODES
    assert shop.saved_prices() == STATE_AFTER
    assert run.state.versions() == [1, 2]
    assert sorted(collect_multiset(run.outputs.error_report()).elements()) == [
        (20250307, "added badly", None, None, 422, "empty product code"),
        (20250307, "edited badly", 422, "bad UPC", None, None),
    ]
    assert collect_dict(run.outputs.alerts(), "kind", "title") == {
        "validation": "PIM Sync Product Data/Associations Validations errors - 25/03/07(2)"
    }


def test_run_records_sends_reports_and_commits(shop):
    run = shop.sync()
    assert_finished_normally(shop, run)
    assert collect_dict(run.outcomes(), "identifier", "outcome") == {
        "added": "accepted",
        "edited": "accepted",
        "added badly": "failed",
        "edited badly": "failed",
        "removed": "not_sent",
    }
    assert (
        sorted(collect_dict(run.documents(), "identifier", "enabled")) == CHANGED_CODES
    )
    assert len(list(shop.folder.glob("output/transport_errors/*/during=*"))) == 2
    assert run.outputs.transport_errors().isEmpty()


def test_failed_products_are_retried_until_no_changes_remain(shop, tmp_path):
    shop.sync()
    lenient_pim = RecordingTransport(tmp_path / "later requests", accepting_pim)
    shop.sync(NEXT_DAY, lenient_pim.transport)
    noop_run = shop.sync(date(2025, 3, 9), lenient_pim.transport)

    assert lenient_pim.sent("values") == ["added badly", "edited badly"]
    assert (
        noop_run.outcomes().count(),
        noop_run.documents().count(),
        noop_run.committed_version,
    ) == (0, 0, 4)
    assert [path.parent.name for path in tmp_path.glob("output/*/run=20250309")] == [
        "journal"
    ]
    assert set(collect_multiset(noop_run.outputs.alerts(), "run_id")) == {(20250307,)}
    assert sorted(shop.saved_prices()) == sorted(CURRENT_PRODUCTS)


def test_run_resumed_after_every_step_matches_uninterrupted_run(shop):
    shop.sync(stop_after=Step.COMPARE)
    for step in list(Step)[1:]:
        assert shop.saved_prices() == STATE_BEFORE
        run = shop.sync(sources=shop.yesterday, stop_after=step)
    shop.sync()
    assert_finished_normally(shop, run)
    assert set(collect_multiset(run.responses(), "phase", "attempt")) == {
        ("values", 4),
        ("associations", 5),
    }


def test_steps_are_idempotent_when_rerun_after_crash(shop):
    shop.sync()
    for step in (Step.REPORT, Step.COMMIT):
        (shop.folder / f"output/journal/run=20250307/steps/{step}.json").unlink()
    assert_finished_normally(shop, shop.sync())


def test_superseded_run_sends_nothing(shop):
    shop.sync(stop_after=Step.RECORD_DOCUMENTS)
    shop.sync(NEXT_DAY, sources=shop.yesterday)
    with pytest.raises(RuntimeError, match="outdated documents"):
        shop.sync()
    assert shop.pim.requests() == []


def test_outage_is_logged_raises_alert_and_leaves_changes_pending(shop):
    run = shop.sync(transport=with_outage(stand_in_pim, "values", 'lost, "again"\n'))
    assert shop.saved_prices() == {"same": 1, "edited": 1, "edited badly": 1}
    assert set(
        collect_multiset(
            run.outputs.transport_errors(), "phase", "message", "phase_fail_count"
        )
    ) == {("values", 'lost, "again"\n', 4)}
    alerts_df = run.outputs.alerts(run.run_id)
    assert collect_dict(alerts_df, "kind", "item_count") == {
        "values_transport": 4,
        "validation": 1,
    }
    log_dir = Path(collect_dict(alerts_df, "kind", "report_path")["values_transport"])
    assert "again" in "".join(part.read_text() for part in log_dir.glob("part-*"))


def test_content_policy_blocks_state_update_only_on_unanswered_requests(shop):
    options = SyncOptions(policy=ContentSyncPolicy())
    shop.sync(DAY, with_outage(stand_in_pim, "associations", "lost"), options=options)
    assert shop.saved_prices() == STATE_BEFORE

    for day in (NEXT_DAY, date(2025, 3, 9)):
        shop.sync(day, options=options)
    assert shop.pim.sent("values") == [*CHANGED_CODES, "removed"]
    assert shop.saved_prices() == dict.fromkeys(CHANGED_CODES, 2) | {"same": 1}


def test_failures_can_be_resent_from_stored_responses(shop):
    outputs = shop.sync().outputs
    later_sources = shop.sources("later", {"edited badly": NEW})
    outcomes_df = resend_failures(
        later_sources, outputs.responses(), stand_in_pim, outputs, run_id=1
    )
    assert collect_dict(outcomes_df, "identifier", "outcome") == {
        "edited badly": "accepted",
        "added badly": "gone",
    }
    with pytest.raises(FileExistsError, match="run 1 "):
        resend_failures(
            later_sources, outputs.responses(), stand_in_pim, outputs, run_id=1
        )


def test_seed_state_does_not_overwrite_existing_state(shop):
    with pytest.raises(FileExistsError):
        seed_state(shop.today, shop.state_dir)


def test_out_of_scope_changes_are_not_sent_and_stay_pending(shop):
    sources = shop.sources(
        "typed", CURRENT_PRODUCTS | {"added": NEW | {"product_type": "D"}}
    )
    scoped_run = shop.sync(
        sources=sources, options=SyncOptions(scope=Scope(product_type="D"))
    )
    assert collect_multiset(scoped_run.outcomes(), "outcome") == {
        ("accepted",): 1,
        ("held",): 3,
        ("not_sent",): 1,
    }
    assert shop.pim.sent("values") == list(
        collect_dict(scoped_run.documents(), "identifier", "enabled")
    )
    assert scoped_run.outputs.alerts().isEmpty()
    shop.sync(NEXT_DAY, sources=sources)
    assert (shop.pim.sent("values"), shop.saved_prices()) == (
        CHANGED_CODES,
        STATE_AFTER,
    )
    with pytest.raises(ValueError, match="by key"):
        SyncOptions(policy=ContentSyncPolicy(), scope=Scope(active_only=True))


def test_snapshot_is_filtered_by_warehouse(shop):
    run = shop.sync(options=SyncOptions(scope=Scope("001")), stop_after=Step.COMPARE)
    assert collect_multiset(run.changes(), "change_type") == {("delete",): 4}


def test_per_item_run_records_lines_logs_failures_and_raises_one_alert(shop, tmp_path):
    pim = RecordingTransport(tmp_path / "single requests", single_item_pim)
    run = shop.sync(transport=pim.transport, options=SyncOptions(per_item=True))
    assert [len(request["payloads"]) for request in pim.requests()] == [1] * 4
    assert (
        shop.spark.read.text(run.outputs.locate("document_lines", run.run_id)).count()
        == 4
    )
    assert collect_multiset(run.outputs.item_errors(run.run_id)) == {
        ("edited badly", "bad UPC"): 1
    }
    assert collect_dict(run.outputs.alerts(), "title", "report_path") == {
        "PIM Sync Product Data Failure (1) - 25/03/07": run.outputs.locate(
            "item_errors"
        )[0]
    }
    assert shop.saved_prices() == STATE_AFTER | {"added badly": 2}


def test_corrupt_extract_blocks_run_and_resume_but_not_next_run(shop):
    options = SyncOptions(guard=ClearingLimit(share=0.5, products=2))
    corrupt_sources = shop.sources(
        "broken", CURRENT_PRODUCTS | {"same": {}, "edited": {}}
    )
    for _ in range(2):
        run = shop.sync(sources=corrupt_sources, options=options)
    assert (run.stopped_by, run.state.versions()) == (["standard_unit_price"], [1])
    assert (set(collect_multiset(run.outcomes(), "outcome")), shop.pim.requests()) == (
        {("stopped",)},
        [],
    )
    (alert,) = run.outputs.alerts().collect()
    assert alert.description.endswith(": standard_unit_price")
    assert (
        shop.spark.read.parquet(alert.report_path).filter("stop").first().cleared == 2
    )

    assert shop.sync(NEXT_DAY, options=options).stopped_by == []
    assert shop.saved_prices() == STATE_AFTER


@pytest.mark.parametrize(
    "policy", [ByKey(), ContentSyncPolicy()], ids=["by key", "by content"]
)
def test_empty_or_truncated_extract_sends_and_commits_nothing(shop, policy):
    options = SyncOptions(policy=policy, deletion_limit=DeletionLimit(share=0.25))
    for run_id, remaining in ((4, {}), (2, {"same": OLD, "edited": NEW})):
        run = shop.sync(
            sources=shop.sources(f"cut {run_id}", remaining),
            options=options,
            run_id=run_id,
        )
        assert (run.stopped_by, run.turnover()) == (["item_code"], (4, 0, run_id))
        (alert,) = run.outputs.alerts(run_id).collect()
        assert (
            shop.spark.read.parquet(alert.report_path).first().cleared_share
            == run_id / 4
        )
    assert (run.state.versions(), shop.pim.requests()) == ([1], [])

    run_at_limit = shop.sync(options=options)
    assert (run_at_limit.turnover(), run_at_limit.committed_version) == ((4, 2, 1), 2)


def test_empty_initial_load_does_not_trigger_guards(shop, tmp_path):
    options = SyncOptions(guard=ClearingLimit(), deletion_limit=DeletionLimit(share=0))
    dirs = (str(tmp_path / "new state"), str(tmp_path / "new output"))
    run = run_sync(shop.sources("nothing", {}), *dirs, DAY, stand_in_pim, options)
    assert (run.stopped_by, run.turnover(), run.state.read().count()) == (
        [],
        (0, 0, 0),
        0,
    )
    with pytest.raises(ValueError, match="below 1"):
        DeletionLimit(share=20)


def test_incremental_run_does_not_shuffle_or_rewrite_state(shop, only_shuffles):
    state = shop.sync().state
    files_before = set(state.read().inputFiles())
    shop.sync(NEXT_DAY, sources=shop.sources("later", CURRENT_PRODUCTS | {"same": NEW}))
    assert shop.saved_prices() == STATE_AFTER | {"same": 2}
    assert (
        collect_dict(state.read(2), "item_code", "standard_unit_price") == STATE_AFTER
    )
    (added_file,) = set(state.read().inputFiles()) ^ files_before
    assert list(collect_multiset(shop.spark.read.parquet(added_file), "item_code")) == [
        ("same",)
    ]

    current_df = state.read(1)
    shuffles = [
        physical_plan(state.pair_with(current_df, v)).count("Exchange")
        for v in (1, 2, 3)
    ]
    assert shuffles == [2, 1, 1]


def test_object_store_run_avoids_renames_and_recovers_from_failed_marker_writes(
    shop, monkeypatch
):
    create_record = files.create_record
    failing_paths = ["/documents/", "/error_report/", "/alerts/", "/commits/"]

    def flaky_create_record(spark, path, record):
        if failing_paths and failing_paths[0] in path:
            raise ConnectionError(failing_paths.pop(0))
        create_record(spark, path, record)

    monkeypatch.setattr(files, "OBJECT_STORES", {"file"})
    monkeypatch.setattr(files, "create_record", flaky_create_record)
    monkeypatch.delattr(files, "move")
    options = SyncOptions(limits=RequestLimits(max_concurrent=2))
    outputs = shop.sync(options=options, stop_after=Step.COMPARE).outputs
    for failing_path in list(failing_paths):
        with pytest.raises(ConnectionError, match=failing_path):
            shop.sync(options=options)
        assert (outputs.locate(failing_path.strip("/")), shop.saved_prices()) == (
            [],
            STATE_BEFORE,
        )
    assert_finished_normally(shop, shop.sync(options=options))


def test_history_records_accepted_changes_and_rollback_restores_state(
    shop, monkeypatch
):
    history_dir = str(shop.folder / "history")
    day_before = date(2025, 3, 6)
    history = SnapshotHistory(shop.spark, history_dir)
    paused_run = shop.sync(history_dir=history_dir, stop_after=Step.WRITE_STATE)
    assert history.table.versions() == []
    history.start(paused_run.state.read(), day_before)
    shop.sync(history_dir=history_dir)
    assert (
        collect_dict(history.as_of(DAY), "item_code", "standard_unit_price")
        == STATE_AFTER
    )

    monkeypatch.setattr(RemotePim, "from_environment", RemotePim.dry_run)
    dir_args = [
        "--history",
        history_dir,
        "--state",
        shop.state_dir,
        "--output",
        f"{shop.folder}/output",
    ]
    rollback_args = ["rollback", *dir_args, "--run-id", "1", "--to"]
    with pytest.raises(SystemExit, match="no night up to"):
        cli.main([*rollback_args, "2025-03-05"])
    cli.main([*rollback_args, str(day_before)])
    assert shop.saved_prices() == STATE_BEFORE

    shop.sync(history_dir=history_dir)
    assert history.table.versions() == [1, 2]
