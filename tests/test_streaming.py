"""Streaming jobs match their batch operators despite out-of-order data, restarts and replays."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from nightshelf.model.schemas import INT, TEXT, schema_of
from nightshelf.operators import failures, responses
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.snapshot import build_snapshot
from nightshelf.sources.tables import read_table
from nightshelf.streaming import products as products_module
from nightshelf.streaming.products import ChangeFeed, ContentUpsert, ItemSync
from nightshelf.streaming.responses import (
    FailureRates,
    LiveErrorReport,
    OutageSessions,
    ProductStatus,
    ResponseIngest,
)
from nightshelf.streaming.tables import UpsertTable
from tests.support import (
    collect_multiset,
    collect_dict,
    create_df,
    physical_plan,
    make_sources,
)


class StreamHarness:
    """Deliver each batch as a file to a new job instance, simulating a restart."""

    def __init__(self, spark, folder, job_type, **settings):
        self._inbox = folder / "inbox"
        self._inbox.mkdir()
        self._new_job = lambda: job_type(spark, str(folder / "job"), **settings)

    def deliver(self, rows, crash=False):
        job = self._new_job()
        table = pa.Table.from_pylist(rows, to_arrow_schema(job.input_schema))
        pq.write_table(
            table, self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet"
        )
        if crash:
            self._crash_after_processing()
        job.start(job.read_inbox(str(self._inbox))).awaitTermination()
        return job.result()

    def _crash_after_processing(self):
        job = self._new_job()
        original_process = job.process

        def process_and_crash(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise RuntimeError("crash before the checkpoint")

        job.process = process_and_crash
        with pytest.raises(
            StreamingQueryException, match="crash before the checkpoint"
        ):
            job.start(job.read_inbox(str(self._inbox))).awaitTermination()


def response(response_id, minute_offset, status_code=None, phase="values"):
    return {
        "response_id": response_id,
        "run_id": 1,
        "phase": phase,
        "request_id": response_id,
        "identifier": "A",
        "status_code": status_code,
        "received_at": datetime(2025, 1, 1, 23, 50) + timedelta(minutes=minute_offset),
    }


@pytest.mark.parametrize(
    ("job_type", "table", "in_batch"),
    [
        (ResponseIngest, "pim_response", lambda df: df.distinct()),
        (ProductStatus, "pim_response", responses.product_status),
        (LiveErrorReport, "pim_response", responses.error_report),
        (
            FailureRates,
            "pim_response",
            lambda df: failures.failure_rates(df.distinct()),
        ),
        (OutageSessions, "pim_response", lambda df: failures.outages(df.distinct())),
        (ContentUpsert, "web_product_info", preferred_rows),
    ],
)
def test_stream_matches_batch_despite_reordering_restarts_and_replays(
    spark, tmp_path, awkward_rows, awkward_dir, job_type, table, in_batch
):
    rows = random.Random(5).sample(awkward_rows[table], len(awkward_rows[table]))
    harness = StreamHarness(spark, tmp_path, job_type)
    harness.deliver(rows[::2])
    harness.deliver(rows[1:-9:2], crash=True)
    result_df = harness.deliver(rows[-10:])
    expected_df = in_batch(read_table(spark, awkward_dir, table))
    assert collect_multiset(result_df, *expected_df.columns) == collect_multiset(
        expected_df
    )


def test_ingested_responses_are_partitioned_by_date(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ResponseIngest)
    assert harness.deliver([]).isEmpty()
    ingested_df = harness.deliver([response(1, 0, 204), response(2, 10)])
    assert collect_dict(ingested_df, "response_id", "outcome") == {
        1: "accepted",
        2: "unanswered",
    }
    assert sorted(
        path.name for path in tmp_path.glob("job/responses/received_date=*")
    ) == [
        "received_date=2025-01-01",
        "received_date=2025-01-02",
    ]


def test_only_newer_responses_clear_a_rejection(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LiveErrorReport)
    status_columns = (
        "status_code_data_sync_error",
        "status_code_associations_sync_error",
    )
    harness.deliver([response(1, 5, 422, "associations")])
    report_df = harness.deliver(
        [response(2, 4, 400), response(3, 0, 204, "associations")]
    )
    assert collect_multiset(report_df, *status_columns) == {(400, 422): 1}
    assert harness.deliver(
        [response(4, 9, 204), response(5, 9, None, "associations")]
    ).isEmpty()


def test_late_responses_merge_and_extend_outage_sessions_across_midnight(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, OutageSessions)
    sessions_df = harness.deliver(
        [response(1, -10), response(2, 0), response(3, 20), response(4, 3000)]
    )
    assert collect_multiset(sessions_df, "responses") == {(2,): 1, (1,): 2}
    assert collect_multiset(harness.deliver([response(5, 10)]), "responses") == {
        (4,): 1,
        (1,): 1,
    }
    assert collect_multiset(
        harness.deliver([response(6, -20)]), "responses", "products"
    ) == {(5, 1): 1, (1, 1): 1}


def test_window_spanning_midnight_counts_both_days(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, FailureRates)
    harness.deliver([response(1, 5, 204)])
    rates_df = harness.deliver([response(2, 10, 422)])
    assert collect_multiset(rates_df, "responses", "failure_rate") == {
        (1, 0.0): 1,
        (2, 0.5): 2,
        (1, 1.0): 1,
    }


def test_outbox_receives_each_changed_item_exactly_once(spark, tmp_path):
    sources = make_sources(
        spark, tmp_path / "tables", {"same": {}, "edited": {}, "new": {}}
    )
    previous_df = build_snapshot(sources).where("item_code <> 'new'")
    harness = StreamHarness(
        spark, tmp_path, ItemSync, sources=sources, previous=previous_df
    )
    harness.deliver([{"item_code": "same"}, {"item_code": "new "}], crash=True)
    edited_item = {"item_code": "edited", "ship_weight": Decimal(2)}
    outbox_df = harness.deliver(
        [edited_item, {"item_code": "new"}, {"item_code": "not stocked"}]
    )
    assert sorted(
        collect_multiset(
            outbox_df, "source_code", "identifier", "change_type"
        ).elements()
    ) == [
        ("edited", "edited", "update"),
        ("new", "new", "insert"),
        ("new ", "new", "insert"),
    ]


@pytest.mark.parametrize(
    ("job_type", "table", "rows"),
    [(LiveErrorReport, "verdicts", 1), (FailureRates, "counts", 3)],
)
def test_small_batch_after_large_batch_writes_only_its_delta(
    spark, tmp_path, job_type, table, rows
):
    harness = StreamHarness(spark, tmp_path, job_type)
    harness.deliver(
        [response(n, 5, 422) | {"identifier": f"P{n}"} for n in range(5_000)]
    )
    existing_paths = set(tmp_path.glob(f"job/{table}/data/*"))
    harness.deliver([response(-1, 6, 204, "associations") | {"identifier": "P7"}])
    (new_path,) = set(tmp_path.glob(f"job/{table}/data/*")) - existing_paths
    written_rows = pq.read_table(new_path).to_pylist()
    assert [(row.get("responses", 1), row.get("values")) for row in written_rows] == [
        (1, None)
    ] * rows


def test_item_batches_do_not_reread_static_tables(spark, tmp_path):
    sources = make_sources(spark, tmp_path / "tables", {"same": {}, "new": {}})
    previous_df = build_snapshot(sources).where("item_code = 'same'")
    job = ItemSync(spark, str(tmp_path / "job"), sources, previous_df)
    items = [{"item_code": "same"}, {"item_code": "new"}]
    batch_df = job.prepare(create_df(spark, job.input_schema, items))
    for table_path in (tmp_path / "tables").iterdir():
        table_path.write_bytes(b"")
    job.process(batch_df, 0)
    assert collect_multiset(job.result(), "identifier") == {("new",): 1}


def test_late_rows_insert_update_and_retract_change_feed_entries(spark, tmp_path):
    def deliver_titles(titles_by_day, **options):
        rows = [
            {"item_code": "P", "snapshot_date": date(2025, 1, day), "title70": title}
            for day, title in titles_by_day.items()
        ]
        changes_df = harness.deliver(rows, **options)
        changes_df = changes_df.selectExpr("day(snapshot_date)", "day(previous_date)")
        return sorted(collect_multiset(changes_df).elements())

    harness = StreamHarness(spark, tmp_path, ChangeFeed)
    assert deliver_titles({2: "A", 4: "B", 6: "B"}) == [(2, None), (4, 2)]
    assert deliver_titles({1: "A", 3: "B", 5: "A"}, crash=True) == [
        (1, None),
        (3, 2),
        (5, 4),
        (6, 5),
    ]


@pytest.mark.parametrize("bucket_by", [None, "key"])
def test_compaction_keeps_last_write_per_key(spark, tmp_path, bucket_by):
    schema = schema_of(key=TEXT, value=INT)
    options = {"compact_every": 2, "bucket_by": bucket_by}
    table = UpsertTable.last_write_wins(
        spark, str(tmp_path), schema, ["key"], **options
    )
    for rows in ([("a", 9), (None, 9)], [("b", 9)], [("a", 2)], [(None, 1)]):
        table.upsert(create_df(spark, schema, rows))
    assert collect_dict(table.read(), "key", "value") == {"a": 2, "b": 9, None: 1}
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_change_feed_shuffles_rows_only_on_ingest(
    spark, tmp_path, written_plans, monkeypatch
):
    def make_batch(*day_title_pairs):
        rows = [
            {"item_code": "A", "snapshot_date": date(2025, 1, day), "title70": title}
            for day, title in day_title_pairs
        ]
        return create_df(spark, ChangeFeed.input_schema, rows)

    monkeypatch.setattr(products_module, "ROWS_PER_SHARE", 2)
    job = ChangeFeed(spark, str(tmp_path))
    job.process(make_batch((1, "old"), (3, "new")), 0)
    job.process(make_batch((2, "new"), (2, "new"), (2, "other")), 1)
    # Each batch writes item codes, rows and feed entries. The entries write shuffles the codes.
    assert [plan.count("Exchange") for plan in written_plans] == [1, 1, 1, 1, 2, 1]
    assert "Exchange" not in physical_plan(job.result())
    assert collect_dict(job.result(), "snapshot_date", "change_type") == {
        date(2025, 1, 1): "insert",
        date(2025, 1, 2): "update",
    }
