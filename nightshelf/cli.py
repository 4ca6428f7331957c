"""Command-line interface. See `python -m nightshelf --help`; also runs via `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from nightshelf.jobs import nightly
from nightshelf.jobs.corrections import (
    Dispatch,
    backfill_attributes,
    repair_catalog,
    roll_back,
)
from nightshelf.jobs.policies import ContentSyncPolicy, ByKey
from nightshelf.jobs.resend import resend_failures
from nightshelf.jobs.retention import archive_old_responses, response_table
from nightshelf.jobs.scope import Scope
from nightshelf.jobs.state import snapshot_state
from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap
from nightshelf.operators.changes import ClearingLimit, DeletionLimit
from nightshelf.plans import (
    audits,
    catalog,
    changes,
    corrections,
    documents,
    extracts,
    links,
    predictions,
    publishing,
    responses,
    state,
    sync,
)
from nightshelf.session import build_session
from nightshelf.sinks.catalog import CatalogTable
from nightshelf.sinks.history import SnapshotHistory
from nightshelf.sinks.outputs import Outputs
from nightshelf.sinks.publish import RequestLimits
from nightshelf.sources.jdbc import Database
from nightshelf.sources.settings import read_attribute_map, read_configured_sources
from nightshelf.sources.tables import (
    Sources,
    read_sources,
    read_table,
    read_erp_and_content_sources,
)
from nightshelf.storage.published import locate
from nightshelf.storage.scratch import working_tables
from nightshelf.streaming import products as product_streams
from nightshelf.streaming import responses as response_streams
from nightshelf.streaming.base import StreamJob
from nightshelf.transports.remote import RemotePim

_PLAN_MODULES = (
    sync,
    extracts,
    changes,
    corrections,
    documents,
    publishing,
    state,
    catalog,
    responses,
    audits,
    links,
    predictions,
)

STREAM_JOBS = {
    "content": product_streams.ContentUpsert,
    "change-feed": product_streams.ChangeFeed,
    "responses": response_streams.ResponseIngest,
    "product-status": response_streams.ProductStatus,
    "error-report": response_streams.LiveErrorReport,
    "failure-rates": response_streams.FailureRates,
    "outages": response_streams.OutageSessions,
}


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in plans, keyed by name."""
    return get_public_functions(*_PLAN_MODULES)


@contextmanager
def _exit_on_config_error() -> Iterator[None]:
    """Exit with an error message instead of a traceback if a setting is missing or invalid."""
    try:
        yield
    except ValueError as error:
        raise SystemExit(f"nightshelf: {error}") from None


def _sources(options: argparse.Namespace) -> Sources:
    if options.tables:
        return read_sources(build_session(), options.tables)
    with _exit_on_config_error():
        if options.settings:
            return read_configured_sources(build_session(), options.settings)
        erp_db = Database.from_environment("ERP", connections=options.connections)
        content_db = Database.from_environment(
            "CONTENT", connections=options.connections
        )
    return read_erp_and_content_sources(build_session(), erp_db, content_db)


def _build_pim_client() -> RemotePim:
    with _exit_on_config_error():
        return RemotePim.from_environment()


def _build_request_limits(options: argparse.Namespace) -> RequestLimits:
    return RequestLimits(
        options.batch_size, options.max_concurrent, max_bytes=options.max_bytes
    )


def _build_scope(options: argparse.Namespace) -> Scope:
    return Scope(options.warehouse, options.sellable_only)


def _attribute_map(path: str | None) -> AttributeMap:
    with _exit_on_config_error():
        return read_attribute_map(build_session(), path) if path else DEFAULT_MAP


def _sync(options: argparse.Namespace) -> None:
    pim = _build_pim_client()
    policy = ContentSyncPolicy() if options.by_content else ByKey()
    max_cleared = options.max_cleared_share
    max_deleted = options.max_deleted_share
    with _exit_on_config_error():
        sync_options = nightly.SyncOptions(
            policy=policy,
            attribute_map=_attribute_map(options.map),
            limits=_build_request_limits(options),
            scope=replace(
                _build_scope(options),
                active_only=options.active_only,
                product_type=options.product_type,
            ),
            per_item=options.per_item,
            guard=None if max_cleared is None else ClearingLimit(max_cleared),
            deletion_limit=None if max_deleted is None else DeletionLimit(max_deleted),
            state_buckets=options.state_buckets,
        )
    run = nightly.run_sync(
        _sources(options),
        options.state,
        options.output,
        options.run_date,
        pim,
        sync_options,
        run_id=options.run_id,
        stop_after=options.stop_after,
        history_dir=options.history,
    )
    run.outcomes().groupBy(policy.label, "outcome").count().orderBy(
        policy.label, "outcome"
    ).show()
    if run.stopped_by:
        raise SystemExit(
            f"nightshelf: stopped for lost values in {', '.join(run.stopped_by)}"
        )


def _seed(options: argparse.Namespace) -> None:
    nightly.seed_state(_sources(options), options.state, _build_scope(options))


def _resend(options: argparse.Namespace) -> None:
    pim = _build_pim_client()
    sources = _sources(options)
    outputs = Outputs(sources.spark, options.output)
    settings = (_attribute_map(options.map), _build_request_limits(options))
    outcomes = resend_failures(
        sources, outputs.responses(), pim, outputs, options.run_id, *settings
    )
    outcomes.groupBy("outcome").count().orderBy("outcome").show()


def _dispatch(options: argparse.Namespace) -> Dispatch:
    return Dispatch(
        options.output,
        _build_pim_client(),
        options.run_id,
        limits=_build_request_limits(options),
    )


def _show_response_counts(responses_df: DataFrame, *extra_columns: str) -> None:
    columns = ["phase", "status_code", *extra_columns]
    responses_df.groupBy(columns).count().orderBy(columns).show()


def _repair(options: argparse.Namespace) -> None:
    config = _dispatch(options)
    sources = _sources(options)
    table = CatalogTable(sources.spark, options.catalog)
    if options.export:
        table.adopt(options.export)
    _show_response_counts(
        repair_catalog(sources, table, config, _attribute_map(options.map)), "repaired"
    )


def _rollback(options: argparse.Namespace) -> None:
    config = _dispatch(options)
    saved_state = snapshot_state(build_session(), options.state)
    if options.history:
        archive = SnapshotHistory(saved_state.spark, options.history).as_archive(
            options.to
        )
    else:
        archive = read_table(saved_state.spark, options.tables, "snapshot_archive")
    if not (
        job := roll_back(
            archive, options.to, saved_state, config, _attribute_map(options.map)
        )
    ):
        raise SystemExit(f"nightshelf: the archive has no night up to {options.to}")
    _show_response_counts(job.responses())


def _backfill(options: argparse.Namespace) -> None:
    config = _dispatch(options)
    saved_state = snapshot_state(build_session(), options.state)
    attribute_maps = map(_attribute_map, (options.old_map, options.map))
    _show_response_counts(
        backfill_attributes(saved_state, *attribute_maps, config).responses()
    )


def _archive_responses(options: argparse.Namespace) -> None:
    log = response_table(build_session(), options.log)
    if options.add:
        log.commit([*log.folders(), *locate(log.spark, options.add.rstrip("/"))])
    archive = archive_old_responses(log, options.archive, options.before)
    print(
        f"{log.read().count()} responses are live and {archive.read().count()} archived"
    )


def _run_inbox_stream(job: StreamJob, options: argparse.Namespace) -> None:
    trigger = {"processingTime": f"{options.every} seconds"} if options.every else {}
    job.start(job.read_inbox(options.inbox), **trigger).awaitTermination()


def _stream(options: argparse.Namespace) -> None:
    _run_inbox_stream(
        STREAM_JOBS[options.job](build_session(), options.folder), options
    )


def _stream_items(options: argparse.Namespace) -> None:
    sources = _sources(options)
    previous_snapshot = snapshot_state(sources.spark, options.state).read()
    job = product_streams.ItemSync(
        sources.spark, options.folder, sources, previous_snapshot
    )
    _run_inbox_stream(job, options)


def _locate(options: argparse.Namespace) -> None:
    for path in locate(build_session(), options.folder.rstrip("/")):
        print(path)


def _list_plans(options: argparse.Namespace) -> None:
    for name, plan in get_available_plans().items():
        print(f"{name:26}{inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(options: argparse.Namespace) -> None:
    result = get_available_plans()[options.name](build_session(), options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_group = source_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="a folder with the source tables as NAME.parquet"
    )
    source_group.add_argument(
        "--databases",
        action="store_true",
        help="read ERP_JDBC_URL and CONTENT_JDBC_URL",
    )
    source_group.add_argument(
        "--settings", help="a JSON file with each source's place and own names"
    )
    source_args.add_argument(
        "--connections", type=int, default=8, help="per database table"
    )

    state_args = argparse.ArgumentParser(add_help=False)
    state_args.add_argument(
        "--state", required=True, help="the folder of the saved snapshot"
    )

    scope_args = argparse.ArgumentParser(
        add_help=False, parents=[source_args, state_args]
    )
    scope_args.add_argument(
        "--warehouse", default=Scope.warehouse_code, help="whose items to take"
    )
    scope_args.add_argument(
        "--sellable-only", action="store_true", help="leave other items out"
    )

    publish_args = argparse.ArgumentParser(add_help=False)
    publish_args.add_argument(
        "--output", required=True, help="the folder for responses and reports"
    )
    publish_args.add_argument(
        "--map", help="a JSON file with changes to the attribute map"
    )
    publish_args.add_argument(
        "--batch-size", type=int, default=100, help="payloads per request"
    )
    publish_args.add_argument(
        "--max-bytes",
        type=int,
        default=RequestLimits.max_bytes,
        help="bytes per request",
    )
    publish_args.add_argument(
        "--max-concurrent", type=int, default=8, help="requests open at once"
    )

    correction_args = argparse.ArgumentParser(add_help=False, parents=[publish_args])
    correction_args.add_argument(
        "--run-id", type=int, required=True, help="an id that no run has had"
    )

    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--inbox", required=True, help="where Parquet files arrive"
    )
    stream_args.add_argument(
        "--folder", required=True, help="for the job's tables and checkpoint"
    )
    stream_args.add_argument(
        "--every", type=int, help="keep going, with a batch every N seconds"
    )

    parser = argparse.ArgumentParser(
        "nightshelf", description="Keep a PIM in step with an ERP."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        cmd.set_defaults(action=action)
        return cmd

    sync_cmd = add_command(
        "sync", _sync, "run or resume the nightly sync", scope_args, publish_args
    )
    sync_cmd.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    sync_cmd.add_argument(
        "--run-id", type=int, help="by default the run date as yyyyMMdd"
    )
    sync_cmd.add_argument(
        "--by-content", action="store_true", help="compare rows without their keys"
    )
    sync_cmd.add_argument(
        "--active-only", action="store_true", help="hold inactive items' changes back"
    )
    sync_cmd.add_argument(
        "--product-type", help="hold the changes of all other types back"
    )
    sync_cmd.add_argument(
        "--per-item", action="store_true", help="send one request per product"
    )
    sync_cmd.add_argument(
        "--max-cleared-share", type=float, help="stop if a column loses more values"
    )
    sync_cmd.add_argument(
        "--max-deleted-share", type=float, help="stop if more products are gone"
    )
    sync_cmd.add_argument(
        "--state-buckets", type=int, help="keep the state in so many buckets"
    )
    sync_cmd.add_argument(
        "--history", help="a folder that keeps what the PIM held on every day"
    )
    sync_cmd.add_argument("--stop-after", type=nightly.Step, choices=list(nightly.Step))

    add_command("seed", _seed, "save today's snapshot without publishing", scope_args)

    add_command(
        "resend",
        _resend,
        "send earlier runs' open failures again",
        source_args,
        correction_args,
    )

    repair_cmd = add_command(
        "repair",
        _repair,
        "send what has drifted in the PIM",
        source_args,
        correction_args,
    )
    repair_cmd.add_argument(
        "--catalog", required=True, help="the folder of the PIM's stored copy"
    )
    repair_cmd.add_argument(
        "--export", help="a Parquet export of the PIM, to take as that copy first"
    )

    rollback_cmd = add_command(
        "rollback",
        _rollback,
        "return to an archived night",
        state_args,
        correction_args,
    )
    snapshot_group = rollback_cmd.add_mutually_exclusive_group(required=True)
    snapshot_group.add_argument("--tables", help="holds snapshot_archive.parquet")
    snapshot_group.add_argument(
        "--history", help="the folder that the sync was given as --history"
    )
    rollback_cmd.add_argument(
        "--to", type=date.fromisoformat, required=True, help="the last good day"
    )

    backfill_cmd = add_command(
        "backfill",
        _backfill,
        "publish a new attribute map",
        state_args,
        correction_args,
    )
    backfill_cmd.add_argument(
        "--old-map", help="the file given as --map so far, if any"
    )

    archive_cmd = add_command(
        "archive-responses", _archive_responses, "move old runs out of a response log"
    )
    archive_cmd.add_argument("--log", required=True, help="the folder of the live log")
    archive_cmd.add_argument("--add", help="a folder of responses to add to it first")
    archive_cmd.add_argument(
        "--archive", required=True, help="the folder of the archive"
    )
    archive_cmd.add_argument(
        "--before", type=datetime.fromisoformat, required=True, help="in UTC"
    )

    stream_cmd = add_command(
        "stream", _stream, "keep a table up to date from arriving files", stream_args
    )
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    help_text = "put the documents of arriving ERP items into an outbox"
    add_command(
        "stream-items", _stream_items, help_text, source_args, state_args, stream_args
    )

    locate_cmd = add_command(
        "locate", _locate, "print the paths to read for an output table or export"
    )
    locate_cmd.add_argument(
        "folder", help="such as OUTPUT/error_report or OUTPUT/documents/run=ID"
    )

    add_command("plans", _list_plans, "list the ready-made reports and rehearsals")
    plan_cmd = add_command("plan", _run_plan, "run one of them")
    plan_cmd.add_argument("name", choices=get_available_plans(), metavar="NAME")
    plan_cmd.add_argument(
        "--tables", required=True, help="a folder with the tables as NAME.parquet"
    )
    plan_cmd.add_argument(
        "--output", help="a new folder for the result; otherwise its top is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nightshelf").setLevel(logging.INFO)
    with working_tables():
        options.action(options)
