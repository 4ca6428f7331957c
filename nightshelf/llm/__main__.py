"""Run a text processing plan on a directory of tables: `python -m nightshelf.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from nightshelf.llm import plans
from nightshelf.session import build_session
from nightshelf.storage.scratch import working_tables

PLANS = (
    plans.document_fingerprints,
    plans.near_duplicate_documents,
    plans.document_token_counts,
    plans.archive_round_trip,
    plans.benchmark_overlap,
    plans.document_pieces,
    plans.personal_data_report,
    plans.url_verdicts,
    plans.document_shards,
    plans.toxicity_scores,
    plans.language_collocations,
    plans.document_runs,
    plans.documents_without_loops,
    plans.simhash_documents,
    plans.simhash_distinct_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan selected on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "nightshelf.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=inspect.getdoc(plan).splitlines()[0]
        )
        subparser.add_argument(
            "--tables", required=True, help="a folder of tables as NAME.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    with working_tables():
        args.plan(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
