"""Command-line interface. Each job is a subcommand whose options are generated from the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from paxdesk.jobs import classifiers, experiments, portal, reviews, tickets, triage
from paxdesk.plans.catalog import named_queries
from paxdesk.session import build_session
from paxdesk.sources.tables import load
from paxdesk.sources.versioned import VersionedTable
from paxdesk.streaming import reviews as review_streams
from paxdesk.streaming import tickets as ticket_streams
from paxdesk.streaming import triage as triage_streams
from paxdesk.streaming.runner import Pace


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None, rows: int = 20
) -> None:
    """Run a named query on a data directory; show the first rows, or write the full result to the ``output`` table."""
    result_df = named_queries()[name](spark, data)
    if output:
        VersionedTable(spark, output).replace(result_df)
    else:
        result_df.show(rows, truncate=60)


def show(spark: SparkSession, table: str, rows: int = 20) -> None:
    """Show the first rows of a job's output table."""
    load(spark, table).show(rows, truncate=60)


# Read-only commands with small results, printed as one JSON document per row.
LOOKUP_COMMANDS = (
    portal.account_view,
    portal.tenant_view,
    portal.list_airlines,
    portal.search_reviews,
    portal.list_tickets,
)

COMMANDS = (
    query,
    show,
    *LOOKUP_COMMANDS,
    reviews.ingest_reviews,
    reviews.load_reviews,
    reviews.clean_review_table,
    reviews.quarantine_rejected_reviews,
    reviews.merge_uploads,
    reviews.publish_by_tenant,
    triage.analyse_requests,
    triage.route_clauses,
    triage.log_compliments,
    tickets.create_store,
    tickets.dispatch_tickets,
    tickets.analyse_and_dispatch,
    tickets.take_in_manual_tickets,
    tickets.update_tickets,
    tickets.delete_tickets,
    tickets.purge_tickets,
    tickets.sync_store,
    tickets.run_desk,
    tickets.retriage_tickets,
    tickets.compact_store,
    tickets.answer_commands,
    tickets.answer_queue_filters,
    tickets.export_tickets,
    classifiers.train_sentiment_model,
    classifiers.train_baseline_model,
    classifiers.train_naive_bayes_model,
    classifiers.release_sentiment_model,
    classifiers.refresh_deployed_model,
    classifiers.score_requests,
    classifiers.save_vocabulary,
    classifiers.train_department_router,
    classifiers.train_reason_classifier,
    classifiers.cluster_complaints,
    experiments.compare_runs,
    experiments.compare_classifiers,
    experiments.benchmark_classifiers,
    experiments.sweep_both_models,
    experiments.sweep_sentiment_model,
    experiments.sweep_baseline_model,
    experiments.tune_sentiment_model,
    review_streams.stream_uploads,
    review_streams.stream_csv_folder,
    review_streams.stream_alerts,
    triage_streams.stream_issues,
    triage_streams.stream_dispatch,
    triage_streams.stream_velocity,
    triage_streams.stream_bursts,
    ticket_streams.stream_commands,
    ticket_streams.stream_stalls,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="paxdesk", description="Passenger-feedback analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "'")
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected subcommand and block until it finishes."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paxdesk").setLevel(logging.INFO)
    try:
        result = command(
            SparkSession.getActiveSession() or build_session(master), **options
        )
    except FileNotFoundError as exc:
        raise SystemExit(f"paxdesk: {exc}") from exc
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif command in LOOKUP_COMMANDS:
        for line in result.toJSON().toLocalIterator():
            print(line)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if command is query and parameter.name == "name":
            query_names = sorted(named_queries())
            parser.add_argument(
                "name", choices=query_names, metavar="NAME", help=", ".join(query_names)
            )
        elif isinstance(default, Pace):
            parser.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
        elif default is parameter.empty or default is None:
            parser.add_argument(flag, required=default is not None)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )
