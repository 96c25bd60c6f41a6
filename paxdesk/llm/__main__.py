"""CLI for the corpus queries: ``python -m paxdesk.llm QUERY --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from paxdesk.llm import queries
from paxdesk.session import build_session

QUERIES = (
    queries.document_languages,
    queries.repeated_passages,
    queries.nearest_embeddings,
    queries.token_length_histogram,
    queries.token_round_trip,
    queries.near_duplicate_documents,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.archived_pages,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="paxdesk.llm", description="Reports on a training corpus."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
