"""Run a corpus job over a folder of Parquet tables."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import SettingsError, ShelfcastError
from shelfcast.llm import queries
from shelfcast.session import build_session
from shelfcast.sources import files

Job = Callable[[SparkSession, str], DataFrame]

JOBS: tuple[Job, ...] = (
    queries.quality_scores,
    queries.near_duplicate_documents,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.language_model_scores,
    queries.document_token_counts,
    queries.document_licenses,
    queries.near_duplicate_vectors,
    queries.rendered_conversations,
    queries.archived_pages,
    queries.source_divergence,
    queries.infilled_documents,
    queries.packed_documents,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> int:
    """Run the job named on the command line. Return exit status 1 if the arguments or inputs are invalid."""
    args = _build_parser(jobs).parse_args(argv)
    spark = build_session(
        overrides=dict(pair.partition("=")[::2] for pair in args.conf)
    )
    try:
        if args.output and files.exists(spark, args.output):
            raise SettingsError(
                f"{args.output} exists already; name a new folder for the result"
            )
        result = args.job(spark, args.data)
    except ShelfcastError as error:
        print(error, file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return 0


def _build_parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.replace("%", "%%"), description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet (default: show the first rows)",
        )
    return parser
