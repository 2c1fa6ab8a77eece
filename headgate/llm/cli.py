"""Run a corpus operator on a full table and write its report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from headgate.llm import queries
from headgate.session import build_session

REPORTS = (
    queries.toxicity_scores,
    queries.simhash_near_duplicates,
    queries.benchmark_contamination,
    queries.secret_scan,
    queries.license_scan,
    queries.language_id,
    queries.html_main_text,
    queries.nearest_neighbours,
    queries.best_fit_packing,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"headgate {options.report.__name__}"
    )
    options.report(spark, options.source).write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="headgate.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        docstring = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            report.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--source", required=True, help="folder of Parquet, or catalog:SCHEMA"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the report"
        )
    return parser
