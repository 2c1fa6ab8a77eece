"""Run a job from the command line or from a scheduler such as cron.

A job's keyword parameters are exposed as options. Exits with status 1 if a data quality check fails.
"""

import argparse
import inspect
import json
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from headgate.jobs import JOBS
from headgate.operators.quality import CheckFailed, Rule
from headgate.plans.operations.compaction import compact
from headgate.plans.operations.refresh import refresh
from headgate.session import build_session
from headgate.storage.warehouse import Warehouse

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    job, output_path, rows_to_show = (
        options.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("headgate").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(f"headgate {job.__name__}")
    if "warehouse" in options:
        root, schema, run_id = (
            options.pop(name) for name in ("warehouse", "schema", "run_id")
        )
        options["warehouse"] = Warehouse(spark, root, schema=schema, run_id=run_id)
    try:
        result_df = job(spark, **options)
    except CheckFailed as error:
        print(error, file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    elif rows_to_show:
        result_df.show(rows_to_show, truncate=60)
    return 0


def duration(text: str) -> timedelta:
    """Parse a duration given as an integer and a unit, such as `30m` or `7d`."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def rule(text: str) -> Rule:
    """Parse a JSON object into a `Rule`."""
    return Rule(**json.loads(text))


_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: utc_time,
    timedelta: duration,
    Rule: rule,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="headgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*JOBS, compact, refresh):
        docstring = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                job.__name__, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to show (default: 20)",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "source":
            parser.add_argument(
                "--source",
                required=True,
                help="folder of Parquet, catalog:SCHEMA or warehouse:ROOT",
            )
        elif name == "warehouse":
            parser.add_argument(
                "--warehouse",
                required=True,
                help="shared folder for tables, models and run logs",
            )
            parser.add_argument(
                "--schema", help="catalog schema in which the tables also appear"
            )
            parser.add_argument(
                "--run-id",
                type=int,
                help="id to record the run under; repeat it to resume",
            )
        elif name == "strict":
            parser.set_defaults(strict=True)
        elif parameter.kind is parameter.KEYWORD_ONLY:
            _add_parameter(parser, parameter)
        if name == "replay_batches":
            # CLI jobs run repeatedly, so default to reading only new files.
            parser.set_defaults(replay_batches=0)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    origin_type = get_origin(parameter.annotation)
    if origin_type in (Sequence, UnionType):
        arg_type = get_args(arg_type)[0]
    # Scheduled runs must pass an explicit timestamp; a fixed default would silently go stale.
    required = (
        isinstance(parameter.default, datetime) or parameter.default is parameter.empty
    )
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=_ARG_PARSERS[arg_type],
        nargs="+" if origin_type is Sequence else None,
        required=required,
        default=parameter.default,
        metavar=arg_type.__name__.upper(),
        help=None if required else "default: %(default)s",
    )
