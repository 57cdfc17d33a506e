"""Command-line interface. Each job is a subcommand, with its keyword-only arguments exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from duewatch.catalog import JOBS
from duewatch.functions.scoring import Scorer
from duewatch.functions.times import as_utc
from duewatch.plans.models.registry import load_scorer
from duewatch.session import build_session
from duewatch.sources.sinks import append_to_database
from duewatch.sources.store import Store

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as `30s` or `7d`."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[match[2]]: int(match[1])})


def time(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, assuming UTC if no time zone is given."""
    return as_utc(datetime.fromisoformat(text))


OPTION_PARSERS: dict[Any, tuple[Callable[[str], Any], str]] = {
    str: (str, "TEXT"),
    int: (int, "NUMBER"),
    datetime: (time, "ISO_TIME"),
    timedelta: (duration, "30s|5m|2h|7d"),
    Scorer: (str, "STORE_DIR#MODEL"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass arguments, such as `Run`, get one option per field."""
    parser = argparse.ArgumentParser(
        prog="duewatch", description="Run one job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables, or a JDBC URL"
        )
        subparser.add_argument(
            "--output",
            help="new Parquet folder or JDBC URL for the result; by default it is shown",
        )
        for option, (option_type, default) in _get_job_options(job).items():
            if is_dataclass(option_type):
                group = subparser.add_argument_group(
                    option, inspect.getdoc(option_type)
                )
                for field, field_type in get_type_hints(option_type).items():
                    _add_option(
                        group.add_argument, field, field_type, getattr(default, field)
                    )
            else:
                _add_option(subparser.add_argument, option, option_type, default)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. Omitted options fall back to the job's defaults."""
    job, provided = JOBS[args.job], {
        name: value for name, value in vars(args).items() if value is not None
    }
    options = {}
    for option, (option_type, default) in _get_job_options(job).items():
        if is_dataclass(option_type):
            options[option] = replace(
                default,
                **{
                    f.name: provided[f.name]
                    for f in fields(option_type)
                    if f.name in provided
                },
            )
        elif option in provided and option_type is Scorer:
            store_dir, _, model = provided[option].rpartition("#")
            options[option] = load_scorer(Store(spark, store_dir), model)
        elif option in provided:
            options[option] = provided[option]
    return job(spark, args.data, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, then show or write its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duewatch").setLevel(logging.INFO)
    result_df = run_job(build_session(), args)
    if not args.output:
        result_df.show(truncate=False)
    elif args.output.startswith("jdbc:"):
        append_to_database(result_df, args.output, args.job)
    else:
        result_df.write.parquet(args.output)


def _get_job_options(job: Callable) -> dict[str, tuple[Any, Any]]:
    type_hints = get_type_hints(job)
    return {
        name: (type_hints[name], default)
        for name, default in (job.__kwdefaults__ or {}).items()
    }


def _add_option(
    add_argument: Callable, name: str, option_type: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    if option_type is bool:
        add_argument(flag, action="store_true", default=None)
        return
    if get_origin(option_type) is UnionType:
        option_type = next(
            member for member in get_args(option_type) if member is not NoneType
        )
    is_sequence = get_origin(option_type) is not None
    parse, metavar = OPTION_PARSERS[
        get_args(option_type)[0] if is_sequence else option_type
    ]
    default_label = (
        " ".join(map(str, default))
        if is_sequence
        else getattr(default, "version", default)
    )
    help_text = None if default is None else f"default: {default_label}"
    add_argument(
        flag,
        type=parse,
        metavar=metavar,
        nargs="+" if is_sequence else None,
        help=help_text,
    )
