"""Run any job from the command line: ``python -m matinee JOB SOURCE [options]``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from matinee.jobs import JOBS, Job
from matinee.operators.als import AlsSettings
from matinee.reporting import log
from matinee.session import build_session
from matinee.sources.collections import CollectionSource
from matinee.sources.models import NamedModel
from matinee.sources.resolvers import HttpResolver
from matinee.streaming.runner import TriggerConfig

_OPTION_VALUES_HELP = (
    "A job's options take Python literals, such as 200, True or [(10, 15, 0.1)]; anything else is text. "
    "Settings, a pace, a target and a named model are given as a dictionary of their fields. "
    "@PATH reads a table from Parquet. "
    "--resolver takes a URL in which {id} stands for the external id."
)
_OPTION_TYPES = {
    "model": NamedModel,
    "current": NamedModel,
    "trial": NamedModel,
    "settings": AlsSettings,
    "pace": TriggerConfig,
    "target": CollectionSource,
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source",
        help="folder that holds the collections, or - for a connector without paths",
    )
    common.add_argument(
        "--format",
        default="parquet",
        help="their file format or connector (default: parquet)",
    )
    common.add_argument(
        "--read-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="reader option",
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet folder"
    )
    common.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="N",
        help="else print N rows (default: 40)",
    )
    common.add_argument(
        "--master", help="Spark master, if the launcher does not name one"
    )

    parser = argparse.ArgumentParser(
        prog="matinee", description="Run a job over a folder of collections."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("`", "")
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=summary,
            description=doc,
            epilog=_OPTION_VALUES_HELP,
        )
        for option in _get_job_options(job):
            required = option.default is option.empty
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help="required" if required else f"default: {option.default!r:.60}",
            )
    return parser


def _parse_option_value(
    spark: SparkSession, option: inspect.Parameter, raw_value: str
) -> Any:
    if option.name == "resolver":
        return HttpResolver(raw_value)
    if raw_value.startswith("@"):
        return spark.read.parquet(raw_value[1:])
    if option.annotation in (str, str | None):
        return raw_value
    try:
        value = ast.literal_eval(raw_value)
    except (ValueError, SyntaxError):
        return raw_value
    return (
        _OPTION_TYPES[option.name](**value) if option.name in _OPTION_TYPES else value
    )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job that ``argv`` selects from ``jobs``, and save or print its result."""
    args = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args["master"])
    job = jobs[args["job"]]
    reader_options = dict(option.split("=", 1) for option in args["read_option"])
    options = {
        option.name: _parse_option_value(spark, option, args[option.name])
        for option in _get_job_options(job)
        if option.name in args
    }
    location = None if args["source"] == "-" else args["source"]
    result = job(
        spark, CollectionSource(location, args["format"], reader_options), **options
    )
    if args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show(args["show"], truncate=60)
