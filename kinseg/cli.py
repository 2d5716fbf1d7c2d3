"""Command-line interface: ``python -m kinseg JOB --source FOLDER_OR_CONFIG [options]``.

Each job is a function that takes a Spark session and a source. Its remaining parameters become CLI options, and
its docstring becomes the help text.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from kinseg import (
    features,
    incremental,
    ingest,
    models,
    plans,
    quality,
    reports,
    segments,
    streaming,
)
from kinseg.incremental.erasure import IncompleteErasureError
from kinseg.session import build_session
from kinseg.sources import SourceConfig, SourceError
from kinseg.sources.sinks import preview

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        plans,
        features,
        segments,
        ingest,
        quality,
        incremental,
        streaming,
        reports,
        models,
    )
    for name in package.__all__
}

_CONVERTERS = {date: date.fromisoformat, int: int, str: str}
# Required so that scheduled runs never fall back to a fixed date or a scratch directory.
_REQUIRED_OPTION_HELP = {
    "run_date": "the date to compute for, as YYYY-MM-DD",
    "output": "the folder that the job writes to",
}


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="a folder of Parquet tables, or a .json file of locations",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet table instead of showing it",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.name in _REQUIRED_OPTION_HELP:
            parser.add_argument(
                flag,
                type=_CONVERTERS[param_type],
                required=True,
                help=_REQUIRED_OPTION_HELP[parameter.name],
            )
        else:
            parser.add_argument(
                flag,
                type=_CONVERTERS[param_type],
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="kinseg", description="Customer features and segments on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job_name, source, save_path = (
        options.pop(key) for key in ("job", "source", "save")
    )
    try:
        if source.endswith(".json"):
            source = SourceConfig.from_json(source)
        result = JOBS[job_name](build_session(f"kinseg {job_name}"), source, **options)
    except (SourceError, IncompleteErasureError) as error:
        print(
            f"kinseg: {error}",
            *filter(None, [error.__cause__]),
            sep="\n",
            file=sys.stderr,
        )
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        preview(result, job_name, 20)
    return 0
