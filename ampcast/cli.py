"""The command line: ``python -m ampcast JOB SOURCE [options]``.

Every job is a command, and each of its parameters is an option.
"""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from ampcast.plans import (
    accuracy,
    charging,
    exploration,
    habits,
    ingestion,
    monitoring,
    preparation,
    scoring,
    training,
    upserts,
)
from ampcast.runtime.session import build_session
from ampcast.runtime.workspace import write_table
from ampcast.streaming import fleet, forecasting, uploads

_JOB_MODULES = (
    ingestion,
    upserts,
    exploration,
    habits,
    preparation,
    training,
    scoring,
    accuracy,
    monitoring,
    charging,
    uploads,
    fleet,
    forecasting,
)
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and typing.get_type_hints(function)["return"] is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="ampcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source", help="a fleet folder, or the location of the job's input"
        )
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter, hints[parameter.name])
        subparser.add_argument(
            "--result", help="write the returned table here as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    num_rows = options.pop("show")
    result = discover_jobs()[job_name](build_session(f"ampcast {job_name}"), **options)
    if result_path:
        result = write_table(result, result_path)
    result.show(num_rows, truncate=False)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    arg_type = next(iter(typing.get_args(hint)), hint)
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_list = typing.get_origin(hint) is Sequence
        kwargs = {
            "type": _PARSERS.get(arg_type, arg_type),
            "nargs": "+" if is_list else None,
        }
    # Scratch directories do not outlive the application, so the CLI requires an output path.
    is_output = parameter.name == "output"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        required=is_output,
        help="where to write" if is_output else "default: %(default)s",
        **kwargs,
    )
