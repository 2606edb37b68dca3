"""Command-line interface: ``python -m tillhouse <job> <source> [options]``.

Each job is a subcommand, with its parameters exposed as options. The run date defaults to today.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from tillhouse.jobs import JOBS_BY_AREA
from tillhouse.session import get_spark

JobsByArea = Mapping[str, Sequence[Callable]]


def summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    value_type, *nullable = get_args(parameter.annotation) or [parameter.annotation]
    if value_type is bool:
        subparser.add_argument(flag, action="store_true")
        return

    def parse_value(text: str):
        if nullable and text == "NULL":
            return None
        return date.fromisoformat(text) if value_type is date else value_type(text)

    default = date.today() if parameter.name == "as_of" else parameter.default
    subparser.add_argument(
        flag, type=parse_value, default=default, help="default: %(default)s"
    )


def _index_jobs_by_name(areas: JobsByArea) -> dict[str, Callable]:
    return {job.__name__: job for jobs in areas.values() for job in jobs}


def build_parser(areas: JobsByArea = JOBS_BY_AREA) -> argparse.ArgumentParser:
    help_sections = [
        f"{area}:\n" + "".join(f"  {job.__name__:31}{summary(job)}\n" for job in jobs)
        for area, jobs in areas.items()
    ]
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "tillhouse", epilog="\n".join(help_sections), formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in _index_jobs_by_name(areas).items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            epilog="Write NULL for no value.",
            formatter_class=raw_formatter,
        )
        subparser.add_argument("source", help="the folder to read")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            help="a new folder for the whole result; without it the first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None, areas: JobsByArea = JOBS_BY_AREA) -> None:
    args = vars(build_parser(areas).parse_args(argv))
    job = _index_jobs_by_name(areas)[args.pop("job")]
    output_path = args.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = job(get_spark(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
