"""Command-line interface: ``python -m airledger JOB DATA_DIR [options]``. Options are derived from job parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from airledger.analytics.dashboard import Selection
from airledger.plans.catalog import JOBS
from airledger.plans.layers import WITH_UPDATES_SETTING
from airledger.session import get_session


def _parse_selections(text: str) -> dict[str, Selection]:
    """Parse named selections from JSON, such as ``{"summer": {"carriers": ["Q7"], "first_date": "2024-06-01"}}``."""

    def parse_dates(filters: dict) -> dict:
        return {
            name: date.fromisoformat(value) if name.endswith("_date") else value
            for name, value in filters.items()
        }

    return {
        name: Selection(**parse_dates(filters))
        for name, filters in json.loads(text).items()
    }


_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    Sequence: lambda text: text.split(","),
    Mapping: _parse_selections,
}


def _value_parser(annotation) -> Callable:
    """Return the parser for a type annotation. Lists are comma-separated; an empty optional value parses to ``None``."""
    if get_origin(annotation) is not UnionType:
        return _PARSERS[get_origin(annotation) or annotation]
    parse = _value_parser(get_args(annotation)[0])

    def optional(text: str):
        return parse(text) if text else None

    return optional


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": _value_parser(parameter.annotation)}
    flag = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters after the session and data directory, expanding ``filters`` into `Selection` fields."""
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    filter_params = (
        inspect.signature(Selection).parameters
        if job_params.pop("filters", None)
        else {}
    )
    return list({**filter_params, **job_params}.values())


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="airledger", description="Run a flight data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder of the raw tables or of built datasets"
        )
        subparser.add_argument(
            "--save-to",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print otherwise",
        )
        subparser.add_argument(
            "--with-updates",
            action="store_true",
            help="read flights with their status messages",
        )
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_to = options.pop("save_to")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = {WITH_UPDATES_SETTING: "true"} if options.pop("with_updates") else {}
    result = job(get_session(settings=settings), **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=40)
