"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from formguide.jobs import JOBS
from formguide.models.forest import ForestSettings
from formguide.operators.forecasts import FixtureFilter
from formguide.runtime import sweeping
from formguide.sources.csv_files import write_csv
from formguide.sources.tables import MissingTableError


def forest_settings(text: str) -> ForestSettings:
    """Parse forest settings from a JSON object such as ``{"n_estimators": 200}``."""
    return ForestSettings(**json.loads(text))


def fixture_filter(text: str) -> FixtureFilter:
    """Parse a filter from JSON such as ``{"name": "spring", "first_date": "2027-03-01"}``."""
    criteria = json.loads(text)
    dates = {
        name: date.fromisoformat(day)
        for name, day in criteria.items()
        if "_date" in name
    }
    return FixtureFilter(**criteria | dates)


def spark_setting(text: str) -> tuple[str, str]:
    """Parse ``name=value`` into a ``(name, value)`` pair."""
    name, value = text.split("=", 1)
    return name, value


_PARSERS: dict[type, Callable[[str], Any]] = {
    date: date.fromisoformat,
    FixtureFilter: fixture_filter,
    ForestSettings: forest_settings,
}


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to argparse kwargs. Optional types parse empty strings as ``None``."""
    if get_origin(annotation) is UnionType:
        kwargs = _argparse_kwargs(get_args(annotation)[0])
        return {**kwargs, "type": lambda text: kwargs["type"](text) if text else None}
    if get_origin(annotation) is Sequence:
        return {**_argparse_kwargs(get_args(annotation)[0]), "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": _PARSERS.get(annotation, annotation)}


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument("data_dir", help="the folder of input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help="default: %(default)s",
            **_argparse_kwargs(parameter.annotation),
        )
    subparser.add_argument(
        "--csv", metavar="FOLDER", help="write the result to a new CSV dataset"
    )
    subparser.add_argument(
        "--conf",
        metavar="NAME=VALUE",
        type=spark_setting,
        action="append",
        default=[],
        help="a Spark or spark.formguide setting",
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="formguide", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job, then show the first rows of its result or write the full result as CSV."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    csv_dir = options.pop("csv")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("formguide").setLevel(logging.INFO)

    settings = {"spark.ui.enabled": "false", **dict(options.pop("conf"))}
    spark = (
        SparkSession.builder.appName(f"formguide {name}")
        .config(map=settings)
        .getOrCreate()
    )
    with sweeping(spark):
        try:
            result = jobs[name](spark, **options)
        except MissingTableError as error:
            parser.exit(1, f"{error}\n")
        if csv_dir:
            write_csv(result, csv_dir)
        else:
            result.show(truncate=False)
