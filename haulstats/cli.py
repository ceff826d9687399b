"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from haulstats.plans import (
    file_loads,
    fits,
    further_models,
    imports,
    ingest,
    log_audits,
    model_checks,
    plots,
    refresh,
    routes,
    summaries,
    text,
    training,
    upkeep,
    weight_reports,
)
from haulstats.session import get_session
from haulstats.storage.folders import Folder
from haulstats.streaming import durations, stops, totals

JOB_MODULES = (
    training,
    refresh,
    imports,
    ingest,
    file_loads,
    log_audits,
    summaries,
    weight_reports,
    routes,
    fits,
    plots,
    model_checks,
    further_models,
    upkeep,
    text,
    stops,
    totals,
    durations,
)

_OPTION_TYPES = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def iter_jobs() -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in ``JOB_MODULES`` that take a ``spark`` parameter."""
    for module in JOB_MODULES:
        for name, member in vars(module).items():
            defined_here = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                defined_here
                and not name.startswith("_")
                and "spark" in inspect.signature(member).parameters
            ):
                yield member


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = (), name: str = "haulstats"
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each of ``jobs`` (default: ``iter_jobs()``)."""
    parser = argparse.ArgumentParser(
        prog=name, description="Run one job and show its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs or iter_jobs():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
        command.add_argument(
            "--save",
            metavar="DIR",
            help="also write the whole result to this new Parquet folder",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        command.add_argument(
            "--traceback", action="store_true", help="show where an error came from"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job, save_dir, num_rows, show_traceback = map(
        options.pop, ["job", "save", "show", "traceback"]
    )
    spark = get_session()
    try:
        result = job(spark, **options)
        if save_dir:
            result = Folder(spark, save_dir).write_table(result)
        result.show(num_rows, truncate=60)
    except (OSError, RuntimeError, ValueError, PySparkException) as error:
        if show_traceback:
            raise
        sys.exit(f"haulstats: {error}")


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    kwargs = {"type": _OPTION_TYPES.get(parameter.annotation, str)}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    default_hint = (
        "a scratch folder, removed at exit"
        if parameter.name == "output_dir"
        else parameter.default
    )
    return kwargs | {
        "default": parameter.default,
        "help": None if default_hint is None else f"default: {default_hint}",
    }
