"""Command-line interface. Each job is a subcommand whose options are the job's keyword arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType
from typing import get_args, get_origin

from shelfcast.functions import metrics
from shelfcast.jobs import JOBS
from shelfcast.reporting import logger
from shelfcast.session import build_session

_TUNING_METRICS = {
    metric.__name__: metric for metric in (metrics.rmse, metrics.mae, metrics.mape)
}
_DESCRIPTION = "Retail demand forecasting on Apache Spark."


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    about: str = _DESCRIPTION,
) -> None:
    """Run the selected job, then write its result as Parquet or print it."""
    options = vars(build_parser(jobs, about).parse_args(argv))
    job_name, source, result_dir, show_rows = (
        options.pop(key) for key in ("job", "source", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)

    result_df = jobs[job_name](
        build_session(f"shelfcast {job_name}"), source, **options
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(show_rows, truncate=False)


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, about: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="shelfcast", description=about)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        _, source, *params = inspect.signature(job).parameters.values()
        subparser.add_argument("source", metavar=source.name.upper())
        for param in params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_argparse_kwargs(param)
            )
        subparser.add_argument(
            "--result",
            metavar="DIR",
            help="a new folder for the returned rows, as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --result",
        )
    return parser


def _argparse_kwargs(param: inspect.Parameter) -> dict:
    """Derive ``add_argument`` kwargs from a job parameter's type annotation and default."""
    annotation = param.annotation
    default = param.default
    kwargs = {
        "default": default,
        "help": f"default: {getattr(default, '__name__', default)}",
    }
    if default is param.empty:
        kwargs = {"required": True}
    if annotation is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if annotation is metrics.Metric:
        return kwargs | {"type": _tuning_metric, "metavar": "|".join(_TUNING_METRICS)}
    if get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    [value_type] = [
        arg for arg in get_args(annotation) or [annotation] if arg is not NoneType
    ]
    return kwargs | {"type": date.fromisoformat if value_type is date else value_type}


def _tuning_metric(name: str) -> metrics.Metric:
    if name not in _TUNING_METRICS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(_TUNING_METRICS)}")
    return _TUNING_METRICS[name]
