"""Command-line interface: `caretrail JOB INPUT_DIR [options]`. Options are generated from job signatures."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from caretrail.plans.catalog import all_jobs
from caretrail.session import build_session
from caretrail.sources.outputs import OutputFolder

PREVIEW_ROWS = 20

_OPTION_HELP = {
    "input_dir": "the folder with the tables and side files",
    "output_dir": "where the job's outputs and its result go",
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add a CLI argument for a parameter, or one per field of a dataclass. Unsupported types are skipped."""
    flag = "--" + name.replace("_", "-")
    description = _OPTION_HELP.get(name, "default: %(default)s")
    # Unwrap the inner type: both `Sequence[int]` and `int | None` resolve to `int`.
    value_type = next(iter(get_args(annotation)), annotation)
    if default is inspect.Parameter.empty:
        parser.add_argument(name, help=_OPTION_HELP.get(name))
    elif dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif value_type is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help=description,
        )
    elif value_type in (str, int, float):
        nargs = "+" if get_origin(annotation) is Sequence else None
        parser.add_argument(
            flag, type=value_type, nargs=nargs, default=default, help=description
        )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caretrail", description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_option(subparser, "output_dir", str, None)
        for parameter in _get_job_parameters(job):
            if parameter.name != "output_dir":
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Build a job's keyword arguments from parsed CLI arguments, reconstructing any settings dataclasses."""
    arg_values, kwargs = vars(args), {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(settings := parameter.default):
            overrides = {
                field.name: arg_values[field.name]
                for field in dataclasses.fields(settings)
            }
            kwargs[parameter.name] = dataclasses.replace(settings, **overrides)
        elif parameter.name in arg_values:
            kwargs[parameter.name] = arg_values[parameter.name]
    return kwargs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named on the command line. `jobs` defaults to the health record jobs."""
    jobs = jobs or all_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark, job = build_session(), jobs[args.job]
    result_df = job(spark, **build_job_kwargs(job, args))
    if args.output_dir:
        result_df = OutputFolder(spark, args.output_dir).write_table(
            result_df, f"results/{args.job}"
        )
    result_df.show(PREVIEW_ROWS)
