"""Command-line interface with one subcommand per job and options generated from its parameters."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from shelfcast.plans import (
    accuracy,
    audits,
    backtests,
    demand,
    end_to_end,
    forecasts,
    nightly,
    preparation,
    stocking,
    streams,
    upkeep,
    what_if,
)
from shelfcast.schemas import InputError
from shelfcast.session import get_session

JOB_MODULES = (
    end_to_end,
    nightly,
    preparation,
    forecasts,
    backtests,
    what_if,
    stocking,
    accuracy,
    demand,
    audits,
    upkeep,
    streams,
)
JOBS = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its result, optionally saving it as Parquet."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args["job"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("shelfcast")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        job_kwargs = _build_job_arguments(job, args)
        result_df = job(get_session(), args["data_dir"], **job_kwargs)
    except InputError as error:
        sys.exit(f"shelfcast: {error}")
    finally:
        logger.setLevel(previous_level)
    if args["save"]:
        result_df.write.mode("errorifexists").parquet(args["save"])
        result_df = result_df.sparkSession.read.parquet(args["save"])
    result_df.show(args["show"], truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Dataclass parameters are expanded into one option per field."""
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", nargs="+", help="folders to look for the tables in"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="a new Parquet table for the result"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
        for parameter in _get_optional_parameters(job):
            if config_cls := _get_dataclass_type(parameter):
                for field, default in dataclasses.asdict(
                    parameter.default or config_cls()
                ).items():
                    _add_option(subparser, field, default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _build_job_arguments(job: Callable, args: Mapping) -> dict:
    job_kwargs = {}
    for parameter in _get_optional_parameters(job):
        name = parameter.name
        if config_cls := _get_dataclass_type(parameter):
            fields = {
                f.name: args[f.name]
                for f in dataclasses.fields(config_cls)
                if f.name in args
            }
            if fields:
                job_kwargs[name] = dataclasses.replace(
                    parameter.default or config_cls(), **fields
                )
        elif name in args:
            is_mapping = isinstance(parameter.default, Mapping)
            job_kwargs[name] = dict(args[name]) if is_mapping else args[name]
    return job_kwargs


def _get_optional_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _get_dataclass_type(parameter: inspect.Parameter) -> type | None:
    candidate_types = (parameter.annotation, *typing.get_args(parameter.annotation))
    return next(filter(dataclasses.is_dataclass, candidate_types), None)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option whose type is inferred from its default value."""
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, Mapping):
        kwargs = {"nargs": "+", "type": _parse_column_mapping, "metavar": "NAME=COLUMN"}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+", "type": type(default[0])}
    else:
        kwargs = {"type": str if default is None else type(default)}
    help_text = None if default is None else f"default: {default}"
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=argparse.SUPPRESS, help=help_text, **kwargs)


def _parse_column_mapping(text: str) -> tuple[str, str]:
    name, _, column = text.partition("=")
    return name, column or name
