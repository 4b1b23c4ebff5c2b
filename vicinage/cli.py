"""Run a job from the command line: ``python -m vicinage JOB INPUT [--option VALUE ...]``."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from vicinage.plans import (
    appraisals,
    archive,
    calibration,
    comparables,
    evaluation,
    ingest,
    listings,
    models,
    preparation,
    pricing,
    tuning,
    wide,
)
from vicinage.session import build_session
from vicinage.streaming import appraisals as appraisal_streams
from vicinage.streaming import listings as listing_streams
from vicinage.streaming import pricing as pricing_streams

JOB_MODULES = (
    *(
        evaluation,
        ingest,
        preparation,
        listings,
        appraisals,
        comparables,
        pricing,
        models,
    ),
    *(
        calibration,
        tuning,
        archive,
        wide,
        listing_streams,
        pricing_streams,
        appraisal_streams,
    ),
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="vicinage", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input", help="the data folder, or text files for jobs on raw lines"
        )
        subparser.add_argument(
            "--save", help="a new folder for the returned table, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows to print (default: 40)"
        )
        hints = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter, hints[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job, source, save_path, num_rows = (
        options.pop(name) for name in ("job", "input", "save", "show")
    )
    result_df = job(build_session(), source, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = result_df.sparkSession.read.schema(result_df.schema).parquet(
            save_path
        )
    result_df.show(num_rows, truncate=False)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint
) -> None:
    value_type, *other_types = typing.get_args(hint) or (hint,)

    # argparse shows this function's name in its error message for an invalid argument.
    def value(text: str):
        return (
            None if text == "none" and type(None) in other_types else value_type(text)
        )

    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value}
    )
    if typing.get_origin(hint) is tuple:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=parameter.default, help=f"(default: {parameter.default})")
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
