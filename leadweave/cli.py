"""Command-line interface that exposes each public function in a ``jobs`` module as a subcommand.

Required job parameters become positional arguments, and parameters with defaults become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from leadweave.quality.report import CheckFailed
from leadweave.session import start_session
from leadweave.sources.tables import SchemaMismatch

log = logging.getLogger("leadweave")

JOB_PACKAGES = (
    "plans",
    "sources",
    "models",
    "profiling",
    "quality",
    "incremental",
    "streaming",
    "analytics",
    "identity",
    "learning",
)


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> int:
    """Run a job and show or save its result. Return 1 on a failed check or invalid input."""
    arguments = vars(build_parser(packages).parse_args(argv))
    job, num_rows, output_path = (
        arguments.pop(name) for name in ("job", "show", "save")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session(f"leadweave {job.__name__}")
    try:
        result = job(spark, **arguments)
    except (CheckFailed, SchemaMismatch, FileNotFoundError) as exc:
        log.error("%s failed: %s", job.__name__, exc)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)
    return 0


def build_parser(packages: Sequence[str] = JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="leadweave", description="Lead-to-conversion analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in iter_jobs(packages):
        summary = inspect.getdoc(job).splitlines()[0]
        help_text = summary.replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__, help=help_text, description=summary
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(command, parameter)
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        command.add_argument(
            "--save", help="write the whole result to this new folder instead"
        )
    return parser


def iter_jobs(
    packages: Sequence[str] = JOB_PACKAGES,
) -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in each package's ``jobs`` module."""
    for package in packages:
        module = import_module(f"leadweave.{package}.jobs")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                yield member


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    converter = getattr(param_type, "fromisoformat", param_type)
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, type=converter)
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        help_text = None if parameter.default is None else "default: %(default)s"
        command.add_argument(
            option, type=converter, default=parameter.default, help=help_text
        )
