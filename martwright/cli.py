"""Run a job: ``martwright <job> --input <folder> --output <folder> [options]``."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Sequence

from martwright.jobs import JOBS, TABLE_FORMATS
from martwright.session import start_session

log = logging.getLogger("martwright")

_FOLDER_PARAMETERS = ("output", "side_output")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job.

    A job's docstring becomes its help text, and its keyword-only parameters become options.
    """
    parser = argparse.ArgumentParser(
        prog="martwright", description="Run a data-mart job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job.function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, help="a folder of tables or of text files"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help=(
                "the report folder's prefix"
                if job.report
                else "the folder for the result"
            ),
        )
        if job.writes_table:
            subparser.add_argument(
                "--table-format", choices=TABLE_FORMATS, default="parquet"
            )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="NAME=VALUE",
            help="a Spark setting; may be repeated",
        )
        for parameter in job.parameters.values():
            if parameter.name not in _FOLDER_PARAMETERS:
                _add_option(subparser, parameter)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        type_kwargs = {
            "type": (
                arg_type.fromisoformat
                if issubclass(arg_type, datetime.date)
                else arg_type
            )
        }
    if parameter.default is parameter.empty:
        default_kwargs = {"required": True}
    else:
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and print its output folder.

    Return 0 on success or 1 if the job fails. Invalid arguments exit with status 2.
    """
    options = vars(build_parser().parse_args(argv))
    name, source, output, spark_conf = map(
        options.pop, ("job", "input", "output", "conf")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = start_session(f"martwright {name}", dict(spark_conf))
        print(JOBS[name].run(spark, source, output, **options))
    except Exception:
        log.exception("%s failed", name)
        return 1
    return 0
