"""Command-line interface: ``gaugeloom COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

import gaugeloom
from gaugeloom.commands import COMMANDS, Command, UsageError
from gaugeloom.functions.times import as_utc
from gaugeloom.session import build_session, build_local_session

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show any DataFrame it returns, or write it as Parquet if ``--save`` is given."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    handler, cores, settings, n_rows, output_path = (
        options.pop(name) for name in ("run", "local", "conf", "rows", "save")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gaugeloom").setLevel(logging.INFO)
    if spark is None:
        spark = (
            build_local_session(cores=cores, settings=dict(settings))
            if cores
            else build_session(settings=dict(settings))
        )
    try:
        result = handler(spark, **options)
    except UsageError as error:
        parser.error(str(error))
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=100)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="gaugeloom", description=gaugeloom.__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings sized for it",
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows of a result to show (default: 50)",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        _add_arguments(
            subcommands.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            ),
            handler,
        )
    return parser


def moment(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def duration(text: str) -> timedelta:
    """Parse a duration such as ``10s``, ``10m``, ``1h`` or ``30d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a (key, value) tuple."""
    key, value = text.split("=", 1)
    return key, value


def _add_arguments(parser: argparse.ArgumentParser, handler: Command) -> None:
    parser.set_defaults(run=handler)
    _, *parameters = inspect.signature(handler, eval_str=True).parameters.values()
    for parameter in parameters:
        arg_type = {datetime: moment, timedelta: duration}.get(
            parameter.annotation, parameter.annotation
        )
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(
                parameter.name, type=arg_type, metavar=parameter.name.upper()
            )
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
