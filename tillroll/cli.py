"""Run a job or report on a directory of Parquet tables, or stream new files from a directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from decimal import Decimal
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import entry_points
from tillroll.jobs.archive import repair_archive_files
from tillroll.jobs.order_export import ingest_export_files
from tillroll.jobs.order_log import add_to_user_totals, upsert_delivery
from tillroll.session import build_session
from tillroll.sources.delimited import write_delimited
from tillroll.streaming.live import follow


def _pairs(text: str) -> dict[int, int]:
    """Parse comma-separated integer key-value pairs, such as ``17=250,18=990``."""
    return dict(map(int, pair.split("=")) for pair in text.split(","))


_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    Decimal: lambda text: Decimal(text) if text else None,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple[str, ...]: lambda text: tuple(text.split(",")),
    Mapping[int, int]: _pairs,
}


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all CLI commands keyed by name."""
    commands_with_extra_paths = (
        ingest_export_files,
        repair_archive_files,
        upsert_delivery,
        add_to_user_totals,
        follow,
    )
    return entry_points() | {
        function.__name__: function for function in commands_with_extra_paths
    }


def _cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(function).parameters.values()
        if p.annotation is not SparkSession
    ]


def _parameter_type(parameter: inspect.Parameter) -> type:
    return (
        get_args(parameter.annotation)[0]
        if isinstance(parameter.annotation, UnionType)
        else parameter.annotation
    )


def _settings_fields(settings: inspect.Parameter) -> list[inspect.Parameter]:
    """Return the fields of a settings dataclass as CLI parameters.

    Fields of optional settings are prefixed with the parameter name and must be all set or all omitted.
    """
    fields = _cli_parameters(_parameter_type(settings))
    if settings.default is None:
        return [
            field.replace(name=f"{settings.name}_{field.name}", default=None)
            for field in fields
        ]
    return [
        field.replace(default=getattr(settings.default, field.name)) for field in fields
    ]


def _resolve_argument(args: argparse.Namespace, parameter: inspect.Parameter) -> object:
    if not is_dataclass(_parameter_type(parameter)):
        return getattr(args, parameter.name)
    values = [getattr(args, field.name) for field in _settings_fields(parameter)]
    if parameter.default is not None or None not in values:
        return _parameter_type(parameter)(*values)
    if any(value is not None for value in values):
        raise SystemExit(f"give all of the --{parameter.name} options, or none")
    return None


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _parameter_type(parameter)
    flag = f"--{parameter.name.replace('_', '-')}"
    if is_dataclass(param_type):
        group = parser.add_argument_group(parameter.name, inspect.getdoc(param_type))
        for field in _settings_fields(parameter):
            _add_option(group, field)
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=_CONVERTERS[param_type], required=True)
    else:
        parser.add_argument(
            flag,
            type=_CONVERTERS[param_type],
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and an option for each of its parameters."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    output_group = common_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-parquet", metavar="FOLDER", help="write the result to this new folder"
    )
    output_group.add_argument(
        "--to-text",
        metavar="FOLDER",
        help="write the result to this new folder as delimited text",
    )
    output_group.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=40,
        help="print this many rows (default: 40)",
    )

    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in offered.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(function=function)
        for parameter in _cli_parameters(function):
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse arguments and run the selected command from ``offered``, which defaults to :func:`get_commands`."""
    args = build_parser(offered or get_commands()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    kwargs = {
        parameter.name: _resolve_argument(args, parameter)
        for parameter in _cli_parameters(args.function)
    }
    result_df = args.function(build_session(args.master), **kwargs)
    if args.to_parquet:
        result_df.write.parquet(args.to_parquet)
    elif args.to_text:
        write_delimited(result_df, args.to_text)
    else:
        result_df.show(args.show, truncate=60)
