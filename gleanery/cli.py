"""Command-line interface with one subcommand per function registered in ``commands``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_type_hints

from gleanery.commands import COMMANDS
from gleanery.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)
    command = args.pop("run")
    command(build_session(args.pop("master")), **args)


def build_parser(
    commands: Sequence[Callable] = COMMANDS, program: str = "gleanery"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        _add_parameters(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add required parameters as positional arguments and parameters with defaults as options."""
    parser.set_defaults(run=command)
    hints = get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        param_type = (get_args(hints[name]) or [hints[name]])[0]
        converter = dt.date.fromisoformat if param_type is dt.date else param_type
        option = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=converter)
        elif param_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            default = parameter.default
            parser.add_argument(
                option, type=converter, default=default, help=f"default: {default}"
            )
