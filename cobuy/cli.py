"""Command-line interface. Each command's arguments are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from typing import get_args

from cobuy.commands import COMMANDS
from cobuy.errors import CobuyError
from cobuy.session import build_session

_HELP = {
    "log": "folder of purchase export files",
    "baskets": "folder of basket files",
    "saved_level": "K folder of the level below",
    "candidates": "C folder of the sets to count",
    "run": "folder that holds K and C folders",
    "purchases": "Parquet table of typed purchases",
    "customers": "Parquet table with a column customer_id",
    "inbox": "folder in which new files arrive",
    "store": "folder of the stored tables; created if missing",
    "load": "unique name of this batch of purchases",
    "output": "folder to write to",
    "size": "number of items per set",
    "max_size": "largest number of items per set",
    "min_count": "least support of a frequent set",
    "share": "least support of a frequent set, as a share of all baskets",
    "end_early": "write no folders beyond the first empty level",
    "count": "what the support of a single item counts",
    "has_id": "whether a basket line starts with an id",
    "strict": "fail on a faulty line instead of setting it aside",
    "overwrite": "replace existing output",
    "resume": "keep the finished levels of a stopped run",
    "every": "keep running with this interval, such as '5 minutes'; else stop when caught up",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cobuy", description="Find products that are bought together."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _session, *parameters = inspect.signature(
            handler, eval_str=True
        ).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("command")
    try:
        COMMANDS[name](build_session(f"cobuy {name}"), **arguments)
    except (CobuyError, ValueError) as error:
        print(f"cobuy {name}: {error}", file=sys.stderr)
        return 1
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = {"help": _HELP.get(parameter.name)}
    if parameter.annotation is bool:
        options["action"] = (
            argparse.BooleanOptionalAction if parameter.default else "store_true"
        )
    elif choices := get_args(parameter.annotation):
        options["choices"] = choices
    else:
        options["type"] = parameter.annotation
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=parameter.default, **options)
