"""The command line: ``farewind JOB DATA_DIR [--warehouse-dir DIR] [options]``.

A job's options are the keyword arguments of its function.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Collection, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime
from typing import Any

from farewind.registry import JOBS
from farewind.session import build_session
from farewind.sources.fetch import Fetch

_OPTION_FORMS = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Collection[date] | None: {"nargs": "+", "type": date.fromisoformat},
    Fetch: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result to ``--output`` or print its first rows."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farewind").setLevel(logging.INFO)
    job = JOBS[args["job"]]
    result_df = job(build_session(), args["data_dir"], **_build_kwargs(job, args))
    if args["output"]:
        result_df.write.parquet(args["output"])
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farewind", description="Load the travel feeds and report on them."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        _add_options(subparser, job)
    return parser


def _get_cli_parameters(target: Any) -> list[inspect.Parameter]:
    params = inspect.signature(target).parameters.values()
    return [param for param in params if param.name not in ("spark", "data_dir")]


def _add_options(parser: argparse.ArgumentParser, target: Any) -> None:
    """Add an option for each parameter of ``target``, expanding dataclass parameters into one option per field."""
    for param in _get_cli_parameters(target):
        if is_dataclass(param.annotation):
            _add_options(parser, param.annotation)
            continue
        if param.name == "run_time":
            arg_kwargs = {
                "default": datetime.now(UTC),
                "help": "in UTC unless it has an offset (default: now)",
            }
        elif param.default is inspect.Parameter.empty:
            arg_kwargs = {"required": True}
        else:
            arg_kwargs = {"default": param.default, "help": "default: %(default)s"}
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            **_OPTION_FORMS[param.annotation],
            **arg_kwargs,
        )


def _build_kwargs(target: Any, args: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for param in _get_cli_parameters(target):
        arg_type = param.annotation
        kwargs[param.name] = (
            arg_type(**_build_kwargs(arg_type, args))
            if is_dataclass(arg_type)
            else args[param.name]
        )
    return kwargs
