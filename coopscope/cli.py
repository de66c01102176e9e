"""Command-line interface for running a job or query by name."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from coopscope.plans import (
    align,
    audit,
    evaluate,
    extract,
    ingest,
    interpret,
    profile,
    publish,
    refresh,
    train,
    transform,
)
from coopscope.queries import (
    clustering,
    evaluation,
    ingestion,
    loading,
    naming,
    profiling,
    quality,
    serving,
)
from coopscope.session import build_session
from coopscope.settings import Settings
from coopscope.sources.folder import Folder, MissingInputError
from coopscope.streaming import jobs

_MODULES = (
    *(
        refresh,
        audit,
        extract,
        transform,
        ingest,
        profile,
        train,
        evaluate,
        interpret,
        align,
        publish,
    ),
    *(ingestion, quality, profiling, clustering, evaluation, naming, loading, serving),
    jobs,
)


def discover_commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame | None]]:
    """Return the public functions whose first parameters are (spark, data_dir), keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser(commands: dict[str, Callable]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name:30}{inspect.getdoc(function).splitlines()[0]}"
        for name, function in commands.items()
    )
    parser = argparse.ArgumentParser(
        prog="coopscope",
        epilog="commands:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=commands, metavar="command")
    parser.add_argument("data_dir", help="folder of input tables")
    parser.add_argument(
        "--out", help="folder for a job's outputs, or for a query's result as Parquet"
    )
    parser.add_argument("--settings", type=Path, help="TOML file with settings")
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the command",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a command defined in `modules` and print the first rows of its result."""
    parser = _build_parser(commands := discover_commands(modules))
    args = parser.parse_args(argv)
    command = commands[args.command]
    signature = inspect.signature(command)
    options = dict(args.set)
    if args.settings:
        options["settings"] = Settings.from_toml(
            args.settings.read_text(encoding="utf-8")
        )
    if args.out and "out_dir" in signature.parameters:
        options["out_dir"] = args.out
    try:
        signature.bind(None, args.data_dir, **options)
    except TypeError as error:
        parser.error(f"{args.command}: {error}")

    spark = build_session(args.master)
    try:
        result = command(spark, args.data_dir, **options)
    except MissingInputError as error:
        parser.exit(1, f"coopscope: {error}\n")
    if result is None:
        return
    if args.out and "out_dir" not in options:
        result = Folder(spark, args.out).write_table(args.command, result)
    if args.show:
        result.show(args.show, truncate=60)
