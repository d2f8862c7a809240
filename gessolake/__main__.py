"""Run a job or query on a dataset from the command line."""

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence

from gessolake.commands import discover_commands
from gessolake.session import build_session
from gessolake.sources.catalogue import Catalogue
from gessolake.sources.parts import open_partition
from gessolake.sources.sinks import save_table
from gessolake.streaming.runner import TriggerConfig


def option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, falling back to a string if the value is not a Python literal."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with the ``list`` and ``run`` subcommands."""
    parser = argparse.ArgumentParser(prog="gessolake", description=__doc__)
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("list", help="show every job and question")
    run = subparsers.add_parser("run", help="run one of them")
    run.add_argument("name")
    run.add_argument(
        "dataset", help="the folder that holds the tables, or catalog:DATABASE"
    )
    run.add_argument(
        "--part", metavar="COUNTRY", help="use only this part of a split dataset"
    )
    run.add_argument(
        "--target", help="where a job saves its tables, or a question its answer"
    )
    run.add_argument(
        "--option", type=option, action="append", default=[], metavar="NAME=VALUE"
    )
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running: '1 minute'"
    )
    run.add_argument("--show", type=int, default=20, metavar="ROWS")
    run.add_argument("--master", help="the Spark master, unless spark-submit names it")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    commands = discover_commands()
    if args.action == "list":
        for name, command in commands.items():
            print(
                f"{name:32}{inspect.getdoc(command).splitlines()[0].replace('``', '')}"
            )
        return
    if args.name not in commands:
        parser.error(f"unknown name {args.name!r}; 'gessolake list' shows them all")

    command = commands[args.name]
    options = dict(args.option)
    signature = inspect.signature(command)
    if args.target and "target" in signature.parameters:
        options["target"] = args.target
    if args.every:
        options["pace"] = TriggerConfig(every=args.every)
    try:
        signature.bind(None, args.dataset, **options)
    except TypeError as error:
        parser.error(f"{args.name}: {error}")

    logging.basicConfig()
    logging.getLogger("gessolake").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        dataset = args.dataset
        if args.part is not None:
            dataset = open_partition(spark, dataset, args.part)
        result = command(spark, dataset, **options)
        if args.target and "target" not in options:
            output_dir = Catalogue.open(spark, dataset).output_folder(
                args.target, "answer"
            )
            result = save_table(result, output_dir)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"gessolake: {error}\n")
    result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
