"""Run any query or job from the command line: ``python -m migration_lens <name> <source> [options]``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from types import UnionType

from pyspark.sql import DataFrame

from migration_lens import queries
from migration_lens.errors import InputError
from migration_lens.jobs import (
    crawl,
    discovery,
    forms,
    git,
    moves,
    reconciliation,
    tfvc,
    validation,
    work_items,
)
from migration_lens.session import build_session
from migration_lens.sources.estate import Estate
from migration_lens.sources.forms import REQUIRED_COLUMNS, read_form
from migration_lens.sources.tables import FORMAT_OPTIONS, Table
from migration_lens.streaming import jobs as streams

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        discovery,
        forms,
        crawl,
        git,
        tfvc,
        moves,
        work_items,
        validation,
        reconciliation,
        streams,
        queries,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Optional in the Python API, which falls back to scratch space, but required here because that is lost on exit.
PATH_OPTIONS = {
    "output": "where the job writes its tables",
    "store": "where the sheets are staged",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for invalid input or a failed strict validation."""
    options = vars(_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    source = options.pop("source")
    form_path = options.pop("form")
    form_name = options.pop("form_name")
    save_path = options.pop("save")
    save_format = options.pop("save_format")
    show_rows = options.pop("show")
    spark = build_session()
    try:
        estate = Estate(spark, source)
        if form_path:
            estate = estate.replace(form_rows=read_form(spark, form_path, form_name))
        result_df = command(spark, estate, **options)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    if save_path:
        result_df = Table(spark, save_path, save_format).write(result_df).read()
    if show_rows:
        result_df.show(show_rows, truncate=60)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="migration_lens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="name")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("source", help="the folder that holds the landed tables")
        subparser.add_argument(
            "--form",
            help="a form file, table or folder of two sheets to use instead of form_rows",
        )
        subparser.add_argument(
            "--form-name",
            metavar="NAME",
            help=f"which form that file is: {', '.join(REQUIRED_COLUMNS)}",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the returned rows as a table"
        )
        subparser.add_argument(
            "--save-format", choices=FORMAT_OPTIONS, default="parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Expose a parameter as a CLI option if it is a boolean or a path, or accepts a number or string."""
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    accepted_types = (
        annotation.__args__ if isinstance(annotation, UnionType) else (annotation,)
    )
    if annotation is bool:
        subparser.add_argument(flag, action="store_true")
    elif parameter.name in PATH_OPTIONS:
        subparser.add_argument(
            flag, required=True, metavar="FOLDER", help=PATH_OPTIONS[parameter.name]
        )
    elif arg_type := next(
        (candidate for candidate in (int, float, str) if candidate in accepted_types),
        None,
    ):
        subparser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )
