"""Command-line interface with one subcommand per function in ``commands``, plus ``query``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom.catalog import QUERIES
from riskloom.commands import COMMANDS
from riskloom.models.errors import ModelNotFoundError
from riskloom.session import build_session

_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of each DataFrame it returns."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    try:
        result = command(
            build_session(f"riskloom {command.__name__}", spark_conf), **options
        )
    except (ValueError, ModelNotFoundError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    for df in result if isinstance(result, tuple) else [result]:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run a named query on ``data_dir``, optionally writing the full result to ``output`` as Parquet."""
    result_df = QUERIES[name](spark, data_dir)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk and churn scoring as Spark jobs."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = _docstring_summary(command)
        _add_options(
            subparsers.add_parser(
                _to_kebab_case(command.__name__), help=summary, description=summary
            ),
            command,
        )

    query_parser = subparsers.add_parser(
        "query",
        help="Run a named query on the input tables of a data folder.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {_docstring_summary(query)}"
            for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--data-dir", required=True)
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    query_parser.set_defaults(command=run_query)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}",
            type=parameter.annotation if parameter.annotation in (int, float) else str,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
    parser.set_defaults(command=command)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
