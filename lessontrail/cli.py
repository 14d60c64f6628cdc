"""Command-line interface: one subcommand per job, with one option per function parameter.

To register a new job, add its function to ``catalog.JOBS``. Its docstring becomes the help text,
and each parameter's type annotation determines how the option value is converted to an argument.
"""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lessontrail.catalog import JOBS, QUERIES, RESULT_TABLES
from lessontrail.functions.days import to_date
from lessontrail.session import build_session
from lessontrail.sources.jdbc import JdbcStore
from lessontrail.sources.results import FLAGGED_USERS, OFFSET_LEDGER, MEMBERS
from lessontrail.sources.store import FolderStore, ResultStore, Table
from lessontrail.sources.tables import read_events, read_table
from lessontrail.sources.text_files import read_named_lines
from lessontrail.sources.topic import MessageSource
from lessontrail.streaming.order_pages import MemberLoader
from lessontrail.streaming.runner import run_until_stopped
from lessontrail.streaming.settings import StreamSettings, read_settings

_DAY_PARAMETERS = ("day", "first_day", "last_day", "today", "cutoff")

# Text file inputs, mapped to the column that holds the source file name.
_TEXT_INPUTS = {"log_lines": "log_file", "day_file_lines": "dt"}

# Inputs that other jobs maintain, and that can therefore also be read from a result store.
_STORED_INPUTS = {
    "members": MEMBERS,
    "flagged_users": FLAGGED_USERS,
    "ledger": OFFSET_LEDGER,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, and show or save its result."""
    options = build_parser().parse_args(argv)
    catalog_conf = (
        {"spark.sql.catalogImplementation": options.catalog} if options.catalog else {}
    )
    spark = build_session(f"lessontrail {options.job.__name__}", catalog_conf)
    parameters = inspect.signature(options.job).parameters.values()
    result = options.job(
        *[_resolve_argument(spark, parameter, options) for parameter in parameters]
    )
    if isinstance(result, StreamingQuery):
        run_until_stopped(result)
    elif result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.show, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all jobs, with snapshot queries under the ``query`` subcommand."""
    parser = argparse.ArgumentParser(prog="lessontrail")
    commands = parser.add_subparsers(metavar="JOB", required=True)
    _add_commands(commands.add_parser, JOBS)
    query = commands.add_parser("query", help="Try a job on a snapshot folder.")
    _add_commands(
        query.add_subparsers(metavar="QUERY", required=True).add_parser,
        QUERIES.values(),
    )
    return parser


def day(text: str) -> str:
    """Validate a yyyyMMdd date argument; any other format would silently match no rows."""
    to_date(text)
    return text


def _add_commands(
    add_parser: Callable[..., argparse.ArgumentParser], jobs: Iterable[Callable]
) -> None:
    for job in jobs:
        docstring = inspect.getdoc(job)
        signature = inspect.signature(job)
        command = add_parser(
            job.__name__,
            help=docstring.splitlines()[0],
            description=docstring.replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        for parameter in signature.parameters.values():
            _add_option(command, parameter)
        command.add_argument(
            "--jdbc-settings", help="TOML file with the database's login"
        )
        command.add_argument(
            "--catalog", choices=["hive", "in-memory"], help="for table names"
        )
        if signature.return_annotation in (DataFrame, DataFrame | None):
            command.add_argument(
                "--save", help="write the result to this new Parquet folder"
            )
            command.add_argument(
                "--show", type=int, default=50, help="rows to print otherwise"
            )


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation, kwargs = parameter.annotation, {}
    if annotation is SparkSession:
        return
    if annotation is StreamSettings:
        command.add_argument(
            "--checkpoint", required=True, help="folder for progress and state"
        )
        kwargs["help"] = "TOML file with the source and the batch interval"
    elif annotation is MessageSource:
        kwargs["help"] = "TOML file with the source"
    elif annotation is ResultStore:
        kwargs["help"] = "folder or JDBC URL of the result tables"
    elif annotation is Table:
        kwargs["choices"] = RESULT_TABLES
    elif parameter.name in _TEXT_INPUTS:
        kwargs["help"] = "folder of text files"
    elif parameter.name in _STORED_INPUTS:
        kwargs["help"] = "Parquet path, catalog table, or store:<folder or JDBC URL>"
    elif annotation is DataFrame:
        kwargs["help"] = "Parquet path or catalog table"
    elif parameter.name in _DAY_PARAMETERS:
        kwargs.update(type=day, metavar="yyyyMMdd")
    elif annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif annotation in (int, int | None, float):
        kwargs["type"] = float if annotation is float else int

    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    command.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    annotation = parameter.annotation
    value = getattr(options, parameter.name, None)
    if annotation is SparkSession:
        return spark
    if annotation is StreamSettings:
        return StreamSettings.from_file(value, options.checkpoint)
    if annotation is MessageSource:
        return read_settings(value)["source"]
    if annotation is ResultStore:
        return _open_store(spark, value, options)
    if annotation is Table:
        return RESULT_TABLES[value]
    if annotation is DataFrame:
        return _read_input(spark, parameter.name, options)
    if annotation is MemberLoader:
        return lambda: _read_input(spark, parameter.name, options)
    return value


def _read_input(
    spark: SparkSession, name: str, options: argparse.Namespace
) -> DataFrame:
    location = getattr(options, name)
    if name == "events":
        return read_events(spark, location)
    if name in _TEXT_INPUTS:
        return read_named_lines(spark, location, _TEXT_INPUTS[name])
    if name in _STORED_INPUTS and location.startswith("store:"):
        store = _open_store(spark, location.removeprefix("store:"), options)
        return store.read(_STORED_INPUTS[name])
    return read_table(spark, location)


def _open_store(
    spark: SparkSession, location: str, options: argparse.Namespace
) -> ResultStore:
    if not location.startswith("jdbc:"):
        return FolderStore(spark, location)
    if not options.jdbc_settings:
        return JdbcStore(spark, location)
    with open(options.jdbc_settings, "rb") as file:
        return JdbcStore(spark, location, **tomllib.load(file))
