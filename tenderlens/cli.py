"""Command-line interface: `python -m tenderlens <job> <data folder> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tenderlens.jobs import (
    amounts,
    archives,
    builds,
    coverage,
    explorer,
    gold,
    identifiers,
    lake,
    links,
    lot_profile,
    signals,
    silver,
    streams,
    winner_profile,
)
from tenderlens.jobs.inputs import open_lake
from tenderlens.plans.fetch import fetch
from tenderlens.session import create_cluster_session, create_local_session
from tenderlens.sources.portal import DEFAULT_HEADERS
from tenderlens.storage.folders import Folder

_MODULES = (
    lake,
    archives,
    builds,
    silver,
    identifiers,
    lot_profile,
    winner_profile,
    coverage,
    gold,
    explorer,
    amounts,
    signals,
    links,
    streams,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_MODULES)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job and either show its first rows or write the full result to Parquet."""
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenderlens").setLevel(logging.INFO)
    command = options.pop("command")
    cores = options.pop("local")
    spark = create_local_session(cores) if cores else create_cluster_session()
    if command == "fetch":
        _fetch(spark, **options)
        return
    output_path = options.pop("save")
    num_rows = options.pop("show")
    result = jobs[command](spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def _fetch(spark: SparkSession, data_dir: str, user_agent: str, **kwargs) -> None:
    files = open_lake(Folder(spark, data_dir), data_dir).files()
    fetch(
        files, data_dir, headers=DEFAULT_HEADERS | {"User-Agent": user_agent}, **kwargs
    )


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tenderlens")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    def add_command(name: str, function: Callable) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        return command

    if jobs is JOBS:
        command = add_command("fetch", fetch)
        command.add_argument(
            "catalog_url", help="the catalogue's address, up to a dataset's name"
        )
        command.add_argument("datasets", nargs="+")
        command.add_argument("--url", dest="extra_urls", action="append", default=[])
        command.add_argument("--user-agent", default=DEFAULT_HEADERS["User-Agent"])

    for name, job in jobs.items():
        command = add_command(name, job)
        command.add_argument("--show", type=int, default=20, metavar="ROWS")
        command.add_argument(
            "--save", metavar="FOLDER", help="store the result as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    command.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
