"""Command-line interface: `playrank JOB DATA_DIR [options]`. Options map to the job's keyword arguments."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import playrank.jobs
from playrank.session import apply_defaults, session_builder
from playrank.sources.store import Store

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the jobs in `modules`, keyed by name. A job is a public function with a `data_dir` parameter."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def discover_all_jobs() -> Jobs:
    """Return all jobs in `playrank.jobs`."""
    module_names = (
        f"playrank.jobs.{module.name}"
        for module in pkgutil.iter_modules(playrank.jobs.__path__)
    )
    return discover_jobs(*map(importlib.import_module, module_names))


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. `jobs` defaults to `discover_all_jobs()`."""
    parser = argparse.ArgumentParser(prog="playrank", description=playrank.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_all_jobs()).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.formatter_class = argparse.RawDescriptionHelpFormatter
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables or files")
        command.add_argument(
            "--result",
            help="new folder for the result as Parquet; by default a few rows are shown",
        )
        for param in _get_job_parameters(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    _add_option(
                        command,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(command, param.name, param.annotation, param.default)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job in a session configured by `spark-submit` or the Spark configuration."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = args["job"]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playrank").setLevel(logging.INFO)
    spark = apply_defaults(session_builder(f"playrank {job.__name__}").getOrCreate())
    result = job(
        spark,
        args["data_dir"],
        **{
            param.name: _resolve_option_value(spark, param, args)
            for param in _get_job_parameters(job)
        },
    )
    if args["result"]:
        result.write.parquet(args["result"])
    else:
        result.show()
    if args.get("out_dir"):
        store = Store(spark, args["out_dir"])
        for table in store:
            print(f"{table} ({store.row_count(table)} rows):", *store.paths(table))


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    value_type = _unwrap_type(annotation)
    if value_type is bool:
        command.add_argument(flag, action="store_true")
    elif value_type is DataFrame:
        command.add_argument(flag, metavar="PARQUET")
    else:
        nargs = "+" if typing.get_origin(annotation) is Sequence else None
        command.add_argument(
            flag,
            type=value_type,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def _resolve_option_value(
    spark: SparkSession, param: inspect.Parameter, args: dict
) -> object:
    if dataclasses.is_dataclass(param.default):
        return type(param.default)(
            **{
                field.name: args[field.name]
                for field in dataclasses.fields(param.default)
            }
        )
    value = args[param.name]
    return (
        spark.read.parquet(value)
        if value and _unwrap_type(param.annotation) is DataFrame
        else value
    )


def _unwrap_type(annotation: type) -> type:
    """Return an annotation's underlying type, e.g. `int` for `int`, `int | None` or `Sequence[int]`."""
    return next(iter(typing.get_args(annotation)), annotation)
