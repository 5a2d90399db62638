"""Command-line interface: `python -m turnstile PLAN DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from turnstile.collection.fetching import Endpoints
from turnstile.modeling.settings import BoostingSettings
from turnstile.plans import (
    cleaning,
    collection,
    exploration,
    fetching,
    modeling,
    refresh,
    reports,
    serving,
    streams,
    training,
)
from turnstile.session import build_session

PLAN_MODULES = (
    refresh,
    fetching,
    collection,
    cleaning,
    reports,
    exploration,
    modeling,
    training,
    serving,
    streams,
)


def _settings(text: str) -> BoostingSettings:
    return BoostingSettings(**json.loads(text))


def _endpoints(path: str) -> Endpoints:
    return Endpoints(**json.loads(Path(path).read_text()))


def _sql_reports(folder: str) -> dict[str, str]:
    return {
        file.stem: file.read_text()
        for file in sorted(Path(folder).iterdir())
        if file.suffix == ".sql"
    }


def _read_option(reader: Callable[[str], object], text: str) -> object:
    try:
        return reader(text)
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


# Plan parameters that can be set from the command line: name -> (parser, help text).
OPTIONS = {
    "output_dir": (
        str,
        "folder for the outputs; without it they last only as long as this run",
    ),
    "model_dir": (
        str,
        "output folder of a training run; without it models are fitted first",
    ),
    "settings": (_settings, 'boosting settings as JSON, such as {"n_trees": 400}'),
    "endpoints": (_endpoints, "JSON file with the URL of each input table's service"),
    "csv_dir": (str, "folder of the raw match CSV files that the archive starts from"),
    "multi_line": (
        json.loads,
        "false if no value holds a line break, which lets large files be split",
    ),
    "extra_sql": (
        _sql_reports,
        "local folder of NAME.sql reports over the views matches and teams",
    ),
    "files_per_batch": (int, "most files to take into one batch"),
    "season": (int, "season to export"),
    "today": (
        datetime.date.fromisoformat,
        "the first day that is not past; by default the current one",
    ),
}


def discover_plans(
    modules: Sequence[ModuleType] = PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the plan modules that take a `spark` session and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def build_parser(
    modules: Sequence[ModuleType] = PLAN_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per plan, exposing the options that plan accepts."""
    parser = argparse.ArgumentParser(
        prog="turnstile", description="Match attendance analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="PLAN", required=True)
    for name, plan in discover_plans(modules).items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), plan
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = PLAN_MODULES
) -> None:
    """Run one plan and print the first rows of its result."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("turnstile").setLevel(logging.INFO)
    try:
        _run(args)
    except (FileNotFoundError, AnalysisException) as exc:
        raise SystemExit(f"turnstile: {exc}") from exc


def _add_arguments(
    subparser: argparse.ArgumentParser, plan: Callable[..., DataFrame]
) -> None:
    subparser.set_defaults(plan=plan)
    subparser.add_argument(
        "input_dir", help="folder of the input tables, or of an earlier job's outputs"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    subparser.add_argument(
        "--save-as", help="new folder to write the result to, as Parquet"
    )
    for option, parameter in inspect.signature(plan).parameters.items():
        if option in OPTIONS:
            reader, help_text = OPTIONS[option]
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                type=partial(_read_option, reader),
                help=help_text,
                required=parameter.default is inspect.Parameter.empty,
                default=argparse.SUPPRESS,
            )


def _run(args: argparse.Namespace) -> None:
    spark = build_session()
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    result = args.plan(spark, args.input_dir, **options)
    if args.save_as:
        result.write.parquet(args.save_as)
        result = spark.read.parquet(args.save_as)
    result.show(args.show, truncate=False)
