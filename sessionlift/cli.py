"""Command-line interface: ``python -m sessionlift JOB DATA_DIR [options]``, with one option per job parameter."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sessionlift import plans
from sessionlift.session import build_session
from sessionlift.storage.tables import Table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`sessionlift.plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in members
                if job.__module__ == module_info.name and name[0] != "_"
            }
    return jobs


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    subparser.add_argument("data_dir", help="the folder of the input tables")
    for parameter in list(parameters.values())[2:]:
        option = "--" + parameter.name.replace("_", "-")
        arg_type = str if parameter.annotation.startswith("str") else json.loads
        if parameter.annotation == "bool":
            subparser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            subparser.add_argument(option, type=arg_type, required=True)
        else:
            subparser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )
    subparser.add_argument(
        "--save",
        metavar="TABLE",
        help="store the result here instead of showing its first rows",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="sessionlift", description="From web sessions to revenue predictions."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _add_job_arguments(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_table = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sessionlift").setLevel(logging.INFO)

    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    result_df = job(spark, **options)
    if output_table:
        Table(spark, output_table).write(result_df)
    else:
        result_df.show(truncate=40)
