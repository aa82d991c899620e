"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from patronage.plans import (
    clustering,
    distributions,
    estimates,
    forecasts,
    incremental,
    loading,
    publishing,
    quality,
    retention,
    runs,
    segmentation,
    stored,
)
from patronage.plans.registry import jobs_of, parameters
from patronage.profiles import EXPLORATORY, MAIN, STRICT
from patronage.session import build_session
from patronage.sources.database import DatabaseStore
from patronage.sources.workspace import Workspace
from patronage.streaming import campaigns, clusters, customers, ingest

JOB_MODULES = (
    runs,
    loading,
    quality,
    segmentation,
    distributions,
    retention,
    clustering,
    forecasts,
    estimates,
    publishing,
    incremental,
    stored,
    ingest,
    customers,
    clusters,
    campaigns,
)

PROFILES = {"main": MAIN, "strict": STRICT, "exploratory": EXPLORATORY}

# Maps a job parameter's type annotation to its add_argument() keyword arguments.
ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[date] | None: {"type": date.fromisoformat, "nargs": "+"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return jobs_of(*JOB_MODULES)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="patronage", description="Customer analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        source_nargs = (
            "?" if parameters(job)["source"].annotation == str | None else None
        )
        subparser.add_argument(
            "source",
            nargs=source_nargs,
            help="input tables, workbooks, or the target of an earlier job",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="also write the result to this new folder"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result and of the reports it wrote."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in options.conf)
    )
    job = discover_jobs()[options.job]
    job_kwargs = {
        param.name: _resolve_argument(spark, param, options)
        for param in _get_job_parameters(job)
    }
    result = job(spark, options.source, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
        result = spark.read.parquet(options.save)
    if workspace := job_kwargs.get("target"):
        for name in workspace.reports.written():
            print(f"Report {name}:")
            workspace.reports.read(name).show(options.show, truncate=False)
        print(f"Outputs are under {workspace.root}")
    result.show(options.show, truncate=False)


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(parameters(job).values())[2:]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is parameter.empty
    if parameter.name == "target":
        subparser.add_argument(
            "--target",
            required=required,
            help="the folder for tables, reports and exports",
        )
        store_group = subparser.add_mutually_exclusive_group()
        store_group.add_argument(
            "--catalog",
            metavar="NAMESPACE",
            help="keep the four stored tables in the catalog",
        )
        store_group.add_argument(
            "--database",
            action="store_true",
            help="keep them at spark.patronage.jdbc.url",
        )
    elif parameter.name == "profile":
        subparser.add_argument(
            "--profile", choices=PROFILES, help="other rules than the job's own"
        )
        subparser.add_argument("--country", help="the market to keep")
        subparser.add_argument(
            "--snapshot",
            type=date.fromisoformat,
            help="the day recency is counted from",
        )
    else:
        flag = "--" + parameter.name.replace("_", "-")
        help_text = None if required else "default: %(default)s"
        type_kwargs = ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
        subparser.add_argument(
            flag,
            required=required,
            default=parameter.default,
            help=help_text,
            **type_kwargs,
        )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
) -> Any:
    if parameter.name == "target":
        workspace = Workspace(spark, options.target)
        if options.catalog:
            return Workspace(spark, workspace.root, workspace.catalog(options.catalog))
        return (
            Workspace(spark, workspace.root, DatabaseStore(spark))
            if options.database
            else workspace
        )
    if parameter.name == "profile":
        overrides = {
            name: value
            for name in ("country", "snapshot")
            if (value := getattr(options, name))
        }
        return replace(PROFILES.get(options.profile, parameter.default), **overrides)
    return getattr(options, parameter.name)
