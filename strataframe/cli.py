"""The command line: fetch source tables, list and run jobs, and print saved tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from strataframe import files, plans, streaming
from strataframe.plans.fetching import fetch_table
from strataframe.session import build_session
from strataframe.sources.database import Database
from strataframe.sources.saved import SavedTable
from strataframe.sources.tables import SOURCE_TABLES
from strataframe.workspace import scratch_scope

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs registered in `JOBS` by each `plans` or `streaming` module, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def run_job(
    spark: SparkSession, job: Job, source_dir: str, output_dir: str
) -> SavedTable:
    """Run a job, write its main result to `<output_dir>/<job>/result`, and clean up scratch data."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_table = SavedTable(
        spark, files.join_path(output_dir, job.__name__, "result")
    )
    with scratch_scope(spark):
        result_table.write(
            job(spark, source_dir, output_dir)
            if accepts_output_dir
            else job(spark, source_dir)
        )
    return result_table


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a CLI command. `jobs` holds the available jobs and defaults to `discover_jobs()`."""
    options = _build_parser(jobs or discover_jobs()).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("strataframe").setLevel(logging.INFO)
    options.action(options)


def _list(options: argparse.Namespace) -> None:
    for name, job in sorted(options.offered.items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    jobs = options.offered
    for name in options.jobs:
        print(run_job(spark, jobs[name], options.source, options.output).path)


def _show(options: argparse.Namespace) -> None:
    SavedTable(build_session(options.master), options.table).read().show(options.rows)


def _fetch(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    table = SOURCE_TABLES[options.table]
    database = Database(
        json.loads(options.connection.read_text("utf-8")), options.readers
    )
    was_fetched = fetch_table(
        spark, database, table, options.source, options.remote_name
    )
    print(
        f"{'Fetched' if was_fetched else 'Already there:'} {table.path(options.source)}"
    )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strataframe", description=__doc__)
    parser.set_defaults(offered=jobs)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job").set_defaults(
        action=_list
    )

    run_parser = subparsers.add_parser("run", help="run jobs and save their results")
    run_parser.add_argument("jobs", nargs="+", choices=sorted(jobs), metavar="job")
    run_parser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="folder for results; reuse it to resume"
    )
    run_parser.set_defaults(action=_run)

    show_parser = subparsers.add_parser(
        "show", help="print the first rows of a saved table"
    )
    show_parser.add_argument("table", help="the table's folder, as printed by run")
    show_parser.add_argument("--rows", type=int, default=20)
    show_parser.set_defaults(action=_show)

    fetch_parser = subparsers.add_parser(
        "fetch", help="copy a source table from a database"
    )
    fetch_parser.add_argument("table", choices=sorted(SOURCE_TABLES), metavar="table")
    fetch_parser.add_argument(
        "--connection", type=Path, required=True, help="JSON file of JDBC options"
    )
    fetch_parser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    fetch_parser.add_argument(
        "--remote-name", help="the table's name in the database, if it differs"
    )
    fetch_parser.add_argument("--readers", type=int, default=Database.readers)
    fetch_parser.set_defaults(action=_fetch)
    return parser
