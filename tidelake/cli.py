"""Command-line interface with one subcommand per job, so any scheduler can run them."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidelake.model import MANIFEST, MARKERS, RUNS, STATISTICS
from tidelake.monitoring import failures, runs, timing, volume
from tidelake.plans import replay
from tidelake.plans.convert import consolidate
from tidelake.plans.export import ExportFailed, export_increments, plan_run
from tidelake.plans.maintenance import Maintenance
from tidelake.plans.manifest import pending_entries
from tidelake.plans.markers import measure_increments
from tidelake.plans.open_plans import finish_plans
from tidelake.plans.settings import resolve_sources, validate_specs
from tidelake.plans.state import DEFAULT_LEASE, RunInProgress, State
from tidelake.reporting import log
from tidelake.session import build_session
from tidelake.sources.config import ConfigError, read_specs, spec_table
from tidelake.sources.feeds import Feed
from tidelake.sources.lake import Lake
from tidelake.sources.landing import LandingArea
from tidelake.sources.listing import crawl
from tidelake.sources.opening import open_feeds
from tidelake.sources.storage import HadoopPath

# Exit codes from sysexits.h, which tell a scheduler whether a failure is retryable.
EXIT_TEMPORARY_FAILURE = 75
EXIT_CONFIG_ERROR = 78

_MAX_DISPLAY_ROWS = 100

REPORTS: dict[str, Callable[[State], DataFrame]] = {
    "markers": lambda state: state[MARKERS],
    "pending": lambda state: pending_entries(state.open_entries(), state[MARKERS]),
    "runs": lambda state: runs.summarize_runs(
        state[RUNS], state[STATISTICS], state[MANIFEST]
    ),
    "gaps": lambda state: runs.find_coverage_gaps(state[STATISTICS]),
    "lineage": lambda state: runs.trace_file_lineage(
        state[MANIFEST], runs.parse_loads(state[STATISTICS])
    ),
    "errors": lambda state: failures.group_errors(state[STATISTICS]),
    "streaks": lambda state: failures.find_failure_streaks(
        state[STATISTICS], state[RUNS]
    ),
    "durations": lambda state: timing.compute_duration_percentiles(state[MANIFEST]),
    "volume": lambda state: volume.roll_up_exports(
        state[STATISTICS], state[RUNS], state[MARKERS]
    ),
}

_ARGUMENTS = {
    "--source": {
        "required": True,
        "help": "path or JDBC URL, with {db} and {table} where needed",
    },
    "--config": {"required": True, "help": "JSON file that lists the tables"},
    "--jdbc-options": {
        "metavar": "FILE",
        "help": "JSON file with user, password and the like",
    },
    "--until": {
        "metavar": "TIME",
        "help": "leave rows with a later cursor to the next run",
    },
    "--state": {
        "required": True,
        "help": "folder of the markers, runs, statistics and manifest",
    },
    "--landing": {"required": True, "help": "folder of the exported CSV files"},
    "--lake": {"required": True, "help": "folder of the Parquet datasets"},
    "--database": {"help": "catalog database to publish the datasets in"},
    "--table": {"help": "work on this table only"},
    "--lease": {
        "metavar": "HOURS",
        "type": lambda hours: timedelta(hours=float(hours)),
        "default": DEFAULT_LEASE,
        "help": "how long other runs must wait before they take this one for dead (default 6)",
    },
    "--data": {"required": True, "help": "folder with the wiki farm's tables"},
    "--output": {
        "help": "new folder to save the whole result in, instead of showing its start"
    },
    "report": {"choices": REPORTS},
    "query": {"help": "package and function, such as monitoring.run_summary"},
}
_SOURCE_ARGS = ("--source", "--config", "--jdbc-options", "--until")


def _open_source(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[list[Feed], DataFrame]:
    specs = read_specs(spark, args.config)
    options = args.jdbc_options and json.loads(
        HadoopPath(spark, args.jdbc_options).read_text()
    )
    return open_feeds(spark, args.source, specs, options, args.until), spec_table(
        spark, specs
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the configuration against the source."""
    feeds, specs = _open_source(spark, args)
    return validate_specs(specs, feeds).orderBy("spec_id")


def _backlog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows and pages pending export."""
    feeds, specs = _open_source(spark, args)
    markers = State(spark, args.state)[MARKERS]
    tables = [feed.table for feed in feeds]
    return measure_increments(resolve_sources(specs, markers, tables), feeds)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export all new rows as CSV pages and advance the markers."""
    export_increments(
        spark, *_open_source(spark, args), args.state, args.landing, args.lease
    )


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the pending pages into the lake and publish its datasets."""
    consolidate(spark, args.landing, args.state, args.lake, args.database, args.lease)


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Plan the next export and save the list of pages."""
    plan_run(State(spark, args.state), *_open_source(spark, args))


def _export_planned(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the pages that were planned but never started, and advance the markers."""
    _replay(replay.export_planned, spark, args)


def _rerun_failed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry failed page exports and advance the markers of completed plans."""
    _replay(replay.rerun_failed, spark, args)


def _replay(
    job: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
) -> None:
    (feeds, _), state = _open_source(spark, args), State(spark, args.state)
    results = job(state, feeds, LandingArea(spark, args.landing))
    finish_plans(state)
    if failed_count := results.filter("is_usable AND error IS NOT NULL").count():
        raise ExportFailed(f"{failed_count} pages could not be written")


def _run_maintenance(
    spark: SparkSession,
    args: argparse.Namespace,
    job: Callable[[Maintenance, Feed], None],
) -> None:
    state = State(spark, args.state)
    lake = Lake(spark, args.lake)
    for feed in _open_source(spark, args)[0]:
        if args.table in (None, feed.table.name):
            job(Maintenance(state, lake, feed.table, args.database), feed)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the lake."""
    _run_maintenance(spark, args, lambda maintenance, _: maintenance.compact())


def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove duplicate rows from the lake."""
    _run_maintenance(spark, args, lambda maintenance, _: maintenance.remove_repeats())


def _crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update the listing of the lake's files and their columns."""
    with State(spark, args.state).lease("crawl") as state:
        return crawl(state, Lake(spark, args.lake))


def _release_lease(spark: SparkSession, args: argparse.Namespace) -> None:
    """Release the lease held by a killed run."""
    State(spark, args.state).release()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report on past runs."""
    return REPORTS[args.report](State(spark, args.state))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query against the wiki farm."""
    package, _, name = args.query.partition(".")
    try:
        query = getattr(importlib.import_module(f"tidelake.{package}.queries"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ConfigError(f"there is no query {args.query}") from error
    return query(spark, args.data)


_COMMANDS = {
    "validate": (_validate, *_SOURCE_ARGS, "--output"),
    "backlog": (_backlog, *_SOURCE_ARGS, "--state", "--output"),
    "export": (_export, *_SOURCE_ARGS, "--state", "--landing", "--lease"),
    "convert": (_convert, "--state", "--landing", "--lake", "--database", "--lease"),
    "plan": (_plan, *_SOURCE_ARGS, "--state"),
    "export-planned": (_export_planned, *_SOURCE_ARGS, "--state", "--landing"),
    "rerun-failed": (_rerun_failed, *_SOURCE_ARGS, "--state", "--landing"),
    "compact": (_compact, *_SOURCE_ARGS, "--state", "--lake", "--database", "--table"),
    "remove-repeats": (
        _deduplicate,
        *_SOURCE_ARGS,
        "--state",
        "--lake",
        "--database",
        "--table",
    ),
    "crawl": (_crawl, "--state", "--lake", "--output"),
    "release": (_release_lease, "--state"),
    "report": (_report, "report", "--state", "--output"),
    "query": (_query, "query", "--data", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tidelake", description="Load tables into a Parquet lake."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(local_cores=args.cores), args)
    except RunInProgress as lease_error:
        log.error("%s", lease_error)
        return EXIT_TEMPORARY_FAILURE
    except ConfigError as error:
        log.error("%s", error)
        return EXIT_CONFIG_ERROR
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
