"""Command-line interface: ``python -m pulsemart COMMAND``."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pulsemart.jobs.load import load_exports
from pulsemart.jobs.publish import fetch_documents
from pulsemart.jobs.refresh import refresh, register_views, republish
from pulsemart.jobs.sync import sync_to_dashboard
from pulsemart.operators.cards import build_page_items
from pulsemart.operators.csv_files import DECLARED_TABLES
from pulsemart.plans.catalog import PLANS, SCORERS
from pulsemart.session import build_session
from pulsemart.sources.staging import find_staged_files
from pulsemart.sources.store import Store
from pulsemart.sources.tables import read_table, read_tables, stream_table
from pulsemart.streaming.landing import land_files

SUCCESS, FAILURE = 0, 1
# The load was committed, but runs with malformed files were skipped. Exit code 2 is reserved for usage errors.
EXIT_RUNS_FAILED = 3

logger = logging.getLogger("pulsemart")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return options.command(options) or SUCCESS
    except Exception:
        logger.exception(
            "The command failed; readers still see the last complete commit"
        )
        return FAILURE


def _refresh(options: argparse.Namespace) -> int:
    """Load the staged exports, publish the dashboard documents and commit."""
    spark = build_session()
    report = refresh(
        _read_staged_files(spark, options),
        Store(spark, options.store),
        _resolve_as_of(options),
        options.now,
        restore=not options.skip_restore,
        tables=options.tables,
    )
    return EXIT_RUNS_FAILED if report.failed_runs else SUCCESS


def _sync(options: argparse.Namespace) -> int:
    """Merge the raw feeds, export the result to staging folders, then load, publish and commit."""
    spark = build_session()
    tables = read_tables(
        spark, options.data, "activities", "activity_pages", "daily_stats", "api_calls"
    )
    return (
        EXIT_RUNS_FAILED
        if sync_to_dashboard(
            *tables, Store(spark, options.store), options.now
        ).failed_runs
        else SUCCESS
    )


def _load(options: argparse.Namespace) -> int:
    """Load the staged exports into one table per file name, without publishing."""
    spark = build_session()
    declared = {} if options.detect_all else DECLARED_TABLES
    report = load_exports(
        _read_staged_files(spark, options),
        Store(spark, options.store),
        declared,
        options.tables,
    )
    return EXIT_RUNS_FAILED if report.failed_runs else SUCCESS


def _publish(options: argparse.Namespace) -> None:
    """Publish the dashboard documents from the loaded tables, without loading."""
    republish(
        Store(build_session(), options.store), _resolve_as_of(options), options.now
    )


def _land(options: argparse.Namespace) -> None:
    """Ingest the files staged since the last run, validating each file independently."""
    spark = build_session()
    if options.staging:
        files = find_staged_files(spark, options.staging)
    else:
        files = stream_table(spark, options.data, "export_files")
    land_files(files, Store(spark, options.store))


def _fetch(options: argparse.Namespace) -> None:
    """Fetch one account's page, or one of its published documents."""
    snapshot = Store(build_session(), options.store).snapshot()
    if options.doc_id:
        _write_or_show(
            fetch_documents(snapshot, options.user_id, [options.doc_id]), options
        )
    else:
        _write_or_show(
            build_page_items(fetch_documents(snapshot, options.user_id)), options
        )


def _sql(options: argparse.Namespace) -> None:
    """Query the loaded tables, the views and the published cards with Spark SQL."""
    spark = build_session()
    identifiers = [
        *re.findall(r"\w+", options.query),
        *re.findall("`([^`]+)`", options.query),
    ]
    register_views(
        Store(spark, options.store).snapshot(), _resolve_as_of(options), identifiers
    )
    _write_or_show(spark.sql(options.query), options)


def _run(options: argparse.Namespace) -> None:
    """Run a plan on a folder of tables. Options that the plan does not accept are ignored."""
    plan = PLANS[options.plan]
    as_of = _resolve_as_of(options)
    now = datetime.combine(as_of, options.now.time())
    all_kwargs = {**vars(options), "as_of": as_of, "now": now, "out_dir": options.store}
    plan_kwargs = {
        name: all_kwargs[name]
        for name in inspect.signature(plan).parameters
        if all_kwargs.get(name) is not None
    }
    _write_or_show(plan(build_session(), options.data, **plan_kwargs), options)


def _score(options: argparse.Namespace) -> None:
    """Score data with a model saved to the store by an earlier 'run', without retraining."""
    spark, (table, score) = build_session(), SCORERS[options.model]
    _write_or_show(
        score(
            read_table(spark, options.data, table),
            Store(spark, options.store),
            _resolve_as_of(options),
        ),
        options,
    )


def _list(_: argparse.Namespace) -> None:
    """List the available plans."""
    for name, plan in PLANS.items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _read_staged_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.staging:
        return find_staged_files(spark, options.staging)
    return read_table(spark, options.data, "export_files")


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _resolve_as_of(options: argparse.Namespace) -> date:
    return options.as_of or options.now.date()


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _build_parser() -> argparse.ArgumentParser:
    time_args, store_args, export_args, table_args, data_args, result_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    utc_now = datetime.now(UTC).isoformat(timespec="seconds")
    time_args.add_argument(
        "--now",
        type=_parse_utc_time,
        default=utc_now,
        help="the time of the run in UTC (default: the clock)",
    )
    time_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to report on (default: the day of --now)",
    )
    store_args.add_argument(
        "--store",
        required=True,
        help="the folder that holds tables, documents and saved state",
    )
    source_group = export_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--staging",
        help="the root of the staging folders <user_id>/<yyyyMMddTHHmmss>/<file>",
    )
    source_group.add_argument(
        "--data",
        help="a folder of input tables whose export_files table holds the staged files",
    )
    table_args.add_argument(
        "--tables", nargs="+", help="load only these tables (default: all)"
    )
    data_args.add_argument("--data", required=True, help="the folder of input tables")
    result_args.add_argument(
        "--result",
        help="a new folder for the result as Parquet (default: show the first rows)",
    )

    parser = argparse.ArgumentParser(
        prog="pulsemart", description="Spark jobs for wearable health data."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh_command = add_command(
        "refresh", _refresh, export_args, table_args, store_args, time_args
    )
    refresh_command.add_argument(
        "--skip-restore",
        action="store_true",
        help="ignore saved state, as in a first run",
    )
    load_command = add_command("load", _load, export_args, table_args, store_args)
    load_command.add_argument(
        "--detect-all",
        action="store_true",
        help="detect the types of the declared tables too",
    )
    add_command("publish", _publish, store_args, time_args)
    add_command("land", _land, export_args, store_args)
    add_command("sync", _sync, data_args, store_args, time_args)
    fetch_command = add_command("fetch", _fetch, store_args, result_args)
    fetch_command.add_argument("user_id", type=int)
    fetch_command.add_argument(
        "doc_id", nargs="?", help="for instance week_progress (default: the whole page)"
    )
    add_command("sql", _sql, store_args, time_args, result_args).add_argument(
        "query", help="for instance 'SELECT * FROM week_progress'"
    )
    run_command = add_command("run", _run, data_args, time_args, result_args)
    run_command.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="a name from the 'list' command"
    )
    run_command.add_argument(
        "--store",
        help="where a plan that writes keeps its tables (default: scratch space)",
    )
    run_command.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first day of a plan that goes week by week",
    )
    run_command.add_argument(
        "--files-per-batch",
        type=int,
        help="for streams (default: all new files at once)",
    )
    run_command.add_argument("--indented", action="store_true", help="for JSON exports")
    add_command(
        "score", _score, data_args, store_args, time_args, result_args
    ).add_argument("model", choices=SCORERS)
    add_command("list", _list)
    return parser
