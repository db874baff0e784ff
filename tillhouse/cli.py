"""The command line. It ends with 1 if a data test is an error and with 2 if the input cannot be used."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from inspect import getdoc, signature
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.incremental.backfill import backfill, get_staged_table
from tillhouse.jobs import JOBS
from tillhouse.models.queries import staging_transactions
from tillhouse.models.staging import read_staged
from tillhouse.monitoring.alerts import run_alerts
from tillhouse.monitoring.incidents import ANOMALY_TEST_TABLE
from tillhouse.operators.scratch import materialize
from tillhouse.plans import refresh, update
from tillhouse.privacy.erasure import erase_deleted_ids
from tillhouse.quality.checks import Suite, extend_suite
from tillhouse.quality.runner import RESULTS_TABLE, has_failed
from tillhouse.quality.suite import standard_suite
from tillhouse.session import build_session
from tillhouse.sources.catalog import create_views
from tillhouse.sources.inputs import RATES, read_input
from tillhouse.sources.landing import RAW_TABLE
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.jobs import STREAMS, start_stream
from tillhouse.streaming.sinks import Pace

log = logging.getLogger(__name__)

OK, TESTS_FAILED, BAD_INPUT = 0, 1, 2

# How the text of ``--set`` is read, by the type of the parameter's default.
_SETTING_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    tuple: lambda text: [datetime.fromisoformat(moment) for moment in text.split(",")],
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (FileNotFoundError, ValueError) as problem:
        log.error("%s", problem)
        return BAD_INPUT


def _refresh(options: Namespace) -> int:
    """Load the CSV files, rebuild the master tables and test them."""
    spark = build_session()
    suite = _build_suite(options.run_time, options.tests)
    folders = options.input, options.warehouse
    warehouse = refresh.refresh(
        spark, *folders, options.run_time, options.steps, suite, options.catalog
    )
    if "tests" not in options.steps:
        return OK
    refresh.summarise(warehouse, options.run_time).show(truncate=False)
    return TESTS_FAILED if has_failed(warehouse.table(RESULTS_TABLE)) else OK


def _build_suite(run_time: datetime, more_tests: Path | None) -> Suite:
    suite = standard_suite(run_time.date())
    return (
        extend_suite(suite, json.loads(more_tests.read_text(encoding="utf-8")))
        if more_tests
        else suite
    )


def _update(options: Namespace) -> int:
    """Take new loads into the incrementally kept tables, and test the last finished day for anomalies."""
    warehouse = update.update(
        build_session(),
        options.input,
        options.warehouse,
        options.run_time,
        options.steps,
    )
    return (
        TESTS_FAILED
        if "metrics" in options.steps
        and has_failed(warehouse.table(ANOMALY_TEST_TABLE))
        else OK
    )


def _alerts(options: Namespace) -> int:
    """Run all monitors, add their readings to the log, and show the alerts that are raised, ongoing or cleared."""
    spark = build_session()
    staged = read_staged(spark, options.input)
    rates = read_input(spark, options.input, RATES)
    verdict = run_alerts(
        Warehouse(spark, options.warehouse), staged, rates, options.run_time
    )
    verdict.results.filter("alert IS NOT NULL").show(truncate=False)
    return TESTS_FAILED if verdict.failed else OK


def _erase(options: Namespace) -> int:
    """Erase the ids of deleted users from all files of the user tables, superseded ones included."""
    for name, files in erase_deleted_ids(
        Warehouse(build_session(), options.warehouse)
    ).items():
        log.info("%s: erased ids from %d files", name, files)
    return OK


def _backfill(options: Namespace) -> int:
    """Reprocess the purchases from one date up to another in the stored copy of staging."""
    spark = build_session()
    table = get_staged_table(Warehouse(spark, options.warehouse))
    backfill(
        table,
        read_staged(spark, options.input, options.run_time),
        options.start,
        options.end,
    )
    return OK


def _stream(options: Namespace) -> int:
    """Start or resume a stream."""
    warehouse = Warehouse(build_session(), options.warehouse)
    pace = Pace(options.interval, options.state_partitions)
    start_stream(options.name, warehouse, options.input, pace).awaitTermination()
    return OK


def _run(options: Namespace) -> int:
    """Run one job on a data folder."""
    job = JOBS[options.job]
    parameters = signature(job).parameters
    clock = {"run_time": options.run_time, "today": options.run_time.date()}
    settings = {name: value for name, value in clock.items() if name in parameters}
    settings.update(_parse_setting(job, text) for text in options.set)
    spark = build_session()
    stores_tables = "output_dir" in parameters
    if options.warehouse and stores_tables:
        settings["output_dir"] = options.warehouse
    rows = job(spark, options.input, **settings)
    is_test = "status" in rows.columns
    if options.warehouse and not stores_tables:
        rows = (
            Warehouse(spark, options.warehouse)
            .table(f"reports.{options.job}")
            .replace(rows)
        )
    elif is_test:
        rows = materialize(rows)
    _save_or_show(rows, options)
    return (
        TESTS_FAILED
        if is_test and not rows.filter("status = 'error'").isEmpty()
        else OK
    )


def _parse_setting(job: Callable, text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    defaults = {
        name: type(parameter.default)
        for name, parameter in signature(job).parameters.items()
    }
    readers = {
        name: _SETTING_PARSERS[kind]
        for name, kind in defaults.items()
        if kind in _SETTING_PARSERS
    }
    if name not in readers:
        raise ValueError(
            f"{job.__name__} has no setting {name}; it has: {', '.join(readers) or 'none'}"
        )
    return name, readers[name](value)


def _sql(options: Namespace) -> int:
    """Query a warehouse and its staging view. The table master.master_users is the view master_master_users."""
    warehouse = Warehouse(build_session(), options.warehouse)
    create_views(warehouse)
    if warehouse.table(RAW_TABLE).exists():
        staging_transactions(warehouse.spark, warehouse.root, options.run_time)
    _save_or_show(warehouse.spark.sql(options.statement), options)
    return OK


def _save_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.show(options.show, truncate=40)


def _tables(options: Namespace) -> int:
    """List a warehouse's tables with their properties."""
    warehouse = Warehouse(build_session(), options.warehouse)
    for name in warehouse.table_names():
        table = warehouse.table(name)
        if options.superseded:
            for path in table.superseded_paths():
                print(path)
        else:
            plain = {
                key: value
                for key, value in table.properties().items()
                if not isinstance(value, (dict, list))
            }
            print(name, *[f"{key}={value}" for key, value in plain.items()])
    return OK


def _jobs(_: Namespace) -> int:
    """List the jobs that the command run takes."""
    for name, job in JOBS.items():
        print(f"{name:30} {getdoc(job).splitlines()[0]}")
    return OK


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        function: Callable[[Namespace], int], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            function.__name__.lstrip("_"), parents=parents, help=getdoc(function)
        )
        added.set_defaults(command=function)
        return added

    folders = ArgumentParser(add_help=False)
    folders.add_argument("input", help="the folder with the input files or tables")
    folders.add_argument("warehouse", help="the folder that holds the stored tables")
    timed = ArgumentParser(add_help=False)
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    timed.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="default: now, in UTC",
    )
    shown = ArgumentParser(add_help=False)
    shown.add_argument(
        "--save",
        metavar="PATH",
        help="write all rows to a new Parquet folder instead of showing some",
    )
    shown.add_argument("--show", metavar="ROWS", type=int, default=20)

    rebuild = command(_refresh, folders, timed)
    rebuild.add_argument(
        "--steps", nargs="+", choices=refresh.STEPS, default=refresh.STEPS
    )
    rebuild.add_argument(
        "--tests", type=Path, metavar="FILE", help="further data tests, as JSON"
    )
    rebuild.add_argument(
        "--catalog",
        action="store_true",
        help="list the tables in the session's catalog",
    )

    command(_update, folders, timed).add_argument(
        "--steps", nargs="+", choices=update.STEPS, default=update.STEPS
    )

    command(_alerts, folders, timed)
    command(_erase).add_argument("warehouse")

    reprocess = command(_backfill, folders, timed)
    reprocess.add_argument("start", type=date.fromisoformat)
    reprocess.add_argument(
        "end", type=date.fromisoformat, help="the first day that is left alone"
    )

    stream = command(_stream, folders)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, take what has arrived and end",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first start; default: shuffle partitions",
    )

    run = command(_run, shown, timed)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("input", help="a folder of input tables, or a refreshed warehouse")
    run.add_argument(
        "--warehouse",
        help="where to keep the job's tables, or else its result as reports.<job>",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    query = command(_sql, shown, timed)
    query.add_argument("warehouse")
    query.add_argument("statement")

    tables = command(_tables)
    tables.add_argument("warehouse")
    tables.add_argument(
        "--superseded",
        action="store_true",
        help="list the paths that no table needs any more",
    )

    command(_jobs)
    return parser
