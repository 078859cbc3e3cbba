"""Command line interface. Errors exit with a traceback and a non-zero status so schedulers can detect failures."""

import argparse
import logging
from collections.abc import Callable, Sequence
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.gold.dashboard import publish_dashboard
from ledgerlake.plans import (
    archive,
    bronze,
    calendar,
    corrections,
    monthly_summary,
    run,
    silver,
)
from ledgerlake.plans.replay import seed_from_snapshot
from ledgerlake.quality.exports import build_load_queue, preview_records
from ledgerlake.queries import QUERIES
from ledgerlake.schema import (
    BRONZE,
    DIM_INSTRUMENT,
    EXPORT_ARCHIVE,
    LABELS,
    MARKET_PRICES,
    RULES,
    STAGING,
)
from ledgerlake.scratch import temporary_tables
from ledgerlake.session import build_session
from ledgerlake.sources import database, exports
from ledgerlake.sources.folders import FileSystemClient
from ledgerlake.sources.landing import list_files
from ledgerlake.sources.snapshot import Snapshot
from ledgerlake.streaming import ingest, monitors, positions, reexports, summaries
from ledgerlake.streaming.sources import TableFeed, watch_landing
from ledgerlake.warehouse import upkeep
from ledgerlake.warehouse.store import Warehouse

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | str | None]

# Streaming job name -> (job, source table).
_STREAMING_JOBS = {
    job.name: (job, table)
    for job, table in (
        (ingest.BRONZE_TO_SILVER_JOB, BRONZE),
        (reexports.DROP_REEXPORTS_JOB, BRONZE),
        (monitors.LOAD_RUNS_JOB, BRONZE),
        (summaries.INSTRUMENT_UPSERT_JOB, STAGING),
        (summaries.WEEKLY_RESULTS_JOB, STAGING),
        (positions.POSITION_CHANGES_JOB, STAGING),
        (monitors.LATE_BOOKINGS_JOB, STAGING),
    )
}
_REVISED_TABLES = (summaries.INSTRUMENT_SPANS, summaries.WEEKLY_TOTALS)


def _open_existing_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    """Open the warehouse, raising if it has no commits so a mistyped root is not treated as an empty warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.latest().number:
        raise FileNotFoundError(f"There is no warehouse at {warehouse.root}")
    return warehouse


def _run(spark: SparkSession, options: Options) -> str:
    """Load new exports into bronze, update silver if there were any, and register the gold views."""
    run_record = run.run(
        Warehouse(spark, options.warehouse, options.catalog_prefix), options.landing
    )
    file_summary = f"{run_record.new_files} new files, {run_record.unreadable_files} of them unreadable"
    return f"{run_record.status}: {run_record.rows_loaded} rows from {file_summary}"


def _init(spark: SparkSession, options: Options) -> None:
    """Create the warehouse, optionally seeding it from a snapshot folder."""
    warehouse = Warehouse(spark, options.warehouse, options.catalog_prefix)
    if options.snapshot:
        snapshot = Snapshot(spark, options.snapshot)
        fs = FileSystemClient(spark)
        tables = (
            EXPORT_ARCHIVE,
            BRONZE,
            STAGING,
            DIM_INSTRUMENT,
            RULES,
            LABELS,
            MARKET_PRICES,
        )
        existing_tables = [
            table for table in tables if any(map(fs.exists, snapshot.paths(table)))
        ]
        if not existing_tables:
            raise FileNotFoundError(f"There are no tables in {options.snapshot}")
        seed_from_snapshot(warehouse, snapshot, *existing_tables)
    run.create_warehouse(warehouse)


def _load_bronze(spark: SparkSession, options: Options) -> str:
    """Append the new exports to bronze."""
    return f"{bronze.load_bronze(Warehouse(spark, options.warehouse), options.landing).records} rows loaded"


def _load_silver(spark: SparkSession, options: Options) -> None:
    """Atomically update staging, the instrument dimension and both fact tables."""
    silver.load_silver(_open_existing_warehouse(spark, options))


def _build_calendar(spark: SparkSession, options: Options) -> None:
    """Build the date dimension for all years that have bookings."""
    calendar.load_dim_date(_open_existing_warehouse(spark, options))


def _extend_calendar(spark: SparkSession, options: Options) -> str:
    """Add missing dates to the date dimension."""
    return f"{calendar.extend_dim_date(_open_existing_warehouse(spark, options))} bookings were not covered"


def _archive(spark: SparkSession, options: Options) -> str:
    """Move fully staged exports loaded before the given date from bronze to the archive."""
    return f"{archive.archive_staged_files(_open_existing_warehouse(spark, options), options.day)} rows archived"


def _reclassify(spark: SparkSession, options: Options) -> None:
    """Set asset, direction and issuer in the instrument dimension from the rule table, now and in future loads."""
    warehouse = _open_existing_warehouse(spark, options)
    if options.rules:
        with warehouse.transaction() as txn:
            txn.replace(RULES, spark.read.parquet(options.rules))
    silver.reclassify_instruments(warehouse)


def _publish(spark: SparkSession, options: Options) -> str:
    """Publish facts, dimensions and the core gold views as plain Parquet tables at fixed paths."""
    folder = Snapshot(spark, options.warehouse).dashboard_folder
    return "\n".join(
        f"{folder}/{name}"
        for name in publish_dashboard(_open_existing_warehouse(spark, options), folder)
    )


def _list_new_files(spark: SparkSession, options: Options) -> DataFrame:
    """Show the exports that the next load would read, using only the file listing."""
    files_df = list_files(spark, options.landing).select("file_name", "size_bytes")
    return build_load_queue(
        files_df,
        bronze.get_loaded_file_names(Warehouse(spark, options.warehouse).latest()),
    )


def _reload_corrected_exports(spark: SparkSession, options: Options) -> DataFrame:
    """Reload exports in the landing folder whose file names were already loaded, replacing their rows."""
    return corrections.replace_corrected_files(
        _open_existing_warehouse(spark, options), options.landing
    )


def _link_facts(spark: SparkSession, options: Options) -> None:
    """Link existing fact rows to late-arriving instruments in the dimension."""
    silver.link_late_instruments(_open_existing_warehouse(spark, options))


def _refresh_summary(spark: SparkSession, options: Options) -> None:
    """Merge newly staged rows into the monthly account summary."""
    warehouse = _open_existing_warehouse(spark, options)
    monthly_summary.refresh_account_months(warehouse, warehouse.read(STAGING))


def _compact(spark: SparkSession, options: Options) -> str:
    """Compact the folders written by small loads and list orphaned folders."""
    warehouse = _open_existing_warehouse(spark, options)
    for table in (*_REVISED_TABLES, monitors.ACCOUNT_PROGRESS):
        with warehouse.transaction() as txn:
            table.drop_superseded(txn)
    upkeep.compact(warehouse)
    return "\n".join(upkeep.find_orphan_folders(warehouse))


def _export_to_jdbc(spark: SparkSession, options: Options) -> str:
    """Append bronze files not yet exported to the database at spark.ledgerlake.jdbc.url."""
    target = database.Database.from_settings(spark)
    if target is None:
        raise ValueError(f"Set {database.SETTINGS_PREFIX}url")
    return f"{database.append_new_files(_open_existing_warehouse(spark, options).read(BRONZE), target)} rows sent"


def _watch(spark: SparkSession, options: Options) -> None:
    """Append exports to bronze as they arrive."""
    job = ingest.exports_to_bronze(options.landing)
    source = watch_landing(spark, options.landing)
    job.start(
        Warehouse(spark, options.warehouse), source, options.every
    ).awaitTermination()


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the rows committed to its source table."""
    warehouse, (job, table) = (
        _open_existing_warehouse(spark, options),
        _STREAMING_JOBS[options.job],
    )
    feed = TableFeed(warehouse, table, job.name)
    feed.forward()
    query = job.start(warehouse, feed.stream(), options.every)
    if options.every:
        feed.forward_every(options.every)
        spark.streams.awaitAnyTermination()
    query.awaitTermination()


def _preview(spark: SparkSession, options: Options) -> DataFrame:
    """Show the first five records in a landing folder and the total record count."""
    return preview_records(
        exports.read_exports(spark, options.landing, options.files or None)
    )


def _check_files(spark: SparkSession, options: Options) -> DataFrame:
    """Show the status and record count of each export in a landing folder."""
    lines_df = exports.parse_lines(
        exports.read_exports(spark, options.landing, options.files or None)
    )
    return exports.build_file_report(exports.aggregate_piece_stats(lines_df))


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the queries shown by the 'list' command."""
    return QUERIES[options.name](spark, options.folder)


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run Spark SQL over the tables and views of bronze, silver, gold and ops."""
    warehouse = _open_existing_warehouse(spark, options)
    run.create_warehouse(warehouse)
    for table in _REVISED_TABLES:
        if warehouse.latest().has(table.revisions):
            table.create_view(warehouse.catalog)
    return spark.sql(options.statement)


_ARGUMENTS = {
    "landing": {"help": "the folder in which exports arrive"},
    "warehouse": {"help": "the root folder of the warehouse"},
    "folder": {"help": "a warehouse root, or a snapshot folder of Parquet tables"},
    "files": {"nargs": "*", "help": "names of the files to read; all by default"},
    "name": {"choices": list(QUERIES), "metavar": "name"},
    "job": {"choices": list(_STREAMING_JOBS)},
    "statement": {},
    "day": {"help": "a date such as 2026-01-15"},
    "--rules": {"help": "a Parquet table of rules that replaces the stored one"},
    "--snapshot": {"help": "a snapshot folder whose tables are used where they lie"},
    "--catalog-prefix": {
        "help": "put before the names of the layers, where warehouses share a catalog"
    },
    "--every": {
        "help": "an interval such as '30 seconds'; without one, take what has arrived and stop"
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet; without one, its first rows are shown"
    },
}

_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "run": (_run, ["landing", "warehouse", "--catalog-prefix"]),
    "init": (_init, ["warehouse", "--snapshot", "--catalog-prefix"]),
    "load-bronze": (_load_bronze, ["landing", "warehouse"]),
    "load-silver": (_load_silver, ["warehouse"]),
    "build-calendar": (_build_calendar, ["warehouse"]),
    "extend-calendar": (_extend_calendar, ["warehouse"]),
    "archive": (_archive, ["warehouse", "day"]),
    "reclassify": (_reclassify, ["warehouse", "--rules"]),
    "publish": (_publish, ["warehouse"]),
    "new-files": (_list_new_files, ["landing", "warehouse", "--output"]),
    "correct": (_reload_corrected_exports, ["landing", "warehouse", "--output"]),
    "link-facts": (_link_facts, ["warehouse"]),
    "refresh-summary": (_refresh_summary, ["warehouse"]),
    "compact": (_compact, ["warehouse"]),
    "send-to-database": (_export_to_jdbc, ["warehouse"]),
    "watch": (_watch, ["landing", "warehouse", "--every"]),
    "stream": (_stream, ["job", "warehouse", "--every"]),
    "preview": (_preview, ["landing", "files", "--output"]),
    "check-files": (_check_files, ["landing", "files", "--output"]),
    "query": (_query, ["name", "folder", "--output"]),
    "sql": (_sql, ["warehouse", "statement", "--output"]),
}


def _docstring_summary(function: Callable) -> str:
    return getdoc(function).splitlines()[0]


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerlake", description="Load and analyse brokerage transaction exports."
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="Name the queries and say what each returns.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name}: {_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(options.conf)
    )
    command, _ = _COMMANDS[options.command]
    with temporary_tables(spark):
        result = command(spark, options)
        if isinstance(result, DataFrame) and options.output:
            result.write.parquet(options.output)
        elif isinstance(result, DataFrame):
            result.show(truncate=False)
        elif result:
            print(result)
