"""The command line. The exit status is 0 if all went well and 1 if a load or a check failed."""

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelftrail.execution import materialize
from shelftrail.operators.selection import preview
from shelftrail.plans.daily import daily_refresh, listed_files_refresh
from shelftrail.plans.gated import gated_build
from shelftrail.plans.maintenance import maintenance_run
from shelftrail.plans.reports import REPORTS, write_reports
from shelftrail.plans.warehouse import (
    CURRENT_PRODUCTS,
    FEED_QUALITY,
    HISTORY,
    PRODUCT_CHECKS,
    QUALITY_REPORT,
    RAW,
    Warehouse,
)
from shelftrail.quality.suite import load_checks
from shelftrail.sources.copies import BACKUP_RETENTION_DAYS, prototype
from shelftrail.sources.database import unused_folders
from shelftrail.sources.feed import scan_csv, count_rejected_records
from shelftrail.sources.loads import PRODUCT_FILE_PATTERN, LoadAborted, load_report
from shelftrail.streaming import jobs

log = logging.getLogger("shelftrail")

Arguments = argparse.Namespace

# A command handler returns the names of failed steps or checks, or None if it doesn't report any.
Command = Callable[[Warehouse, Arguments], list[str] | None]

ARGUMENTS = {
    "warehouse": {"help": "location of the tables and their copies"},
    "folder": {"help": "location of the delivered files"},
    "base": {"help": "location under which the keys lie"},
    "keys": {"nargs": "+", "help": "files to append"},
    "day": {"type": date.fromisoformat, "help": "ISO date of the backup"},
    "year": {"type": int},
    "reports": {"nargs": "+", "choices": list(REPORTS)},
    "target": {"choices": ["history", "current", "quality"]},
    "table": {"help": f"such as {RAW}"},
    "column": {"help": "name of the new column"},
    "type": {"help": "its SQL type"},
    "--name": {"default": "products", "help": "prefix of the catalog databases"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run, without a zone (default: now); give a retry the same",
    },
    "--time-format": {
        "dest": "time_formats",
        "action": "append",
        "default": [],
        "help": "a further form of scrape times: 'epoch' or a Spark pattern; may be repeated",
    },
    "--output": {
        "help": "write the report as Parquet to this new location instead of printing it"
    },
    "--dev": {
        "dest": "copy",
        "action": "store_const",
        "const": "dev",
        "help": "work on the development copy instead of the live tables",
    },
    "--copy": {"help": "read this copy instead of the live tables"},
    "--pattern": {
        "default": PRODUCT_FILE_PATTERN,
        "help": "regex for whole file names",
    },
    "--close-absent": {
        "action": "store_true",
        "help": "end the products that the files lack",
    },
    "--no-checks": {"dest": "checks", "action": "store_false"},
    "--no-copies": {"dest": "copies", "action": "store_false"},
    "--config": {"type": Path, "help": "TOML file of checks"},
    "--store-violations": {
        "action": "store_true",
        "help": "as the tables violations.<check>",
    },
    "--keep-days": {
        "type": int,
        "default": BACKUP_RETENTION_DAYS,
        "help": "age at which backups expire",
    },
    "--rows": {"type": int, "default": 10, "help": "how many rows to show"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the Spark session that the environment provides."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run_time.tzinfo is not None:
        parser.error("--run-time must not have a zone")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"shelftrail {args.command}").getOrCreate()
    try:
        warehouse = Warehouse(
            spark, args.warehouse, args.name, args.copy, args.time_formats
        )
        failures = args.run(warehouse, args)
    except (LoadAborted, LookupError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    if failures:
        log.error("failed: %s", ", ".join(failures))
    return 1 if failures else 0


def _refresh(warehouse: Warehouse, args: Arguments) -> None:
    """Reload the raw table from a folder; update history, dimensions, checks and copies."""
    options = {
        "checks": args.checks,
        "copies": args.copies,
        "close_absent": args.close_absent,
    }
    daily_refresh(warehouse, args.folder, args.run_time, args.pattern, **options)


def _refresh_listed(warehouse: Warehouse, args: Arguments) -> None:
    """Append the listed files; update history, dimensions, checks and copies."""
    listed_files_refresh(
        warehouse, args.base, args.keys, args.run_time, args.checks, args.copies
    )


def _build(warehouse: Warehouse, args: Arguments) -> list[str]:
    """Append new files or abort, and build only if the staging checks pass."""
    return gated_build(warehouse, args.folder, args.run_time).failed_steps


def _merge(warehouse: Warehouse, args: Arguments) -> None:
    """Merge what the raw table holds into the history, without loading or rebuilding anything."""
    warehouse.update_history(args.run_time, args.close_absent)
    warehouse.register(args.run_time)


def _rebuild(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild both dimensions from the raw table and the history as they are."""
    warehouse.create()
    warehouse.rebuild_dimensions(args.run_time)
    warehouse.register(args.run_time)


def _check(warehouse: Warehouse, args: Arguments) -> list[str]:
    """Run the product checks, or those in a TOML file, and store the report."""
    checks = load_checks(args.config.read_text()) if args.config else PRODUCT_CHECKS
    report_df = warehouse.check(args.run_time, checks, args.store_violations)
    _show(warehouse.database.replace(QUALITY_REPORT, report_df), len(checks))
    warehouse.register(args.run_time)
    return [check.check_name for check in report_df.filter("should_error").collect()]


def _maintain(warehouse: Warehouse, args: Arguments) -> None:
    """Refresh the development and year-end copies, back up, and expire old backups."""
    maintenance_run(
        warehouse.database, warehouse.copies, args.run_time.date(), args.keep_days
    )


def _restore(warehouse: Warehouse, args: Arguments) -> None:
    """Replace the live tables by a day's backup."""
    warehouse.restore(args.day, args.run_time)


def _freeze(warehouse: Warehouse, args: Arguments) -> None:
    """Store the versions that were valid at the end of a year."""
    warehouse.freeze_year(args.year)
    warehouse.register(args.run_time)


def _repair(warehouse: Warehouse, args: Arguments) -> None:
    """Store a repaired history beside the original, which stays as it is."""
    warehouse.repair_history()
    warehouse.register(args.run_time)


def _backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild a history from the deliveries in the raw table, and store it beside the original."""
    warehouse.backfill_history()
    warehouse.register(args.run_time)


def _report(warehouse: Warehouse, args: Arguments) -> None:
    """Store analyses of the scrapes as the tables reports.<name>."""
    write_reports(warehouse, args.reports, args.run_time)


def _ingest(warehouse: Warehouse, args: Arguments) -> None:
    """Append the CSV files that have arrived in a folder since the last call."""
    jobs.ingest_new_files(warehouse.database, RAW, args.folder)
    warehouse.register(args.run_time)


def _follow(warehouse: Warehouse, args: Arguments) -> None:
    """Apply the Parquet files of raw rows that have arrived since the last call to a table."""
    database = warehouse.database
    raw_df = jobs.raw_stream(warehouse.spark, args.folder)
    formats = warehouse.time_formats
    if args.target == "history":
        jobs.snapshot_stream(database, HISTORY, raw_df, formats)
    elif args.target == "current":
        jobs.current_products_stream(
            database, CURRENT_PRODUCTS, raw_df, args.run_time, formats
        )
    else:
        jobs.quality_counts_stream(database, FEED_QUALITY, raw_df, formats)
    warehouse.register(args.run_time)


def _validate(warehouse: Warehouse, args: Arguments) -> list[str]:
    """Parse a folder without loading it, and show the files that would abort a strict load."""
    rejected_df = materialize(
        count_rejected_records(scan_csv(warehouse.spark, [args.folder]))
    )
    _write_or_print_report(rejected_df, args.output)
    return [] if rejected_df.isEmpty() else ["validate"]


def _load_report(warehouse: Warehouse, args: Arguments) -> None:
    """Show what the last refresh did with each file in its folder."""
    _write_or_print_report(
        load_report(warehouse.database, RAW, args.folder, args.pattern), args.output
    )


def _preview(warehouse: Warehouse, args: Arguments) -> None:
    """Show a table's first rows and its row count."""
    _show(preview(warehouse.read(args.table, args.run_time), args.rows), args.rows)


def _prototype(warehouse: Warehouse, args: Arguments) -> None:
    """Show a table as it would look with a new column. Nothing is written."""
    with prototype(warehouse.database, {args.table: {args.column: args.type}}) as views:
        _show(warehouse.spark.table(views[args.table]), args.rows)


def _copies(warehouse: Warehouse, args: Arguments) -> None:
    """List the copies and backups that can be read or restored."""
    for name in warehouse.copies.names():
        print(name)


def _unused(warehouse: Warehouse, args: Arguments) -> None:
    """List the folders that no table or copy needs any longer. Nothing is deleted."""
    for folder in (
        *unused_folders([warehouse.database]),
        *warehouse.copies.unused_folders(),
    ):
        print(folder)


def _show(df: DataFrame, num_rows: int) -> None:
    df.show(num_rows, truncate=40)


def _write_or_print_report(report_df: DataFrame, output_path: str | None) -> None:
    """Write the full per-file report as Parquet, or print it as CSV one partition at a time."""
    if output_path:
        report_df.write.parquet(output_path)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(report_df.columns)
        writer.writerows(report_df.orderBy(*report_df.columns).toLocalIterator())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelftrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Command, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            run=handler, copy=None, run_time=datetime.now(UTC).replace(tzinfo=None)
        )
        for argument in (
            "warehouse",
            *arguments,
            "--name",
            "--run-time",
            "--time-format",
        ):
            subparser.add_argument(argument, **ARGUMENTS[argument])

    refresh_flags = ("--no-checks", "--no-copies", "--dev")
    add_command(
        "refresh", _refresh, "folder", "--pattern", "--close-absent", *refresh_flags
    )
    add_command("refresh-listed", _refresh_listed, "base", "keys", *refresh_flags)
    add_command("build", _build, "folder", "--dev")
    add_command("merge", _merge, "--close-absent", "--dev")
    add_command("rebuild", _rebuild, "--dev")
    add_command("check", _check, "--config", "--store-violations", "--dev")
    add_command("maintain", _maintain, "--keep-days")
    add_command("restore", _restore, "day", "--dev")
    add_command("freeze", _freeze, "year", "--dev")
    add_command("repair", _repair, "--dev")
    add_command("backfill", _backfill, "--dev")
    add_command("report", _report, "reports", "--dev")
    add_command("ingest", _ingest, "folder", "--dev")
    add_command("follow", _follow, "folder", "target", "--dev")
    add_command("validate", _validate, "folder", "--output")
    add_command(
        "load-report", _load_report, "folder", "--pattern", "--copy", "--output"
    )
    add_command("preview", _preview, "table", "--rows", "--copy")
    add_command("prototype", _prototype, "table", "column", "type", "--rows", "--copy")
    add_command("copies", _copies)
    add_command("unused-folders", _unused)
    return parser
