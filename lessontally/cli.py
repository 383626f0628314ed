"""Command-line interface. See ``python -m lessontally --help``."""

from __future__ import annotations

import inspect
import json
import logging
import os
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from lessontally.date_range import DateRange, as_date
from lessontally.jobs.replicas import (
    CompletionExtract,
    CompletionReplica,
    LearnerReplica,
)
from lessontally.jobs.report_run import (
    DeliveryError,
    Destination,
    MailSettings,
    run_report,
)
from lessontally.jobs.report_table import ReportTable
from lessontally.jobs.run_requests import RequestData
from lessontally.operators.completions import filter_by_user_ids
from lessontally.plans import all_plans
from lessontally.scratch import materialize, scratch_scope
from lessontally.session import build_session
from lessontally.sources.databases import Databases, DatabaseTable
from lessontally.sources.landing import read_export_line_stream
from lessontally.sources.report_files import ReportArchive
from lessontally.sources.tables import TableFolder
from lessontally.streaming.ingestion import ExportIngest
from lessontally.streaming.job import await_queries


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit code is 1 if a delivery step failed and 2 for invalid arguments."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except (DeliveryError, ValueError) as error:
        print(f"lessontally: {error}", file=sys.stderr)
        return 1 if isinstance(error, DeliveryError) else 2
    return 0


def report(spark: SparkSession, args: Namespace) -> None:
    """Build, save and publish a report, queue its email and print its object key."""
    mail_settings = None if args.no_mail else _build_mail_settings(args)
    destination = Destination(args.work_dir, args.storage_root, args.prefix)
    date_kwargs = {
        "run_day": args.run_day,
        "start_date": args.start,
        "end_date": args.end,
    }
    print(
        run_report(
            _source(spark, args), destination, mail_settings, **date_kwargs
        ).object_key
    )


def check_mail(spark: SparkSession, args: Namespace) -> None:
    """Validate the mail settings, reporting every missing setting and invalid address."""
    _build_mail_settings(args).check(spark)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute a date range in the stored report table."""
    ReportTable(spark, args.work_dir).refresh(
        _source(spark, args), DateRange(args.start, args.end)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the days in a date range that are not yet complete in the stored report table."""
    table = ReportTable(spark, args.work_dir)
    date_range = DateRange(args.start, args.end)
    print(
        f"finished {len(table.backfill(_source(spark, args), date_range, max_days=args.max_days))} days"
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Incrementally extract new completions into date-partitioned storage."""
    high_watermark = CompletionExtract(spark, args.work_dir).run(
        _source(spark, args).completions_after
    )
    print(f"highest copied id: {high_watermark}")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new feed messages or user changes into the replicas without reading the source tables."""
    replica_classes = {
        "completion_feed": CompletionReplica,
        "learner_changes": LearnerReplica,
    }
    replica = replica_classes[args.table](spark, args.work_dir)
    if not replica.is_seeded():
        raise ValueError(
            f"{args.work_dir} holds no copy yet; make one with: query merge_{args.table}"
        )
    replica.merge(
        TableFolder(spark, args.work_dir, {args.table: args.batch}).read(args.table)
    )


def stage(spark: SparkSession, args: Namespace) -> None:
    """Extract the data needed by manual report requests from the databases and stage it once."""
    tables = TableFolder(spark, args.data_dir)
    databases = Databases(spark, *args.databases)
    RequestData(spark, args.work_dir).stage(
        tables.read("report_runs"), tables.read("report_rosters"), databases
    )


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stored report table from the published CSV files."""
    archive = ReportArchive(spark, args.storage_root, args.prefix)
    ReportTable(spark, args.work_dir).rebuild(
        materialize(archive.latest_rows(), "archive-rows")
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the completion CSV exports that have landed since the last run."""
    job = ExportIngest(spark, args.work_dir)
    await_queries(
        job.start(read_export_line_stream(spark, args.landing_dir), args.every)
    )


def trace(spark: SparkSession, args: Namespace) -> None:
    """List the raw completion records of selected users to audit their reported counts."""
    completions_df = _source(spark, args).completions(DateRange(args.start, args.end))
    _write_or_show(
        filter_by_user_ids(completions_df, args.user_ids).orderBy(
            "user_id", "completion_id"
        ),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan and show its first rows or write the result as Parquet."""
    options = {name: getattr(args, name) for name in _get_plan_options(args.plan)}
    _write_or_show(args.plan(spark, args.data_dir, **options), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _build_mail_settings(args: Namespace) -> MailSettings:
    addresses = (
        args.senders,
        args.recipients,
        args.fallback_sender,
        args.fallback_recipients,
    )
    return MailSettings(*addresses, args.subject, args.subscription_id)


def _source(spark: SparkSession, args: Namespace) -> TableFolder | Databases:
    if args.data_dir:
        return TableFolder(spark, args.data_dir)
    return Databases(spark, *args.databases)


def _database_tables(path: str) -> list[DatabaseTable]:
    """Load both table configs from a JSON file, expanding ``$NAME`` environment variables in string values."""

    def expand_env_vars(settings: dict) -> dict:
        return {
            name: (
                Template(value).substitute(os.environ)
                if isinstance(value, str)
                else value
            )
            for name, value in settings.items()
        }

    try:
        settings = json.loads(
            Path(path).read_text(encoding="utf-8"), object_hook=expand_env_vars
        )
        return [DatabaseTable(**settings[name]) for name in ("learners", "completions")]
    except KeyError as missing_key:
        raise ArgumentTypeError(
            f"{path} needs {missing_key}, which is not set"
        ) from None
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from None


def _day(text: str) -> date:
    try:
        return as_date(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


def _optional_day(text: str) -> date | None:
    """Parse a date, or return None for an empty string, which schedulers pass for unset parameters."""
    return _day(text) if text else None


def _get_plan_options(plan: Callable) -> dict[str, object]:
    """Return a plan's keyword-only arguments and their defaults."""
    return inspect.getfullargspec(plan).kwonlydefaults or {}


def _add_subcommand(
    subparsers, handler: Callable, *parents: ArgumentParser
) -> ArgumentParser:
    """Add a subcommand named after ``handler``, using its docstring as the help text."""
    description = inspect.getdoc(handler)
    summary = description.partition("\n")[0]
    command = subparsers.add_parser(
        handler.__name__, help=summary, description=description, parents=parents
    )
    command.set_defaults(command=handler)
    return command


def _build_parser() -> ArgumentParser:
    source, work, storage, dates, output, mail = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help="folder of Parquet input tables")
    source_group.add_argument(
        "--databases", type=_database_tables, help="JSON file of JDBC settings"
    )
    work.add_argument(
        "--work-dir", required=True, help="folder for the job's own tables and files"
    )
    storage.add_argument(
        "--storage-root", required=True, help="bucket or folder of published files"
    )
    storage.add_argument(
        "--prefix", help="first part of the published keys (default: reports)"
    )
    dates.add_argument(
        "--start", type=_day, required=True, help="first day, as yyyy-MM-dd"
    )
    dates.add_argument("--end", type=_day, required=True, help="last day, included")
    output.add_argument(
        "--output",
        help="new folder for the whole result (default: show the first rows)",
    )
    mail.add_argument(
        "--senders", help="addresses as a JSON array or separated by commas"
    )
    mail.add_argument(
        "--recipients", help="addresses as a JSON array or separated by commas"
    )
    mail.add_argument(
        "--fallback-sender", help="the address to use if --senders is unset or empty"
    )
    mail.add_argument(
        "--fallback-recipients",
        help="addresses to use if --recipients is unset or empty",
    )
    mail.add_argument("--subject", help="subject of the mail")
    mail.add_argument(
        "--subscription-id", type=int, default=0, help="the client's id in the outbox"
    )

    parser = ArgumentParser(
        prog="lessontally", description="Lesson-completion reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    command = _add_subcommand(subparsers, report, source, work, storage, mail)
    command.add_argument(
        "--run-day", type=_day, help="day of the run (default: today in UTC)"
    )
    command.add_argument(
        "--start",
        type=_optional_day,
        help="first day (default: the day before the run)",
    )
    command.add_argument(
        "--end", type=_optional_day, help="last day; a range needs both bounds"
    )
    command.add_argument(
        "--no-mail", action="store_true", help="only save and publish the file"
    )
    _add_subcommand(subparsers, check_mail, mail)

    _add_subcommand(subparsers, refresh, source, work, dates)
    command = _add_subcommand(subparsers, backfill, source, work, dates)
    command.add_argument("--max-days", type=int, help="stop after this many days")
    _add_subcommand(subparsers, extract, source, work)
    _add_subcommand(subparsers, consolidate, storage, work)

    command = _add_subcommand(subparsers, merge, work)
    command.add_argument(
        "table",
        choices=["completion_feed", "learner_changes"],
        help="what the batch holds",
    )
    command.add_argument("batch", help="Parquet file or folder with the new rows")

    command = _add_subcommand(subparsers, stage, work)
    command.add_argument(
        "--data-dir", required=True, help="folder with the tables of runs and rosters"
    )
    command.add_argument(
        "--databases",
        type=_database_tables,
        required=True,
        help="JSON file of JDBC settings",
    )

    command = _add_subcommand(subparsers, ingest, work)
    command.add_argument(
        "--landing-dir", required=True, help="folder in which the export files land"
    )
    command.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )

    command = _add_subcommand(subparsers, trace, source, dates, output)
    command.add_argument(
        "--user-ids", type=int, nargs="+", required=True, help="the users to list"
    )

    plan_subparsers = _add_subcommand(subparsers, query).add_subparsers(
        required=True, metavar="PLAN"
    )
    for plan in all_plans().values():
        command = _add_subcommand(plan_subparsers, plan, output)
        command.set_defaults(command=query, plan=plan)
        command.add_argument(
            "--data-dir", required=True, help="folder of Parquet input tables"
        )
        for name, default in _get_plan_options(plan).items():
            command.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                help=f"default: {default}",
            )
    return parser
