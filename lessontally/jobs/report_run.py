"""Report job: build, save and publish the report, then queue its email."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lessontally import layout
from lessontally.date_range import DateRange, DateLike, as_date
from lessontally.operators.mail import compose_mail, error_status
from lessontally.operators.report import lesson_report
from lessontally.schemas import SUBSCRIPTIONS_SCHEMA
from lessontally.sinks.joined_files import concatenate_files
from lessontally.sinks.outbox import Outbox
from lessontally.sinks.report_csv import write_report_file
from lessontally.storage import StoragePath

logger = logging.getLogger(__name__)


class ReportSource(Protocol):
    """The data source for a report run, such as ``TableFolder`` or ``Databases``."""

    spark: SparkSession

    def learners(self, active_only: bool = False) -> DataFrame:
        """Return the current user table, optionally filtered to active users."""

    def completions(self, window: DateRange) -> DataFrame:
        """Return the completion records dated within ``window``."""


@dataclass(frozen=True)
class Destination:
    """The output locations for a report run.

    ``work_dir`` holds the saved file, in ``reports/<client>``, and the ``outbox``; clients can share
    it. The report is published under ``storage_root``, at ``<prefix>/<run day>/<file name>``.
    """

    work_dir: str
    storage_root: str
    prefix: str | None = None

    def __post_init__(self) -> None:
        if ".." in layout.key_prefix(self.prefix).split("/"):
            raise ValueError(
                f"the prefix {self.prefix!r} leads out of the storage root"
            )

    @property
    def client(self) -> str:
        """The client's directory name, a hash of the storage root and prefix."""
        location = f"{self.storage_root.rstrip('/')}/{layout.key_prefix(self.prefix)}"
        return hashlib.sha256(location.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class MailSettings:
    """Email settings for the report. Address lists are JSON arrays or comma-separated strings."""

    senders: str | None = None
    recipients: str | None = None
    fallback_sender: str | None = None
    fallback_recipients: str | None = None
    mail_subject: str | None = None
    subscription_id: int = 0

    def message(self, spark: SparkSession) -> DataFrame:
        """Build a single-row message DataFrame from these settings using ``compose_mail``."""
        values = (
            F.lit(value).cast(SUBSCRIPTIONS_SCHEMA[name].dataType).alias(name)
            for name, value in asdict(self).items()
        )
        return compose_mail(spark.range(1, numPartitions=1).select(*values))

    def check(self, spark: SparkSession) -> None:
        """Validate the settings, raising a ``ValueError`` that lists any missing settings and invalid addresses."""
        faults = self.message(spark).select(F.explode("faults").alias("found"))
        if errors := faults.select(
            error_status(F.col("found")).alias("status"), "found.*"
        ).collect():
            raise ValueError(
                f"the mail settings were rejected ({'; '.join(map(_format_mail_error, errors))})"
            )


@dataclass(frozen=True)
class ReportRun:
    """The date range and output paths of a report run."""

    run_day: date
    window: DateRange
    saved_path: str
    object_key: str
    published_path: str


class DeliveryError(RuntimeError):
    """Raised when the report was saved but the steps in ``failures`` failed. All other steps succeeded."""

    def __init__(self, run: ReportRun, failures: dict[str, Exception]) -> None:
        super().__init__(
            "; ".join(f"{step} failed: {error}" for step, error in failures.items())
        )
        self.run = run
        self.failures = failures


def run_report(
    source: ReportSource,
    destination: Destination,
    mail: MailSettings | None = None,
    *,
    run_day: DateLike | None = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
) -> ReportRun:
    """Run the report for the given date range, or for the day before ``run_day`` if either bound is missing.

    ``run_day`` defaults to today in UTC. Invalid bounds raise ``ValueError`` before any data is read.
    Empty reports are still delivered. A rerun on the same day overwrites the file and does not
    queue another email unless the destination or recipients have changed.
    """
    day = datetime.now(timezone.utc).date() if run_day is None else as_date(run_day)
    window = DateRange.for_run(day, start_date, end_date)
    name = layout.file_name(window)
    key = layout.object_key(destination.prefix, day, name)
    saved_path = (
        StoragePath(source.spark, destination.work_dir)
        / "reports"
        / destination.client
        / name
    )
    published_path = StoragePath(source.spark, destination.storage_root) / key
    run = ReportRun(day, window, saved_path.uri, key, published_path.uri)

    write_report_file(
        lesson_report(source.learners(active_only=True), source.completions(window)),
        saved_path.uri,
    )
    logger.info(
        "Saved the report for %s to %s as %s", window.start, window.end, saved_path.uri
    )

    steps = {"upload": lambda: concatenate_files([saved_path], published_path)}
    if mail is not None:
        outbox = Outbox(source.spark, destination.work_dir, day, name)
        steps["mail"] = lambda: _queue_mail(outbox, mail, saved_path)
    if failures := _run_steps_collecting_errors(steps):
        raise DeliveryError(run, failures) from next(iter(failures.values()))
    return run


def _queue_mail(
    outbox: Outbox, settings: MailSettings, attachment: StoragePath
) -> None:
    settings.check(attachment.spark)
    mail = settings.message(attachment.spark).withColumn(
        "attachment_uri", F.lit(attachment.qualified())
    )
    outbox.queue(mail, key=("subscription_id", "attachment_uri", "recipients"))


def _format_mail_error(fault: Row) -> str:
    if fault.fault == "invalid":
        return f"{fault.status}: {fault.address!r}, item {fault.item_no} of {fault.setting}"
    checked_settings = dict.fromkeys([f"{fault.role}s", fault.setting])
    return f"{fault.status}: no address in {' or '.join(checked_settings)}"


def _run_steps_collecting_errors(
    steps: dict[str, Callable[[], None]],
) -> dict[str, Exception]:
    """Run every step, continuing after failures, and return the exceptions keyed by step name."""
    failures = {}
    for name, step in steps.items():
        try:
            step()
        except Exception as error:
            logger.error("The %s step failed: %s", name, error)
            failures[name] = error
    return failures
