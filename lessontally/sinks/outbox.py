"""Outbox table of messages for a mailer to consume. This module does not send email."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lessontally.operators.mail import READY
from lessontally.schemas import DATE, INT, LONG, TEXT, columns
from lessontally.sinks.tables import UnpartitionedTable, AppendOnlyTable
from lessontally.sources.landing import read_parquet_stream

MESSAGES_SCHEMA = columns(
    subscription_id=LONG,
    sender=TEXT,
    recipients=ArrayType(TEXT),
    mail_to=TEXT,
    subject=TEXT,
    body=TEXT,
    attachment_uri=TEXT,
)
FAULT_SCHEMA = columns(role=TEXT, item_no=INT, setting=TEXT, fault=TEXT, address=TEXT)
REJECTIONS_SCHEMA = columns(
    subscription_id=LONG, status=TEXT, faults=ArrayType(FAULT_SCHEMA)
)


def read_message_stream(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return a stream for the mailer that emits each queued message once, with its attachment name and URI."""
    schema = columns(*MESSAGES_SCHEMA, run_day=DATE, attachment=TEXT, append=TEXT)
    return read_parquet_stream(spark, f"{work_dir}/outbox/messages", schema).drop(
        "append"
    )


class Outbox:
    """The email outbox for one report file and run date.

    The tables ``outbox/messages`` and ``outbox/rejections`` in ``work_dir`` are partitioned by
    ``run_day`` and ``attachment``. The messages table is append-only.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str, run_day: date, attachment: str
    ) -> None:
        partition = f"run_day={run_day}/attachment={attachment}"
        self._attachment = attachment
        self._messages = AppendOnlyTable(
            spark, f"{work_dir}/outbox/messages/{partition}", MESSAGES_SCHEMA
        )
        self._rejections = UnpartitionedTable(
            spark, f"{work_dir}/outbox/rejections/{partition}", REJECTIONS_SCHEMA
        )

    def queue(
        self, messages: DataFrame, key: Sequence[str] = ("subscription_id",)
    ) -> None:
        """Enqueue the ready rows of ``messages``, skipping those whose ``key`` is already queued."""
        ready = messages.filter(F.col("status") == READY)
        self._messages.append(ready.join(self._messages.read(), list(key), "left_anti"))

    def record_rejections(self, messages: DataFrame) -> None:
        """Record the rejection reasons for subscriptions in ``messages`` that have no queued message."""
        rejected = messages.filter(F.col("status") != READY)
        self._rejections.replace(
            rejected.join(self._messages.read(), "subscription_id", "left_anti")
        )

    def read(self) -> DataFrame:
        """Return one row per subscription with its ``status`` and either its message or its ``faults``."""
        messages = self._messages.read().withColumns(
            {"status": F.lit(READY), "attachment": F.lit(self._attachment)}
        )
        return self._rejections.read().unionByName(messages, allowMissingColumns=True)
