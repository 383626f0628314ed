"""Daily report delivery: write a file, upload it and queue an email for each subscription."""

from __future__ import annotations

import math
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally import layout
from lessontally.date_range import DateRange, DateLike
from lessontally.operators.mail import compose_mail
from lessontally.operators.rosters import roster_report
from lessontally.schemas import LONG, TEXT, columns
from lessontally.scratch import materialize, scratch_scope
from lessontally.session import parallelize_file_writes
from lessontally.sinks.joined_files import concatenate_files
from lessontally.sinks.outbox import Outbox
from lessontally.sinks.report_csv import write_report_file
from lessontally.sinks.subscription_files import (
    RECEIPTS_SCHEMA,
    save_subscription_files,
    upload_files,
)
from lessontally.sinks.tables import AppendOnlyTable
from lessontally.storage import StoragePath

UPLOADS = columns(
    subscription_id=LONG,
    attempt=LONG,
    upload_status=TEXT,
    bucket_name=TEXT,
    object_key=TEXT,
    upload_error=TEXT,
)

PUBLISHED = "published"
UPLOAD_FAILED = "failed"


class DailyDelivery:
    """Deliver the reports for ``report_day`` on the following day.

    Files and the outbox are stored under ``work_dir``. Uploads go to
    ``<storage_root>/<bucket>/<prefix>/<upload day>/<subscription id>/<file name>``; use the root
    ``s3a://`` to target S3 buckets. The id is part of the key because teams can share a bucket
    and a prefix, and would otherwise overwrite each other's report.

    Progress is checkpointed to ``saved`` and ``uploads`` in batches of about ``files_per_step`` files, so an
    interruption loses at most one batch. A rerun skips saved files, retries failed uploads and queues email
    for subscriptions whose settings have been fixed. Reports with more than ``rows_per_task`` rows are
    written and uploaded by multiple tasks; all others use a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        report_day: DateLike,
        *,
        files_per_step: int = 100_000,
        rows_per_task: int = 2_000_000,
    ) -> None:
        self._spark = spark
        self._files_per_step = files_per_step
        self._is_large = F.col("report_rows") > rows_per_task
        self._window = DateRange.ending(report_day)
        self._upload_day = self._window.end + timedelta(days=1)
        self._file_name = layout.file_name(self._window)
        self._saved_files = StoragePath(spark, work_dir) / "reports"
        self.saved = AppendOnlyTable(
            spark, f"{work_dir}/delivered/{self._window.end}/saved", RECEIPTS_SCHEMA
        )
        self.uploads = AppendOnlyTable(
            spark, f"{work_dir}/delivered/{self._window.end}/uploads", UPLOADS
        )
        self.outbox = Outbox(spark, work_dir, self._upload_day, self._file_name)

    def run(
        self,
        subscriptions: DataFrame,
        rosters: DataFrame,
        learners: DataFrame,
        completions: DataFrame,
        storage_root: str,
    ) -> None:
        """Save and upload pending report files, then queue the emails that reference them."""
        with scratch_scope(self._spark), parallelize_file_writes(self._spark):
            files_df = subscriptions.select(
                "subscription_id", self._attachment_uri().alias("attachment_uri")
            )
            pending_df, num_batches = self._in_steps(
                files_df.join(self.saved.read(), "subscription_id", "left_anti")
            )
            if num_batches:
                reports_df = roster_report(
                    pending_df,
                    rosters,
                    learners,
                    completions.filter(self._window.covers()),
                )
                self._save(pending_df, reports_df, num_batches)
            self._upload(self._targets(subscriptions, storage_root))
        self.queue_mail(subscriptions)

    def queue_mail(self, subscriptions: DataFrame) -> None:
        """Queue one email per subscription with valid mail settings and record rejection reasons for the rest."""
        mail_df = compose_mail(subscriptions).withColumn(
            "attachment_uri", self._attachment_uri()
        )
        self.outbox.queue(mail_df)
        self.outbox.record_rejections(mail_df)

    def summary(self) -> DataFrame:
        """Return the report size, latest upload status and mail status for each subscription."""
        mail_df = self.outbox.read().select(
            "subscription_id",
            F.col("status").alias("mail_status"),
            "mail_to",
            "attachment",
        )
        latest = F.max_by(
            F.struct("upload_status", "bucket_name", "object_key"), "attempt"
        ).alias("last")
        uploads_df = (
            self.uploads.read()
            .groupBy("subscription_id")
            .agg(latest)
            .select("subscription_id", "last.*")
        )
        return (
            self.saved.read()
            .join(uploads_df, "subscription_id", "left")
            .join(mail_df, "subscription_id", "left")
        )

    def _in_steps(self, pending_df: DataFrame) -> tuple[DataFrame, int]:
        """Return a materialized snapshot of the pending rows and the number of batches required."""
        pending_df = materialize(pending_df, "due-files")
        return pending_df, math.ceil(pending_df.count() / self._files_per_step)

    def _save(
        self, pending_df: DataFrame, reports_df: DataFrame, num_batches: int
    ) -> None:
        reports_df = materialize(
            reports_df.withColumn("step", _subscription_hash_bucket(num_batches)),
            "due-reports",
            partition_by="step",
        )
        agg_exprs = F.count("*").alias("report_rows"), F.sum("lessons_completed").alias(
            "lessons"
        )
        large_df = (
            reports_df.groupBy("step", "subscription_id")
            .agg(*agg_exprs)
            .filter(self._is_large)
        )
        large_df = materialize(
            large_df.withColumn("attachment_uri", self._attachment_uri()),
            "large-reports",
        )
        for row in large_df.collect():
            report_filter = (F.col("step") == row.step) & (
                F.col("subscription_id") == row.subscription_id
            )
            write_report_file(reports_df.filter(report_filter), row.attachment_uri)
            self.saved.append(large_df.filter(report_filter))

        pending_df, reports_df = (
            df.join(large_df, "subscription_id", "left_anti")
            for df in (pending_df, reports_df)
        )
        for batch_id in range(num_batches):
            batch_dfs = pending_df.filter(
                _subscription_hash_bucket(num_batches) == batch_id
            ), reports_df.filter(F.col("step") == batch_id)
            self.saved.append(save_subscription_files(*batch_dfs))

    def _upload(self, targets_df: DataFrame) -> None:
        history_df = self.uploads.read()
        attempt = F.lit(history_df.agg(F.zeroifnull(F.max("attempt")) + 1).first()[0])
        status = F.coalesce(
            "obstacle",
            F.when(F.col("upload_error").isNull(), PUBLISHED).otherwise(UPLOAD_FAILED),
        )

        def log_uploads(results_df: DataFrame) -> None:
            self.uploads.append(
                results_df.withColumns({"attempt": attempt, "upload_status": status})
            )

        unpublished_df = targets_df.join(
            history_df.filter(F.col("upload_status") == PUBLISHED),
            "subscription_id",
            "left_anti",
        )
        pending_df, num_batches = self._in_steps(
            unpublished_df.join(self.saved.read(), "subscription_id")
        )
        is_multipart = self._is_large & F.col("obstacle").isNull()
        for row in pending_df.filter(is_multipart).collect():
            error = F.lit(self._upload_in_parts(row.attachment_uri, row.upload_uri))
            log_uploads(
                pending_df.filter(
                    F.col("subscription_id") == row.subscription_id
                ).withColumn("upload_error", error)
            )
        for batch_id in range(num_batches):
            log_uploads(
                upload_files(
                    pending_df.filter(
                        ~is_multipart
                        & (_subscription_hash_bucket(num_batches) == batch_id)
                    )
                )
            )

    def _upload_in_parts(self, source_uri: str, target_uri: str) -> str | None:
        try:
            concatenate_files(
                [StoragePath(self._spark, source_uri)],
                StoragePath(self._spark, target_uri),
            )
        except (Py4JJavaError, PySparkException) as error:
            return str(error)
        return None

    def _targets(self, subscriptions: DataFrame, storage_root: str) -> DataFrame:
        """Resolve each subscription's upload destination, or set ``obstacle`` to the validation error."""
        if not storage_root.endswith("://"):
            storage_root = StoragePath(self._spark, storage_root).qualified() + "/"
        key = layout.object_key_column(
            F.col("key_prefix"), F.lit(self._upload_day), self._own_file()
        )
        key_parts = F.array_remove(F.split(key, "/"), "")
        bucket = F.col("bucket_name")
        # These settings are client-supplied, so guard against path traversal outside the bucket.
        validation_error = (
            F.when(bucket.isNull() | (bucket == ""), "no_bucket")
            .when(~bucket.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]*\z"), "bad_bucket")
            .when(F.array_contains(key_parts, ".."), "bad_prefix")
        )
        return (
            subscriptions.select(
                "subscription_id",
                bucket,
                "key_prefix",
                validation_error.alias("obstacle"),
            )
            .withColumn(
                "object_key",
                F.when(F.col("obstacle").isNull(), F.array_join(key_parts, "/")),
            )
            .withColumn(
                "upload_uri",
                F.concat(F.lit(storage_root), bucket, F.lit("/"), "object_key"),
            )
            .withColumn("attachment_uri", self._attachment_uri())
        )

    def _own_file(self) -> Column:
        return F.concat(
            F.col("subscription_id").cast("string"), F.lit(f"/{self._file_name}")
        )

    def _attachment_uri(self) -> Column:
        return F.concat(F.lit(f"{self._saved_files.qualified()}/"), self._own_file())


def _subscription_hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("subscription_id"), F.lit(num_buckets))
