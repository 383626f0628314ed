"""Persisted daily sketches for estimating distinct active users over any date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lessontally.date_range import DateRange
from lessontally.operators.learners import active_learners
from lessontally.operators.sketches import build_daily_user_sketches
from lessontally.schemas import DATE, LONG, columns
from lessontally.scratch import materialize, scratch_scope
from lessontally.sinks.tables import DATE_COLUMN, SnapshotTable

DAILY_SKETCHES_SCHEMA = columns(
    completion_date=DATE, users=BinaryType(), fingerprint=LONG
)


class UserSketches:
    """A table with one row per day, holding the user sketch and a fingerprint of its inputs."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self.table = SnapshotTable(
            spark, f"{work_dir}/daily_users", DAILY_SKETCHES_SCHEMA
        )

    def refresh(
        self, learners: DataFrame, completions: DataFrame, window: DateRange
    ) -> list[date]:
        """Rebuild the sketches for days in ``window`` whose inputs changed, and return those days.

        Sketches count only currently active users, so any change to that set invalidates every day.
        """
        (users_hash,) = (
            active_learners(learners).agg(F.bit_xor(F.xxhash64("user_id"))).first()
        )
        records_hash = F.bit_xor(F.xxhash64("completion_id", "user_id"))
        fingerprint = F.xxhash64(F.count("*"), records_hash, F.lit(users_hash)).alias(
            "fingerprint"
        )
        with scratch_scope(self.table.spark):
            current = materialize(
                completions.filter(window.covers())
                .groupBy(DATE_COLUMN)
                .agg(fingerprint),
                "fingerprints",
            )
            existing_sketches = self.table.read()
            previous = existing_sketches.filter(window.covers()).select(
                *current.columns
            )
            changed_days = sorted(
                {day for day, _ in set(current.collect()) ^ set(previous.collect())}
            )
            if changed_days:
                is_changed = F.col(DATE_COLUMN).isin(changed_days)
                sketches = build_daily_user_sketches(
                    learners, completions.filter(is_changed)
                ).join(current, DATE_COLUMN, "right")
                self.table.replace(
                    existing_sketches.filter(~is_changed).unionByName(
                        sketches.filter(is_changed)
                    )
                )
        return changed_days
