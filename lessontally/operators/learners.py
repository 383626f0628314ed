"""Snapshot and change data capture (CDC) operations for the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessontally.functions.text import is_active
from lessontally.operators.completions import user_days
from lessontally.operators.skew import with_lag_and_lead
from lessontally.schemas import BOOLEAN, LEARNERS_SCHEMA, LONG, UTC_TIME, columns

DELETE = "delete"

# A user record plus the metadata of the change that produced it. Deleted users are kept as
# tombstones so that an older, late-arriving change cannot restore them.
LEARNER_VERSIONS_SCHEMA = columns(
    *LEARNERS_SCHEMA, deleted=BOOLEAN, changed_at=UTC_TIME, last_change_id=LONG
)


def active_learners(learners: DataFrame) -> DataFrame:
    """Return the id and name of reportable users: active users with a non-null name."""
    is_reportable = is_active(F.col("active_status")) & F.col("user_name").isNotNull()
    return learners.filter(is_reportable).select("user_id", "user_name")


def snapshot_to_versions(learners: DataFrame) -> DataFrame:
    """Convert the ``learners`` snapshot to baseline versions that sort before any logged change."""
    return learners.withColumns(
        {
            "deleted": F.lit(False),
            "changed_at": F.lit(None).cast(UTC_TIME),
            "last_change_id": F.lit(None).cast(LONG),
        }
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert each change log record to a user version."""
    metadata_columns = {
        "deleted": F.col("change_kind") == DELETE,
        "last_change_id": F.col("change_id"),
    }
    return changes.withColumns(metadata_columns).select(*LEARNER_VERSIONS_SCHEMA.names)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each user's latest version by timestamp, then change id, regardless of row order or duplicates."""
    version = F.struct(
        "changed_at", "last_change_id", "deleted", "user_name", "active_status"
    )
    return (
        versions.groupBy("user_id")
        .agg(F.max(version).alias("newest"))
        .select("user_id", "newest.*")
    )


def deleted_users(changes: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each user whose latest change is a delete."""
    return (
        newest_versions(changes_to_versions(changes))
        .filter("deleted")
        .select("user_id")
    )


def versions_to_snapshot(versions: DataFrame) -> DataFrame:
    """Convert ``versions`` to a user snapshot, dropping tombstones and keeping ``last_change_id``."""
    return versions.filter(~F.col("deleted")).select(
        *LEARNERS_SCHEMA.names, "last_change_id"
    )


def status_periods(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's ``active``, ``inactive`` and ``deleted`` periods.

    ``valid_to`` is exclusive, and null for the current period. Timestamp ties are resolved by the
    highest change id. Each user's history is partitioned by hour to mitigate skew.
    """
    state = (
        F.when(F.col("change_kind") == DELETE, "deleted")
        .when(is_active(F.col("active_status")), "active")
        .otherwise("inactive")
    )
    states = changes.groupBy("user_id", F.col("changed_at").alias("valid_from")).agg(
        F.max_by(state, "change_id").alias("state")
    )
    epoch_hour = F.unix_date(F.col("valid_from").cast("date")) * 24 + F.hour(
        "valid_from"
    )
    window_kwargs = {"key": "user_id", "order": ["valid_from"], "block": epoch_hour}
    transitions = (
        with_lag_and_lead(states, "state", **window_kwargs)
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .select(*states.columns)
    )
    periods = with_lag_and_lead(transitions, "valid_from", **window_kwargs)
    return periods.select(
        "user_id", "valid_from", F.col("next").alias("valid_to"), "state"
    )


def activity_while_active(
    learners: DataFrame, changes: DataFrame, completions: DataFrame
) -> DataFrame:
    """Return ``lessons`` per user and day where the user was active as of the end of that day.

    Days before a user's first change use that change's ``previous_status``; users with no changes use
    their current status. ``active_now`` indicates whether today's report would also include the user.
    """
    order_columns = ["changed_at", "change_id"]
    daily_statuses = changes.groupBy(
        "user_id", F.col("changed_at").cast("date").alias("completion_date")
    ).agg(
        F.min(
            F.struct(
                *order_columns, is_active(F.col("previous_status")).alias("active")
            )
        ).alias("opening"),
        F.max(
            F.struct(*order_columns, is_active(F.col("active_status")).alias("active"))
        ).alias("closing"),
    )
    # Union activity and statuses into one timeline (at most two rows per user and day) to avoid a range join.
    timeline = user_days(completions).unionByName(
        daily_statuses, allowMissingColumns=True
    )
    user_window = Window.partitionBy("user_id")
    logged_active = F.coalesce(
        F.max("closing").over(user_window.orderBy("completion_date"))["active"],
        F.min("opening").over(user_window)["active"],
    )
    current_statuses = learners.select(
        "user_id", is_active(F.col("active_status")).alias("active_now")
    )
    return (
        timeline.withColumn("logged_active", logged_active)
        .filter(F.col("lessons").isNotNull())
        .join(current_statuses, "user_id", "left")
        .fillna({"active_now": False})
        .filter(F.coalesce("logged_active", "active_now"))
        .select("user_id", "completion_date", "lessons", "active_now")
    )
