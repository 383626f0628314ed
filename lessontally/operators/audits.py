"""Audits that explain which records the report excludes or merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontally.functions.conditions import sum_where
from lessontally.functions.text import is_active, strip
from lessontally.operators.completions import user_days, compute_user_totals
from lessontally.operators.learners import DELETE, active_learners


def daily_funnel(learners: DataFrame, completions: DataFrame) -> DataFrame:
    """Break down each day's source rows into unknown-user, inactive-user, duplicate and counted rows."""
    users = learners.select(
        "user_id", "user_name", is_active(F.col("active_status")).alias("active")
    )
    active = F.col("active")
    records = F.col("records")
    lessons = F.col("lessons")
    return (
        user_days(completions)
        .join(users, "user_id", "left")
        .groupBy("completion_date")
        .agg(
            F.sum(records).alias("source_rows"),
            sum_where(active.isNull(), records).alias("unknown_rows"),
            sum_where(~active, records).alias("inactive_rows"),
            sum_where(active, records - lessons).alias("repeat_rows"),
            sum_where(active, lessons).alias("counted"),
            F.count_distinct(F.when(active, F.col("user_name"))).alias("report_rows"),
        )
    )


def find_name_collisions(learners: DataFrame, completions: DataFrame) -> DataFrame:
    """Find report rows that merge users sharing a name, with the top user by lessons (lowest id on a tie)."""
    top_user = F.min(F.struct((-F.col("lessons")).alias("rank"), "user_id"))
    return (
        user_days(completions)
        .join(active_learners(learners), "user_id")
        .groupBy("user_name", "completion_date")
        .agg(
            F.count("*").alias("users"),
            F.sum("lessons").alias("lessons"),
            top_user["user_id"].alias("top_user_id"),
            F.max("lessons").alias("top_user_lessons"),
        )
        .filter(F.col("users") > 1)
    )


def unknown_users(
    learners: DataFrame, changes: DataFrame, completions: DataFrame
) -> DataFrame:
    """Find users with completions but no row in ``learners``, with ``deleted_on`` if a delete was logged."""
    deletions = (
        changes.filter(F.col("change_kind") == DELETE)
        .groupBy("user_id")
        .agg(F.max("changed_at").cast("date").alias("deleted_on"))
    )
    return (
        compute_user_totals(completions)
        .join(learners, "user_id", "left_anti")
        .join(deletions, "user_id", "left")
    )


def audit_status_values(learners: DataFrame, completions: DataFrame) -> DataFrame:
    """Count users and completions per raw status value, and show how the report treats each value.

    The verdict is ``counted``, ``padded`` (would be counted if whitespace were trimmed) or ``excluded``.
    """
    status = F.col("active_status")
    verdict = (
        F.when(is_active(status), "counted")
        .when(is_active(strip(status)), "padded")
        .otherwise("excluded")
    )
    return (
        learners.join(compute_user_totals(completions), "user_id", "left")
        .groupBy(status)
        .agg(
            F.count("*").alias("users"),
            F.sum(F.zeroifnull("completions")).alias("completions"),
        )
        .select(status, verdict.alias("verdict"), "users", "completions")
    )


def audit_roster_entries(
    subscriptions: DataFrame, rosters: DataFrame, learners: DataFrame
) -> DataFrame:
    """Count blank, duplicate, unknown, inactive and active roster entries per subscription.

    Includes subscriptions without a roster and rosters that are no longer ``subscribed``.
    """
    users = learners.select(
        "user_id", is_active(F.col("active_status")).alias("active")
    )
    has_user_id = F.col("user_id").isNotNull()
    active = F.col("active")
    entry_count = F.col("count")
    roster_counts = (
        rosters.groupBy("subscription_id", "user_id")
        .count()
        .join(users, "user_id", "left")
        .groupBy("subscription_id")
        .agg(
            F.sum(entry_count).alias("entries"),
            sum_where(~has_user_id, entry_count).alias("blank_entries"),
            sum_where(has_user_id, entry_count - 1).alias("repeated_entries"),
            F.count_if(has_user_id & active.isNull()).alias("unknown_users"),
            F.count_if(~active).alias("inactive_users"),
            F.count_if(active).alias("active_users"),
        )
    )
    subscribed = subscriptions.select(
        "subscription_id", F.lit(True).alias("subscribed")
    )
    return (
        subscribed.join(roster_counts, "subscription_id", "full")
        .fillna(0)
        .fillna(False)
    )


def find_unrostered_activity(
    subscriptions: DataFrame,
    rosters: DataFrame,
    learners: DataFrame,
    completions: DataFrame,
) -> DataFrame:
    """Find active users with completions who are on no current roster and so appear in no client report."""
    rostered_users = (
        rosters.join(subscriptions, "subscription_id", "left_semi")
        .select("user_id")
        .distinct()
    )
    unrostered_users = active_learners(learners).join(
        rostered_users, "user_id", "left_anti"
    )
    return unrostered_users.join(compute_user_totals(completions), "user_id").drop(
        "source_rows"
    )
