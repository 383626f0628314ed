"""Graph analysis of lesson transitions, overlapping subscriptions and duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontally.functions.conditions import sum_where
from lessontally.operators.completions import latest_records
from lessontally.operators.graph import (
    connected_components,
    page_rank,
    build_shared_key_edges,
)
from lessontally.operators.rosters import members
from lessontally.operators.skew import with_lag_and_lead
from lessontally.scratch import materialize
from lessontally.session import limit_partition_size

# Each user's daily records are split into blocks of 2^23 consecutive completion ids. The remaining
# 41 bits of the id form the block number, which can be packed into one long along with the date.
_ID_BLOCK_BITS = 23

_NAME_MATCH_KEY = ["user_name", "lesson_id", "completion_date"]


def lesson_steps(completions: DataFrame) -> DataFrame:
    """Count users' transitions from lesson ``source`` to lesson ``target`` as the edge ``weight``.

    Records are ordered by date and completion id. A user's first record has a null ``source``.
    """
    date_bits = F.shiftleft(
        F.unix_date("completion_date").cast("bigint"), 64 - _ID_BLOCK_BITS
    )
    block_id = date_bits.bitwiseOR(
        F.shiftrightunsigned("completion_id", _ID_BLOCK_BITS)
    )
    order_columns = ["completion_date", "completion_id"]
    return (
        with_lag_and_lead(
            completions, "lesson_id", key="user_id", order=order_columns, block=block_id
        )
        .groupBy(F.col("previous").alias("source"), F.col("lesson_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def lesson_centrality(
    completions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each lesson's PageRank ``score`` and weighted in-degree (``moves_in``) in the transition graph."""
    with limit_partition_size(completions):
        transitions = materialize(
            lesson_steps(latest_records(completions)), "lesson-steps"
        )
    is_lesson_change = F.col("source") != F.col("target")
    nodes = transitions.groupBy(F.col("target").alias("node")).agg(
        sum_where(is_lesson_change, F.col("weight")).alias("moves_in")
    )
    ranked = page_rank(nodes, transitions.filter(is_lesson_change), iterations, damping)
    return ranked.withColumnRenamed("node", "lesson_id")


def overlapping_subscriptions(rosters: DataFrame) -> DataFrame:
    """Group subscriptions that share users, directly or transitively, into connected components."""
    memberships = members(rosters)
    components = connected_components(
        build_shared_key_edges(memberships, ["user_id"], "subscription_id")
    )
    # A user's subscriptions are all in one component, so count the user once, under the lowest subscription id.
    min_subscription_ids = memberships.groupBy("user_id").agg(
        F.min("subscription_id").alias("subscription_id")
    )
    subscriptions = (
        rosters.select("subscription_id")
        .unionByName(min_subscription_ids, allowMissingColumns=True)
        .groupBy("subscription_id")
        .agg(F.count("user_id").alias("users"))
        .join(components, F.col("subscription_id") == F.col("node"), "left")
        .select(
            "subscription_id",
            "users",
            F.coalesce("component", "subscription_id").alias("group_id"),
        )
    )
    group_sizes = subscriptions.groupBy("group_id").agg(
        F.count("*").alias("group_subscriptions"), F.sum("users").alias("group_users")
    )
    return subscriptions.join(
        materialize(group_sizes, "group-sizes"), "group_id"
    ).select("subscription_id", "group_id", "group_subscriptions", "group_users")


def find_duplicate_accounts(
    learners: DataFrame, rosters: DataFrame, completions: DataFrame
) -> DataFrame:
    """Group likely duplicate accounts, using the lowest user id in each group as ``person_id``.

    Two accounts are linked if they have the same name, share a roster, and completed the same
    lesson on the same day. Completions are only compared for users with duplicate names within a roster.
    """
    user_names = learners.select("user_id", "user_name")
    candidates = _find_duplicate_roster_names(
        members(rosters).join(user_names, "user_id")
    )
    shared_completions = materialize(
        _find_shared_completions(candidates, completions), "evidence"
    )
    edges = build_shared_key_edges(
        shared_completions, ["subscription_id", *_NAME_MATCH_KEY], "user_id"
    )
    components = connected_components(edges).toDF("user_id", "person_id")
    group_sizes = materialize(
        components.groupBy("person_id").agg(F.count("*").alias("accounts")),
        "group-sizes",
    )
    return (
        components.join(group_sizes, "person_id")
        .join(user_names, "user_id")
        .select("user_id", "user_name", "person_id", "accounts")
    )


def _find_duplicate_roster_names(memberships: DataFrame) -> DataFrame:
    """Return the roster entries whose name occurs more than once on the same roster."""
    key_columns = ["subscription_id", "user_name"]
    duplicate_names = materialize(
        memberships.groupBy(*key_columns).count().filter(F.col("count") > 1),
        "shared-names",
    )
    return materialize(
        memberships.join(duplicate_names, key_columns, "left_semi"), "namesakes"
    )


def _find_shared_completions(
    candidates: DataFrame, completions: DataFrame
) -> DataFrame:
    """Return completions shared by accounts with the same name, expanded to each roster where they could match.

    In each group, the account on the most rosters is only checked against the other accounts' rosters.
    This avoids join fan-out from an account that is on every roster and completes every lesson.
    """
    roster_counts = materialize(
        candidates.groupBy("user_id", "user_name").count(), "roster-counts"
    )
    candidate_completions = completions.join(roster_counts, "user_id")
    match_groups = candidate_completions.groupBy(*_NAME_MATCH_KEY).agg(
        F.max_by("user_id", "count").alias("most_listed"),
        (F.min("user_id") < F.max("user_id")).alias("is_shared"),
    )
    return (
        candidate_completions.join(
            materialize(match_groups.filter("is_shared"), "shared-completions"),
            _NAME_MATCH_KEY,
        )
        .filter(F.col("user_id") != F.col("most_listed"))
        .select("user_id", "most_listed", *_NAME_MATCH_KEY)
        .join(candidates.drop("user_name"), "user_id")
        .withColumn("user_id", F.explode(F.array("user_id", "most_listed")))
        .join(candidates, ["subscription_id", "user_id"], "left_semi")
    )
