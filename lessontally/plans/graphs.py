"""Graph queries over lessons, subscriptions and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessontally.operators import links
from lessontally.plans import shared_sql as sql
from lessontally.sources.tables import TableFolder


def lesson_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lessons by PageRank over learners' lesson-to-lesson transitions."""
    return links.lesson_centrality(TableFolder(spark, data_dir).completions())


def subscription_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscriptions into connected components by shared users. Totals are additive across groups."""
    return links.overlapping_subscriptions(
        TableFolder(spark, data_dir).read("report_rosters")
    )


SUBSCRIPTION_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT one.subscription_id AS reached, other.subscription_id AS neighbour
        FROM report_rosters one JOIN report_rosters other USING (user_id)
    ), paths AS (
        SELECT subscription_id, subscription_id AS reached FROM report_rosters
        UNION
        SELECT subscription_id, neighbour FROM paths JOIN links USING (reached)
    ), labels AS (
        SELECT subscription_id, min(reached) AS group_id FROM paths GROUP BY subscription_id
    )
    SELECT DISTINCT subscription_id, group_id,
           count(DISTINCT subscription_id) OVER (PARTITION BY group_id) AS group_subscriptions,
           count(DISTINCT user_id) OVER (PARTITION BY group_id) AS group_users
    FROM labels JOIN report_rosters USING (subscription_id)
"""


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate accounts by matching on name, roster, lesson and completion date."""
    tables = TableFolder(spark, data_dir)
    return links.find_duplicate_accounts(
        tables.learners(), tables.read("report_rosters"), tables.completions()
    )


DUPLICATE_ACCOUNT_GROUPS_SQL = f"""
    WITH RECURSIVE activity AS (
        FROM learners JOIN {sql.MEMBERS} USING (user_id) JOIN {sql.DISTINCT_COMPLETIONS} USING (user_id)
    ), links AS (
        SELECT DISTINCT one.user_id AS reached, other.user_id AS neighbour
        FROM activity one JOIN activity other USING (user_name, subscription_id, lesson_id, completion_date)
        WHERE one.user_id <> other.user_id
    ), paths AS (
        SELECT reached AS user_id, reached FROM links
        UNION
        SELECT user_id, neighbour FROM paths JOIN links USING (reached)
    )
    SELECT user_id, user_name, min(reached) AS person_id, count(*) AS accounts
    FROM paths JOIN learners USING (user_id) GROUP BY user_id, user_name
"""
