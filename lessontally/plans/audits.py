"""Data quality audits of the report's inputs and results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lessontally.date_range import DateRange, DateLike
from lessontally.operators import audits, feed
from lessontally.plans import shared_sql as sql
from lessontally.sources.tables import TableFolder


def report_funnel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily source row counts with report totals, counting the rows dropped at each step."""
    tables = TableFolder(spark, data_dir)
    return audits.daily_funnel(tables.learners(), tables.completions())


REPORT_FUNNEL_AUDIT_SQL = """
    SELECT completion_date, count(*) AS source_rows,
           count(*) FILTER (active IS NULL) AS unknown_rows, count(*) FILTER (NOT active) AS inactive_rows,
           count(*) FILTER (active) - count(DISTINCT (user_id, lesson_id)) FILTER (active) AS repeat_rows,
           count(DISTINCT (user_id, lesson_id)) FILTER (active) AS counted,
           count(DISTINCT user_name) FILTER (active) AS report_rows
    FROM lesson_completions
    LEFT JOIN (SELECT *, lower(active_status) = 'active' AS active FROM learners) USING (user_id)
    GROUP BY completion_date
"""


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows that combine multiple users with the same name, and the top contributor to each."""
    tables = TableFolder(spark, data_dir)
    return audits.find_name_collisions(tables.learners(), tables.completions())


NAMESAKE_COLLISIONS_SQL = f"""
    WITH days AS (
        SELECT user_name, completion_date, user_id, count(DISTINCT lesson_id) AS own
        FROM lesson_completions JOIN {sql.ACTIVE} USING (user_id) GROUP BY ALL
    )
    SELECT user_name, completion_date, count(*) AS users, sum(own)::BIGINT AS lessons,
           first(user_id ORDER BY own DESC, user_id) AS top_user_id, max(own) AS top_user_lessons
    FROM days GROUP BY ALL HAVING users > 1
"""


def orphan_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completions for ids missing from the user table, with the deletion date if one was logged."""
    tables = TableFolder(spark, data_dir)
    return audits.unknown_users(
        tables.learners(), tables.read("learner_changes"), tables.completions()
    )


ORPHAN_COMPLETIONS_SQL = """
    SELECT user_id, count(*) AS source_rows, count(DISTINCT (lesson_id, completion_date)) AS completions,
           min(completion_date) AS first_date, max(completion_date) AS last_date,
           (SELECT max(changed_at)::DATE FROM learner_changes
            WHERE user_id = orphans.user_id AND change_kind = 'delete') AS deleted_on
    FROM lesson_completions orphans ANTI JOIN learners USING (user_id)
    GROUP BY user_id
"""


def status_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw status value with its classification and its user and completion counts."""
    tables = TableFolder(spark, data_dir)
    return audits.audit_status_values(tables.learners(), tables.completions())


STATUS_VALUE_AUDIT_SQL = f"""
    SELECT active_status,
           CASE WHEN lower(active_status) = 'active' THEN 'counted'
                WHEN lower({sql.strip_whitespace("active_status")}) = 'active' THEN 'padded'
                ELSE 'excluded' END AS verdict,
           count(DISTINCT user_id) AS users, count(lesson_id) AS completions
    FROM learners LEFT JOIN {sql.DISTINCT_COMPLETIONS} USING (user_id)
    GROUP BY active_status
"""


def reconcile_feed_with_source(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-03-11",
    end: DateLike = "2024-03-31",
) -> DataFrame:
    """Find and classify discrepancies between the completion feed and the source table."""
    tables = TableFolder(spark, data_dir)
    return feed.discrepancies(
        tables.completions(), tables.read("completion_feed"), DateRange(start, end)
    )


RECONCILE_FEED_WITH_SOURCE_SQL = """
    SELECT completion_id,
           CASE WHEN count(message_id) = 0 THEN 'missing_in_feed'
                WHEN count(source.user_id) = 0 THEN 'missing_in_source'
                WHEN bool_or(sent.user_id IS DISTINCT FROM source.user_id
                             OR sent.lesson_id IS DISTINCT FROM source.lesson_id
                             OR sent.completion_date IS DISTINCT FROM source.completion_date)
                THEN 'differs' END AS finding,
           count(DISTINCT message_id) AS messages
    FROM lesson_completions source FULL JOIN completion_feed sent USING (completion_id)
    WHERE completion_id IS NOT NULL
    GROUP BY 1
    HAVING finding IS NOT NULL
       AND bool_or(source.completion_date BETWEEN '2024-03-11' AND '2024-03-31'
                   OR sent.completion_date BETWEEN '2024-03-11' AND '2024-03-31')
"""


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's arrival lag distribution, which shows how long to wait for late-arriving data."""
    return feed.lag_histogram(TableFolder(spark, data_dir).read("completion_feed"))


ARRIVAL_LAG_PROFILE_SQL = f"""
    WITH lags AS (
        SELECT (min(received_at)::DATE - completion_date)::INT AS lag_days
        FROM {sql.VALID_FEED} GROUP BY user_id, lesson_id, completion_date
    )
    SELECT DISTINCT lag_days, count(*) OVER (PARTITION BY lag_days) AS completions,
           cume_dist() OVER (ORDER BY lag_days) AS cumulative_share
    FROM lags
"""


def restate_late_days(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-03-11",
    end: DateLike = "2024-04-07",
) -> DataFrame:
    """Compute corrections to the nightly reports for completions that arrived after the midnight cutoff."""
    tables = TableFolder(spark, data_dir)
    messages = tables.read("completion_feed").filter(DateRange(start, end).covers())
    return feed.late_corrections(tables.learners(), messages)


RESTATE_LATE_DAYS_SQL = f"""
    SELECT user_name, completion_date,
           count(DISTINCT (user_id, lesson_id)) FILTER (received_at < completion_date + 1) AS reported,
           count(DISTINCT (user_id, lesson_id)) AS corrected
    FROM {sql.VALID_FEED} JOIN {sql.ACTIVE} USING (user_id)
    WHERE completion_date BETWEEN '2024-03-11' AND '2024-04-07'
    GROUP BY ALL HAVING corrected > reported
"""


def roster_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subscription's roster entries by category to help diagnose short or empty reports."""
    tables = TableFolder(spark, data_dir)
    subscriptions = tables.read("report_subscriptions")
    rosters = tables.read("report_rosters")
    return audits.audit_roster_entries(subscriptions, rosters, tables.learners())


ROSTER_HEALTH_SQL = """
    SELECT subscription_id, count(subscribed) > 0 AS subscribed, count(entry) AS entries,
           count(entry) - count(user_id) AS blank_entries,
           count(user_id) - count(DISTINCT user_id) AS repeated_entries,
           count(DISTINCT user_id) FILTER (active_status IS NULL) AS unknown_users,
           count(DISTINCT user_id) FILTER (lower(active_status) <> 'active') AS inactive_users,
           count(DISTINCT user_id) FILTER (lower(active_status) = 'active') AS active_users
    FROM (SELECT subscription_id, true AS subscribed FROM report_subscriptions)
    FULL JOIN (SELECT *, true AS entry FROM report_rosters) USING (subscription_id)
    LEFT JOIN learners USING (user_id)
    GROUP BY 1
"""


def unreported_learners(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Find active learners whose completions go unreported because they are on no current subscription's roster.

    All completion dates are included unless ``start`` or ``end`` is given.
    """
    tables = TableFolder(spark, data_dir)
    subscriptions = tables.read("report_subscriptions")
    rosters = tables.read("report_rosters")
    completions = tables.completions(
        DateRange(start or date.min, end or date.max) if start or end else None
    )
    return audits.find_unrostered_activity(
        subscriptions, rosters, tables.learners(), completions
    )


UNREPORTED_LEARNERS_SQL = f"""
    SELECT user_id, user_name, count(*) AS completions,
           min(completion_date) AS first_date, max(completion_date) AS last_date
    FROM {sql.DISTINCT_COMPLETIONS} JOIN {sql.ACTIVE} USING (user_id)
    WHERE user_id NOT IN (SELECT user_id FROM {sql.MEMBERS} JOIN report_subscriptions USING (subscription_id))
    GROUP BY ALL
"""
