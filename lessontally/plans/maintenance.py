"""Incremental maintenance of source table replicas.

Each plan seeds its replicas in ``work_dir`` on the first run and only updates them on later runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessontally.jobs.erasure import TABLES_WITH_USERS, UserErasure
from lessontally.jobs.replicas import CompletionReplica, LearnerReplica
from lessontally.plans import shared_sql as sql
from lessontally.scratch import new_temp_path
from lessontally.sources.tables import TableFolder


def merge_completion_feed(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the deduplicated completions and return each row with its merge action."""
    tables = TableFolder(spark, data_dir)
    replica = CompletionReplica(spark, work_dir or new_temp_path(spark, "replica"))
    if not replica.is_seeded():
        replica.seed(tables.completions())
    replica.merge(tables.read("completion_feed"))
    return replica.read()


MERGE_COMPLETION_FEED_SQL = f"""
    WITH target AS (
        SELECT user_id, lesson_id, completion_date, max(completion_id) AS stored_id
        FROM lesson_completions GROUP BY ALL
    ), sent AS (
        SELECT user_id, lesson_id, completion_date, max(completion_id) AS sent_id
        FROM {sql.VALID_FEED} WHERE completion_id IS NOT NULL GROUP BY ALL
    )
    SELECT greatest(stored_id, sent_id) AS completion_id, user_id, lesson_id, completion_date,
           CASE WHEN stored_id IS NULL THEN 'inserted'
                WHEN sent_id > stored_id THEN 'updated' ELSE 'kept' END AS action
    FROM target FULL JOIN sent USING (user_id, lesson_id, completion_date)
"""


def merge_learner_changes(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Apply the full change log to the learner replica and return the updated table."""
    tables = TableFolder(spark, data_dir)
    replica = LearnerReplica(spark, work_dir or new_temp_path(spark, "replica"))
    if not replica.is_seeded():
        replica.seed(tables.learners())
    replica.merge(tables.read("learner_changes"))
    return replica.read()


MERGE_LEARNER_CHANGES_SQL = f"SELECT * FROM {sql.CURRENT_LEARNERS}"


def erase_deleted_users(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Erase users deleted at the source from the stored tables and return a per-table summary."""
    tables = TableFolder(spark, data_dir)
    erasure = UserErasure(spark, work_dir or new_temp_path(spark, "erasure"))
    if not erasure.is_seeded():
        erasure.seed(tables)
    remaining = erasure.erase(tables.read("learner_changes"))
    return erasure.summary(remaining)


ERASE_DELETED_USERS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(deleted) AS rows_erased, count(DISTINCT deleted) AS users_erased,
           count(*) - rows_erased AS rows_left, count(DISTINCT user_id) - users_erased AS users_left
    FROM {table} LEFT JOIN (
        SELECT user_id AS deleted FROM learner_changes
        GROUP BY user_id HAVING last(change_kind ORDER BY changed_at, change_id) = 'delete'
    ) ON user_id = deleted
    """ for table in TABLES_WITH_USERS)
