"""Plans for delivering subscription reports to their recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessontally.date_range import DateRange, DateLike
from lessontally.jobs.delivery import DailyDelivery
from lessontally.operators.mail import (
    explode_addresses,
    validate_recipients,
    find_mail_setting_errors,
)
from lessontally.operators.rosters import attachment_texts, roster_report
from lessontally.plans import shared_sql as sql
from lessontally.scratch import new_temp_path
from lessontally.sources.tables import TableFolder


def _parse_addresses_sql(column: str) -> str:
    return f"""
        CASE WHEN {column} = '' THEN NULL
             WHEN try(json_type({column})) = 'ARRAY'
             THEN [if(json_type(item) = 'VARCHAR', json_extract_string(item, '$'), NULL)
                   FOR item IN json_extract({column}, '$[*]')]
             ELSE [{sql.strip_whitespace("item")} FOR item IN string_split({column}, ',')] END
    """


_VALID_SQL = r"'(?s).+@[^@]*\.[^@]*'"

_ADDRESSES_IN_FORCE_SQL = f"""(
    SELECT *, coalesce({_parse_addresses_sql("senders")}, [fallback_sender])[1] AS sender,
           [{sql.strip_whitespace("item")} FOR item IN string_split(fallback_recipients, ',')] AS fallback,
           coalesce({_parse_addresses_sql("recipients")}, [item FOR item IN fallback IF item <> ''], []) AS items
    FROM report_subscriptions
)"""


def expand_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each subscription's sender and recipient settings to one row per address."""
    return explode_addresses(TableFolder(spark, data_dir).read("report_subscriptions"))


EXPAND_ADDRESSES_SQL = f"""
    WITH lists AS (
        SELECT subscription_id, setting, {_parse_addresses_sql("typed")} AS items
        FROM report_subscriptions UNPIVOT (typed FOR setting IN (senders, recipients))
    )
    SELECT subscription_id, setting, unnest(range(len(items)))::INT AS item_no, unnest(items) AS address
    FROM lists
"""


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each recipient address and count its usage, so that fixes can be prioritized by impact."""
    return validate_recipients(
        TableFolder(spark, data_dir).read("report_subscriptions")
    )


VALIDATE_ADDRESSES_SQL = f"""
    SELECT address,
           CASE WHEN address = '' THEN 'empty'
                WHEN address NOT LIKE '%@%' THEN 'no_at'
                WHEN regexp_full_match(address, '@[^@]*') THEN 'no_local'
                WHEN regexp_matches(address, '@[^@.]*$') THEN 'no_dot' ELSE 'valid' END AS verdict,
           count(*) AS mentions, count(DISTINCT subscription_id) AS subscriptions
    FROM ({EXPAND_ADDRESSES_SQL}) WHERE setting = 'recipients' AND address IS NOT NULL
    GROUP BY address
"""


def mail_setting_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every error that blocks a subscription's email, so that clients can fix them all at once."""
    return find_mail_setting_errors(
        TableFolder(spark, data_dir).read("report_subscriptions")
    )


MAIL_SETTING_FAULTS_SQL = f"""
    WITH roles AS (
        SELECT subscription_id, 'sender' AS role, if(senders <> '', 'senders', 'fallback_sender') AS setting,
               if(sender <> '', [sender], []) AS checked
        FROM {_ADDRESSES_IN_FORCE_SQL}
        UNION ALL
        SELECT subscription_id, 'recipient', if(recipients <> '', 'recipients', 'fallback_recipients'), items
        FROM {_ADDRESSES_IN_FORCE_SQL}
    )
    SELECT subscription_id, role, 0 AS item_no, setting, 'missing' AS fault, NULL::VARCHAR AS address
    FROM roles WHERE len(checked) = 0
    UNION ALL
    SELECT subscription_id, role, item_no, setting, 'invalid', address
    FROM (SELECT *, unnest(range(len(checked)))::INT AS item_no, unnest(checked) AS address FROM roles)
    WHERE regexp_full_match(address, {_VALID_SQL}) IS NOT TRUE
"""


def delivery_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    day: DateLike = "2024-03-14",
    work_dir: str | None = None,
) -> DataFrame:
    """Run only the email step of the daily delivery and return each subscription's message or error status."""
    delivery = DailyDelivery(spark, work_dir or new_temp_path(spark, "delivery"), day)
    delivery.queue_mail(TableFolder(spark, data_dir).read("report_subscriptions"))
    return delivery.outbox.read().drop("faults", "recipients", "attachment_uri")


DELIVERY_OUTBOX_SQL = f"""
    WITH judged AS (
        SELECT *, {_VALID_SQL} AS valid,
               CASE WHEN coalesce(sender, '') = '' THEN 'missing_sender'
                    WHEN NOT regexp_full_match(sender, valid) THEN 'invalid_sender'
                    WHEN len(items) = 0 THEN 'missing_recipients'
                    WHEN len([item FOR item IN items IF regexp_full_match(item, valid)]) < len(items)
                    THEN 'invalid_recipient' ELSE 'ready' END AS status
        FROM {_ADDRESSES_IN_FORCE_SQL}
    )
    SELECT subscription_id, status, sender, array_to_string(items, ', ') AS mail_to,
           coalesce(mail_subject, 'Lesson Completion Report') AS subject,
           'Please find attached the lesson completion report.' AS body,
           'lesson_completion_report_2024-03-14_2024-03-14.csv' AS attachment
    FROM judged WHERE status = 'ready'
    UNION ALL BY NAME
    SELECT subscription_id, status FROM judged WHERE status <> 'ready'
"""


def subscription_attachments(
    spark: SparkSession, data_dir: str, *, day: DateLike = "2024-03-14"
) -> DataFrame:
    """Render each subscription's report for ``day`` as CSV text for an email attachment."""
    tables = TableFolder(spark, data_dir)
    completions = tables.completions(DateRange.ending(day))
    subscriptions = tables.read("report_subscriptions")
    reports = roster_report(
        subscriptions, tables.read("report_rosters"), tables.learners(), completions
    )
    return attachment_texts(subscriptions, reports)


SUBSCRIPTION_ATTACHMENTS_SQL = f"""
    WITH records AS (
        SELECT subscription_id, user_name, {sql.CSV_NAME} || ',' || count(*) || ',2024-03-14' AS record
        FROM {sql.ROSTER_ACTIVITY} WHERE completion_date = '2024-03-14' GROUP BY subscription_id, user_name
    )
    SELECT subscription_id, count(record) AS report_rows,
           concat({sql.CSV_HEADER}, chr(10), string_agg(record || chr(10), '' ORDER BY user_name)) AS csv_text
    FROM report_subscriptions LEFT JOIN records USING (subscription_id)
    GROUP BY subscription_id
"""


def subscription_daily_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    day: DateLike = "2024-03-14",
    work_dir: str | None = None,
    storage_root: str | None = None,
) -> DataFrame:
    """Save, upload and email each subscription's report for ``day``, and return the status of each step."""
    tables = TableFolder(spark, data_dir)
    output_dir = work_dir or new_temp_path(spark, "delivery")
    delivery = DailyDelivery(spark, output_dir, day)
    delivery.run(
        tables.read("report_subscriptions"),
        tables.read("report_rosters"),
        tables.learners(),
        tables.completions(),
        storage_root or f"{output_dir}/storage",
    )
    return delivery.summary()
