"""Tests for email address settings and the outbox. All addresses are synthetic."""

import itertools
import json

from pyspark.sql import functions as F

from lessontally.functions.addresses import address_list, address_verdict
from lessontally.functions.text import WHITE_SPACE
from lessontally.operators.mail import compose_mail, find_mail_setting_errors
from lessontally.schemas import SUBSCRIPTIONS_SCHEMA, TEXT, columns
from lessontally.sinks.outbox import Outbox, read_message_stream
from lessontally.streaming.job import start_foreach_batch, await_queries
from tests.awkward_tables import ADDRESS_LISTS
from tests.support import make_df, march, collect_sorted_rows


def apply_column_function(spark, function, texts):
    df = make_df(spark, columns(text=TEXT), [(text,) for text in texts])
    return dict(df.select("text", function(F.col("text"))).collect())


def reference_parse_addresses(setting):
    if not setting:
        return None
    try:
        parsed = json.loads(setting, parse_constant=int)
    except ValueError:
        parsed = None
    if isinstance(parsed, list):
        return [item if isinstance(item, str) else None for item in parsed]
    return [item.strip(WHITE_SPACE) for item in setting.split(",")]


def test_address_list_matches_strict_json_parser(spark):
    tokens = [*"[]{},:\"'\\10 \t\xa0", '"a"', "NaN", "null", ""]
    fragments = [
        "".join(combination) for combination in itertools.product(tokens, repeat=3)
    ]
    texts = {
        *ADDRESS_LISTS,
        *fragments,
        *(f"[{text}]" for text in fragments),
        *(f'["a"]{text}' for text in fragments),
    }
    assert apply_column_function(spark, address_list, texts) == {
        text: reference_parse_addresses(text) for text in texts
    }


def test_address_validation_splits_on_last_at_sign(spark):
    addresses_by_status = {
        "valid": ["x@y.z", "x@.", "@@y.z", "x y@z.z", "\n@y.z"],
        "empty": ["", None],
        "no_at": ["x.y", " "],
        "no_local": ["@y.z", "@"],
        "no_dot": ["x@y", "x@", "x.y@z", "x@y.z@z"],
    }
    expected = {
        address: status
        for status, addresses in addresses_by_status.items()
        for address in addresses
    }
    assert apply_column_function(spark, address_verdict, expected) == expected


def test_fallbacks_apply_only_to_unset_settings(spark):
    subscriptions = [
        (1, "", None, "old@example.com", " a@example.com, ,a@example.com,"),
        (2, "[]", "a@example.com", "old@example.com"),
        (3, "new@example.com, broken", "[]", None, "a@example.com"),
        (4, "new@example.com", "a@example.com,", None, "a@example.com"),
        (5, "broken, new@example.com", "broken"),
    ]
    mail_df = compose_mail(make_df(spark, SUBSCRIPTIONS_SCHEMA, subscriptions))
    assert collect_sorted_rows(
        mail_df.select("subscription_id", "status", "sender", "mail_to")
    ) == [
        (1, "ready", "old@example.com", "a@example.com, a@example.com"),
        (2, "missing_sender", None, None),
        (3, "missing_recipients", None, None),
        (4, "invalid_recipient", None, None),
        (5, "invalid_sender", None, None),
    ]


def test_reports_every_error_with_setting_and_position(spark, tmp_path):
    subscriptions = [
        (1, "s@example.com, unchecked", "r@example.com"),
        (2, None, ""),
        (3, "[]", "[]", "unused@example.com", "unused@example.com"),
        (4, "", None, " s@host", "a, ,r@example.com,a"),
        (5, ",s@example.com", '["r@example.com", 7, ""]'),
    ]
    subscriptions_df = make_df(spark, SUBSCRIPTIONS_SCHEMA, subscriptions)
    assert collect_sorted_rows(find_mail_setting_errors(subscriptions_df)) == [
        (2, "recipient", 0, "fallback_recipients", "missing", None),
        (2, "sender", 0, "fallback_sender", "missing", None),
        (3, "recipient", 0, "recipients", "missing", None),
        (3, "sender", 0, "senders", "missing", None),
        (4, "recipient", 0, "fallback_recipients", "invalid", "a"),
        (4, "recipient", 2, "fallback_recipients", "invalid", "a"),
        (4, "sender", 0, "fallback_sender", "invalid", " s@host"),
        (5, "recipient", 1, "recipients", "invalid", None),
        (5, "recipient", 2, "recipients", "invalid", ""),
        (5, "sender", 0, "senders", "missing", None),
    ]
    outbox = Outbox(spark, str(tmp_path), march(15), "report.csv")
    outbox.record_rejections(compose_mail(subscriptions_df))
    assert collect_sorted_rows(
        outbox.read().select("subscription_id", F.inline("faults"))
    ) == collect_sorted_rows(find_mail_setting_errors(subscriptions_df))


def test_rerun_keeps_queued_mail_and_queues_corrected_mail(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path), march(15), "report.csv")
    initial_recipients = ["a@example.com", "b@example.com", "typo", "typo"]
    updated_recipients = ["new@example.com", "typo", "c@example.com", ""]
    for recipients in (initial_recipients, updated_recipients):
        subscriptions = [
            (subscription_id, "from@example.com", recipient)
            for subscription_id, recipient in enumerate(recipients)
        ]
        mail_df = compose_mail(
            make_df(spark, SUBSCRIPTIONS_SCHEMA, subscriptions)
        ).withColumn("attachment_uri", F.lit("x"))
        outbox.queue(mail_df)
        outbox.record_rejections(mail_df)
    assert collect_sorted_rows(
        outbox.read().select("subscription_id", "status", "mail_to")
    ) == [
        (0, "ready", "a@example.com"),
        (1, "ready", "b@example.com"),
        (2, "ready", "c@example.com"),
        (3, "missing_recipients", None),
    ]


def test_outbox_stream_emits_each_message_once(spark, tmp_path):
    subscriptions_df = make_df(
        spark, SUBSCRIPTIONS_SCHEMA, [(1, "from@example.com", "to@example.com")]
    )
    mail_df = compose_mail(subscriptions_df).withColumn("attachment_uri", F.lit("x"))
    received = []
    for day in (15, 15, 16):
        Outbox(spark, str(tmp_path), march(day), "report.csv").queue(mail_df)
        messages_df = read_message_stream(spark, str(tmp_path)).select(
            "mail_to", "attachment", "run_day"
        )
        await_queries(
            start_foreach_batch(
                messages_df,
                lambda batch_df, _: received.extend(batch_df.collect()),
                f"{tmp_path}/read",
            )
        )
    assert received == [
        ("to@example.com", "report.csv", march(day)) for day in (15, 16)
    ]
