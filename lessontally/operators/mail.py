"""Parse subscription email settings, validate addresses and compose messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontally.functions.addresses import (
    address_list,
    address_verdict,
    split_comma_separated,
    is_valid_address,
)

READY = "ready"

# Subject and body of the report email.
DEFAULT_SUBJECT = "Lesson Completion Report"
BODY = "Please find attached the lesson completion report."


def explode_addresses(
    subscriptions: DataFrame, setting_columns: Sequence[str] = ("senders", "recipients")
) -> DataFrame:
    """Explode ``setting_columns`` to one row per unvalidated address, preserving order and duplicates."""
    unpivoted = subscriptions.unpivot(
        "subscription_id", list(setting_columns), "setting", "text"
    )
    exploded_addresses = F.posexplode(address_list(F.col("text"))).alias(
        "item_no", "address"
    )
    return unpivoted.select("subscription_id", "setting", exploded_addresses)


def validate_recipients(subscriptions: DataFrame) -> DataFrame:
    """Return each distinct recipient address with its validation result and usage counts."""
    return (
        explode_addresses(subscriptions, ["recipients"])
        .filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct("subscription_id").alias("subscriptions"),
        )
        .withColumn("verdict", address_verdict(F.col("address")))
        .select("address", "verdict", "mentions", "subscriptions")
    )


def compose_mail(subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription with either a ``ready`` message or its validation errors (``faults``).

    On failure, ``status`` reports the first error. Only the first sender is used, and any invalid recipient
    blocks the whole message. Fallback settings apply when the primary ones are null or empty. Mailers
    should send to ``recipients``; ``mail_to`` is the same list formatted for the To header.
    """
    senders = F.coalesce(address_list(F.col("senders")), F.array("fallback_sender"))
    fallback_recipients = split_comma_separated(
        F.col("fallback_recipients"), drop_empty=True
    )
    addresses = F.struct(
        F.get(senders, 0).alias("sender"),
        F.coalesce(
            address_list(F.col("recipients")), fallback_recipients, F.array()
        ).alias("recipients"),
        _effective_setting_name("senders", "fallback_sender").alias("sender_setting"),
        _effective_setting_name("recipients", "fallback_recipients").alias(
            "recipient_setting"
        ),
    )
    # The inline generator blocks predicate pushdown, so filters on status do not re-parse the settings.
    parsed = subscriptions.select(
        "subscription_id", "mail_subject", F.inline(F.array(addresses))
    )
    non_empty_sender = F.filter(F.array("sender"), lambda sender: sender != "")
    errors = F.concat(
        _address_errors("sender", non_empty_sender),
        _address_errors("recipient", F.col("recipients")),
    )
    status = F.coalesce(error_status(F.get("faults", 0)), F.lit(READY))
    message_columns = {
        "sender": F.col("sender"),
        "recipients": F.col("recipients"),
        "mail_to": F.array_join("recipients", ", "),
        "subject": F.coalesce("mail_subject", F.lit(DEFAULT_SUBJECT)),
        "body": F.lit(BODY),
    }
    return parsed.withColumn("faults", errors).select(
        "subscription_id",
        status.alias("status"),
        "faults",
        *(
            F.when(F.array_size("faults") == 0, value).alias(name)
            for name, value in message_columns.items()
        ),
    )


def find_mail_setting_errors(subscriptions: DataFrame) -> DataFrame:
    """Return one row per error that blocks a subscription's email, with ``role`` set to sender or recipient.

    ``fault`` is either ``missing``, or ``invalid`` with the offending ``address``. ``setting`` names the
    source column, and ``item_no`` is the zero-based index in that role's address list.
    """
    return compose_mail(subscriptions).select("subscription_id", F.inline("faults"))


def error_status(error: Column) -> Column:
    """Map a ``faults`` element from ``compose_mail`` to a status such as ``invalid_sender``."""
    status = F.concat(error["fault"], F.lit("_"), error["role"])
    return F.when(status == "missing_recipient", "missing_recipients").otherwise(status)


def _effective_setting_name(primary: str, fallback: str) -> Column:
    return F.when(F.col(primary) != "", primary).otherwise(fallback)


def _address_errors(role: str, addresses: Column) -> Column:
    def build_error(kind: str, index: Column, address: Column) -> Column:
        setting = F.col(f"{role}_setting")
        fields = {
            "role": F.lit(role),
            "item_no": index,
            "setting": setting,
            "fault": F.lit(kind),
            "address": address,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    candidate_errors = F.transform(
        addresses, lambda address, index: build_error("invalid", index, address)
    )
    invalid_errors = F.filter(
        candidate_errors, lambda error: ~is_valid_address(error["address"])
    )
    missing_errors = F.array(
        build_error("missing", F.lit(0), F.lit(None).cast("string"))
    )
    return F.when(F.array_size(addresses) == 0, missing_errors).otherwise(
        invalid_errors
    )
