"""Aggregate messages, by far the largest table, to one row per contact before any join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.functions.times import local_date
from clicktill.operators.ranking import first_per_key
from clicktill.period import Period

PREVIEW_LENGTH = 50


def filter_inbound(messages: DataFrame) -> DataFrame:
    """Return the messages sent by customers."""
    return messages.where(F.col("direction") == "in")


def filter_inbound_with_sender_and_time(messages: DataFrame) -> DataFrame:
    """Return inbound messages with a non-null sender and timestamp."""
    return filter_inbound(messages).where(
        F.col("psid").isNotNull() & F.col("sent_at").isNotNull()
    )


def sent_time_sort_key() -> Column:
    """Return a sort key ordering messages by ascending ``sent_at`` (nulls last), then by id."""
    return F.struct(F.col("sent_at").isNull(), "sent_at", "message_id")


def first_inbound(messages: DataFrame) -> DataFrame:
    """Return the timestamp of each contact's first inbound message across all history."""
    return (
        filter_inbound_with_sender_and_time(messages)
        .groupBy("psid")
        .agg(F.min("sent_at").alias("first_inbound_at"))
    )


def first_message(messages: DataFrame, length: int = PREVIEW_LENGTH) -> DataFrame:
    """Return a preview of each psid's earliest message, for display in reports."""
    previews = messages.withColumn("first_message", F.substring("body", 1, length))
    return first_per_key(previews, ["psid"], sent_time_sort_key(), ["first_message"])


def active_contacts(messages: DataFrame, period: Period) -> DataFrame:
    """Return psids with an inbound message in the period, flagging first-time senders ``is_new``.

    Messages without a psid are grouped into a single row with a null psid.
    """
    inbound_to_date = filter_inbound(messages).where(period.has_not_ended("sent_at"))
    activity_ranges = inbound_to_date.groupBy("psid").agg(
        F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at")
    )
    return activity_ranges.where(period.contains("last_at")).select(
        "psid", period.contains("first_at").alias("is_new")
    )


def contact_days(messages: DataFrame, tz: str) -> DataFrame:
    """Return distinct (``day``, ``psid``) pairs in time zone ``tz``, including null psids."""
    timestamped = messages.where(F.col("sent_at").isNotNull())
    return timestamped.select(local_date("sent_at", tz).alias("day"), "psid").distinct()
