"""Inbox health reports: message ingestion completeness and response times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.functions.numbers import coalesce_zero, percent
from clicktill.functions.times import local_date, to_micros, micros_between
from clicktill.operators.frames import union_by_name
from clicktill.operators.ranking import first_per_key
from clicktill.operators.sequences import as_of_join, with_previous
from clicktill.operators.skew import lookup_join
from clicktill.period import BUSINESS_TZ
from clicktill.sources.scratch import truncate_lineage, materialize_scratch_table

_MICROS_PER_SECOND = to_micros(timedelta(seconds=1))
_BACKLOG_WINDOW = timedelta(minutes=1)


def webhook_outages(
    payloads: DataFrame, gap_threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find arrival gaps longer than ``gap_threshold`` and count payloads in the minute after each.

    Ad ids that are sent while the receiver is down cannot be fetched later.
    """
    # An outage cannot fit inside a bucket of width `gap_threshold`, so only each bucket's first
    # and last timestamps are needed.
    buckets = payloads.groupBy(_time_bucket("received_at", gap_threshold)).agg(
        F.min("received_at").alias("gap_end"), F.max("received_at").alias("last_at")
    )
    gap_micros = micros_between("gap_start", "gap_end")
    end_bucket = _time_bucket("gap_end", _BACKLOG_WINDOW)
    backlog_buckets = (
        with_previous(truncate_lineage(buckets), [], ["slot"], "last_at", "gap_start")
        .where(gap_micros > to_micros(gap_threshold))
        .select(
            "gap_start",
            "gap_end",
            F.explode(F.array(end_bucket, end_bucket + 1)).alias("slot"),
        )
    )
    arrivals = payloads.select(
        "payload_id", "received_at", _time_bucket("received_at", _BACKLOG_WINDOW)
    )
    delay_micros = micros_between("gap_end", "received_at")
    return (
        lookup_join(arrivals, materialize_scratch_table(backlog_buckets), "slot")
        .where((delay_micros >= 0) & (delay_micros < to_micros(_BACKLOG_WINDOW)))
        .groupBy(
            "gap_start",
            "gap_end",
            F.floor(gap_micros / _MICROS_PER_SECOND).alias("gap_seconds"),
        )
        .agg(F.count("*").alias("backlog_payloads"))
    )


def missed_messages(
    history_df: DataFrame,
    stored_df: DataFrame,
    live_df: DataFrame,
    tz: str = BUSINESS_TZ,
) -> DataFrame:
    """Count history messages missing from both the store and live feed, per page and local day."""
    page_day = F.struct("page_id", local_date("sent_at", tz).alias("day"))
    all_messages = union_by_name(
        history_df.select("message_id", page_day.alias("place"), "arrival"),
        stored_df.select("message_id"),
        live_df.select("message_id"),
    )
    return (
        all_messages.groupBy("message_id")
        .agg(
            F.min_by("place", "arrival").alias("place"),
            F.every(F.col("arrival").isNotNull()).alias("is_missed"),
        )
        .where(F.col("place").isNotNull())
        .groupBy("place.page_id", "place.day")
        .agg(
            F.count("*").alias("history_messages"),
            F.count_if("is_missed").alias("missed"),
        )
        .withColumn("missed_pct", percent("missed", "history_messages"))
    )


def thread_completeness(threads: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile each conversation's reported message count with its stored message count."""
    message_counts = (
        messages.where(F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .count()
    )
    known_threads = threads.select(
        "conversation_id", "message_count", F.lit(True).alias("has_thread")
    )
    stored_count = coalesce_zero("count")
    reported_count = F.col("message_count")
    status = (
        F.when(F.col("has_thread").isNull(), "no_thread")
        .when(reported_count.isNull(), "unknown")
        .when(stored_count < reported_count, "short")
        .when(stored_count > reported_count, "stale")
        .otherwise("complete")
    )
    return known_threads.join(message_counts, "conversation_id", "full").select(
        "conversation_id",
        reported_count.alias("reported_messages"),
        stored_count.alias("stored_messages"),
        status.alias("status"),
    )


def reply_times(live_df: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Compute customer wait counts and response times per page and local day.

    Inbound messages answered by the same reply count as one wait, measured from the earliest.
    """
    is_reply = F.col("direction") == "out"
    contact_id = (
        F.when(is_reply, F.col("recipient_id"))
        .otherwise(F.col("psid"))
        .alias("contact")
    )
    keyed_df = live_df.withColumn("chat", F.struct("page_id", contact_id))
    deduped_df = first_per_key(
        keyed_df, ["message_id"], "arrival", ["chat", "direction", "sent_at"]
    )
    messages = deduped_df.where(F.col("chat.contact").isNotNull())
    replies = (
        messages.where(is_reply)
        .select("chat", F.col("sent_at").alias("replied_at"))
        .distinct()
    )
    wait_intervals = (
        as_of_join(
            messages.where(~is_reply),
            replies,
            "chat",
            "sent_at",
            "replied_at",
            "forward",
        )
        .groupBy("chat", "replied_at")
        .agg(F.min("sent_at").alias("asked_at"))
    )
    wait_micros = micros_between("asked_at", "replied_at")
    return wait_intervals.groupBy(
        "chat.page_id", local_date("asked_at", tz).alias("day")
    ).agg(
        F.count("*").alias("waits"),
        F.count("replied_at").alias("answered"),
        (F.avg(wait_micros) / _MICROS_PER_SECOND).alias("mean_seconds"),
        (F.max(wait_micros) / _MICROS_PER_SECOND).alias("max_seconds"),
    )


def _time_bucket(timestamp_col: str, width: timedelta) -> Column:
    return F.floor(F.unix_micros(timestamp_col) / to_micros(width)).alias("slot")
