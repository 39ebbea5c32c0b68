"""Backfill conversation ids on live messages and refresh conversation statistics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.functions.numbers import coalesce_zero, sum_columns
from clicktill.operators.frames import union_by_name
from clicktill.operators.messages import sent_time_sort_key
from clicktill.operators.ranking import first_per_key
from clicktill.operators.skew import lookup_join
from clicktill.sources.scratch import materialize_scratch_table

LOOKBACK_DAYS = 7


def filter_unthreaded(messages: DataFrame) -> DataFrame:
    """Return the messages that have no conversation id."""
    return messages.where(F.col("conversation_id").isNull())


def pending_psids(
    messages: DataFrame, as_of: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return psids with a recent unthreaded message. The lookback filter is pushed down."""
    recent = messages.where(F.col("sent_at") >= as_of - timedelta(days=lookback_days))
    return filter_unthreaded(recent).select("psid").dropna().distinct()


def pending_contacts(
    messages: DataFrame, as_of: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the :func:`pending_psids`, each with its all-time count of unthreaded messages."""
    counts = (
        filter_unthreaded(messages)
        .groupBy("psid")
        .agg(F.count("*").alias("missing_messages"))
    )
    return counts.join(pending_psids(messages, as_of, lookback_days), "psid")


def resolve_conversations(pending: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add each psid's conversation, taking the first match in the configured page order.

    ``asked`` distinguishes a psid with no match on any page from one not yet looked up.
    """
    priority = F.struct(
        "page_rank",
        F.col("result_pos").isNull(),
        "result_pos",
        "conversation_id",
        "page_id",
    )
    best_matches = lookups.groupBy("psid").agg(
        F.min(F.when(F.col("conversation_id").isNotNull(), priority)).alias("best"),
        F.lit(True).alias("asked"),
    )
    return pending.join(best_matches, "psid", "left").select(
        *pending.columns,
        "best.conversation_id",
        "best.page_id",
        F.col("asked").isNotNull().alias("asked"),
    )


def fill_conversation_ids(messages: DataFrame) -> DataFrame:
    """Fill null conversation ids from the psid's ``found`` id, if any, regardless of message age."""
    is_filled = F.col("conversation_id").isNull() & F.col("found").isNotNull()
    updates = {
        "conversation_id": F.coalesce("conversation_id", "found"),
        "filled": is_filled,
    }
    return messages.withColumns(updates).drop("found")


def compute_thread_updates(
    threads: DataFrame, messages: DataFrame, customers: DataFrame, created_at: datetime
) -> DataFrame:
    """Return the changed and new conversations to upsert, based on the stored messages.

    Time ranges only widen and counts only increase, because history may be truncated. An unknown
    conversation id is added, stamped with ``created_at``, if it has a message from a customer.
    ``is_new_contact`` flags the conversation that contains its psid's first inbound message.
    """
    time_range_aggs = F.min("earliest").alias("earliest"), F.max("latest").alias(
        "latest"
    )
    first_inbound_agg = F.min(
        F.when(F.col("direction") == "in", sent_time_sort_key())
    ).alias("opener")
    participant_stats = materialize_scratch_table(
        messages.withColumns(dict.fromkeys(("earliest", "latest"), F.col("sent_at")))
        .groupBy("conversation_id", "psid")
        .agg(*time_range_aggs, F.count("*").alias("messages"), first_inbound_agg)
    )
    inbound_senders = participant_stats.dropna(subset=["psid", "opener"])
    customer_pages = customers.select("psid", "page_id", "platform")
    new_threads = first_per_key(
        lookup_join(
            inbound_senders.dropna(subset="conversation_id"), customer_pages, "psid"
        ),
        ["conversation_id"],
        "opener",
        customer_pages.columns,
    ).join(threads, "conversation_id", "left_anti")
    first_threads = first_per_key(
        inbound_senders, ["psid"], "opener", ["conversation_id", "opener"]
    )
    thread_stats = participant_stats.groupBy("conversation_id").agg(
        *time_range_aggs, *sum_columns("messages")
    )
    updates = {
        "first_message_at": F.least("first_message_at", "earliest"),
        "last_message_at": F.greatest("last_message_at", "latest"),
        "message_count": F.greatest(
            coalesce_zero("message_count"), coalesce_zero("messages")
        ).cast("int"),
        "is_new_contact": F.col("opener").isNotNull(),
    }
    unchanged_flags = F.array(
        *(value.eqNullSafe(F.col(name)) for name, value in updates.items())
    )
    return (
        union_by_name(threads, new_threads.withColumn("created_at", F.lit(created_at)))
        .join(thread_stats, "conversation_id", "left")
        .join(first_threads, ["conversation_id", "psid"], "left")
        .where(~F.array_min(unchanged_flags))
        .withColumns(updates)
        .select(*threads.columns)
    )
