"""Parse paginated conversation history into conversations, customers and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.functions.arrival import arrival_key
from clicktill.functions.text import is_non_empty
from clicktill.functions.times import parse_timestamp
from clicktill.operators.frames import with_computed
from clicktill.operators.pages import explode_page_items
from clicktill.operators.quarantine import filter_accepted, to_quarantine_rows
from clicktill.schemas import HISTORY_PAGES


def parse_history(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per conversation snapshot, with its nested ``messages``.

    The customer is the first participant whose id differs from ``page_id``.
    """
    non_page_participants = F.filter(
        "conversation.participants.data",
        lambda participant: ~participant["id"].eqNullSafe(F.col("page_id")),
    )
    timestamped_messages = F.transform(
        "conversation.messages.data",
        lambda message: F.struct(
            message.alias("message"),
            parse_timestamp(message["created_time"]).alias("sent_at"),
        ),
    )
    reject_reason = F.when(
        F.col("broken_page").isNotNull(), "page is not readable"
    ).when(F.col("conversation.id").isNull(), "conversation has no id")
    raw = F.coalesce("broken_page", F.to_json("conversation"))
    items = explode_page_items(pages, "conversation_pos", "conversation")
    return with_computed(items, customer=F.get(non_page_participants, 0)).select(
        "payload_id",
        "conversation_pos",
        "received_at",
        "page_id",
        "platform",
        F.col("conversation.id").alias("conversation_id"),
        F.col("customer.id").alias("psid"),
        "customer.name",
        "conversation.message_count",
        timestamped_messages.alias("messages"),
        reject_reason.alias("fault"),
        F.when(reject_reason.isNotNull(), raw).alias("raw"),
    )


def history_threads(items: DataFrame) -> DataFrame:
    """Return one row per conversation snapshot, with the time range of its nested messages."""
    return filter_accepted(items).select(
        "payload_id",
        "conversation_pos",
        "conversation_id",
        "psid",
        "page_id",
        "platform",
        F.array_min("messages.sent_at").alias("first_message_at"),
        F.array_max("messages.sent_at").alias("last_message_at"),
        "message_count",
        "received_at",
        arrival_key(HISTORY_PAGES, "conversation_pos"),
    )


def history_customers(items: DataFrame) -> DataFrame:
    """Return one customer row per conversation snapshot that has a psid."""
    return (
        filter_accepted(items)
        .where(is_non_empty("psid"))
        .select(
            "psid",
            "platform",
            "page_id",
            "name",
            "received_at",
            arrival_key(HISTORY_PAGES, "conversation_pos"),
        )
    )


def history_messages(items: DataFrame) -> DataFrame:
    """Return one row per message per snapshot, using the customer's psid for both directions."""
    return filter_accepted(_explode_messages(items))


def history_rejects(items: DataFrame) -> DataFrame:
    """Return quarantine rows for corrupt pages, conversations with no id and invalid messages."""
    return to_quarantine_rows(items, HISTORY_PAGES, "conversation_pos").unionByName(
        to_quarantine_rows(
            _explode_messages(items), HISTORY_PAGES, "conversation_pos", "message_pos"
        )
    )


def _explode_messages(items: DataFrame) -> DataFrame:
    exploded = filter_accepted(items).select(
        "*", F.posexplode("messages").alias("message_pos", "timed")
    )
    message = F.col("timed.message")
    reject_reason = F.when(message["id"].isNull(), "message has no id").when(
        message["created_time"].isNotNull() & F.col("timed.sent_at").isNull(),
        "message time is not ISO 8601",
    )
    return exploded.select(
        "payload_id",
        "conversation_pos",
        "message_pos",
        message["id"].alias("message_id"),
        "conversation_id",
        "psid",
        "page_id",
        "platform",
        F.when(message["from"]["id"] == F.col("page_id"), "out")
        .otherwise("in")
        .alias("direction"),
        message["message"].alias("body"),
        "timed.sent_at",
        "received_at",
        arrival_key(HISTORY_PAGES, "conversation_pos", "message_pos"),
        reject_reason.alias("fault"),
        F.when(reject_reason.isNotNull(), F.to_json(message)).alias("raw"),
    )
