"""Detect first-time contacts in the chat stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.phones import extract_mobile_number
from clicktill.operators.chat import chat_messages, parse_chat
from clicktill.operators.frames import union_by_name
from clicktill.operators.messages import sent_time_sort_key, filter_inbound
from clicktill.schemas import CHAT_PAYLOADS, Table
from clicktill.sources.feeds import stream_feed
from clicktill.sources.scratch import truncate_lineage
from clicktill.sources.store import Batch, Store
from clicktill.streaming.dedupe import (
    KNOWN_MESSAGES,
    get_first_deliveries,
    with_first_delivery_changes,
)
from clicktill.streaming.runner import CATCH_UP, StreamOptions, run_stream

KNOWN_CONTACTS = Table("known_contacts", {"psid": "string"}, key=("psid",))

FRESH_MESSAGES = Table(
    "fresh_messages",
    {
        "message_id": "string",
        "psid": "string",
        "page_id": "string",
        "platform": "string",
        "direction": "string",
        "sent_at": "timestamp",
        "phone": "string",
    },
    key=("message_id",),
    lineage=("arrival",),
    dated_by="sent_at",
)

NEW_CONTACTS = Table(
    "new_contacts",
    {
        "psid": "string",
        "first_inbound_at": "timestamp",
        "page_id": "string",
        "platform": "string",
        "inbound_messages": "bigint",
        "phone": "string",
    },
    key=("psid",),
    dated_by="first_inbound_at",
)


def track_new_contacts(
    spark: SparkSession,
    chat_dir: str,
    store_dir: str,
    view_dir: str,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain new contacts and the first phone number each sent in ``view_dir`` and return them.

    A contact is new if they had no inbound message in ``store_dir`` when the view was bootstrapped.
    """
    view = Store(spark, view_dir)
    with view.batch() as batch:
        if not batch.has_table(KNOWN_CONTACTS):
            stored = Store(spark, store_dir).tables().messages
            batch.append(
                KNOWN_CONTACTS, filter_inbound(stored).select("psid").distinct()
            )
            batch.append(KNOWN_MESSAGES, stored)
    payloads = stream_feed(spark, CHAT_PAYLOADS, chat_dir, pace.max_files)
    messages = chat_messages(parse_chat(payloads)).withColumn(
        "phone", extract_mobile_number("body")
    )
    messages = messages.select(*FRESH_MESSAGES.columns, "arrival")
    messages = with_first_delivery_changes(messages, batch.folders(KNOWN_MESSAGES))
    run_stream(messages, view, NEW_CONTACTS.name, _apply_micro_batch, pace)
    return read_new_contacts(view)


def read_new_contacts(view: Store) -> DataFrame:
    """Return the new contacts that have at least one inbound message.

    A psid is left with an empty row if deduplication reassigns its only message to another psid.
    """
    return view.read(NEW_CONTACTS).where(F.col("inbound_messages") > 0)


def _apply_micro_batch(batch: Batch, rows: DataFrame) -> None:
    changed = union_by_name(
        *batch.apply(FRESH_MESSAGES, get_first_deliveries(truncate_lineage(rows)))
    )
    senders = filter_inbound(changed).select("psid")
    known_senders = batch.matching(KNOWN_CONTACTS, senders)
    new_senders = truncate_lineage(
        senders.distinct().join(known_senders, "psid", "left_anti")
    )
    inbound_messages = filter_inbound(
        batch.matching(FRESH_MESSAGES, new_senders, ["psid"])
    )
    first_message_fields = F.struct(
        F.col("sent_at").alias("first_inbound_at"), "page_id", "platform"
    )
    phone_arrival = F.when(F.col("phone").isNotNull(), F.col("arrival"))
    # Union in the psids so that a contact with no remaining messages is still updated.
    contacts = (
        union_by_name(inbound_messages, new_senders)
        .groupBy("psid")
        .agg(
            F.min_by(first_message_fields, sent_time_sort_key()).alias("opener"),
            F.count("message_id").alias("inbound_messages"),
            F.min_by("phone", phone_arrival).alias("phone"),
        )
    )
    batch.update(NEW_CONTACTS, contacts.select("*", "opener.*"))
