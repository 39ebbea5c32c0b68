"""Replay landed feeds to update a single table, for example after restoring a backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktill.operators import chat, crm, history, insights
from clicktill.operators.customers import backfill_phones_from_orders
from clicktill.operators.frames import union_by_name
from clicktill.operators.merge import merge_messages
from clicktill.operators.quarantine import filter_accepted
from clicktill.plans.receive import append_referrals, quarantine, filter_erased_items
from clicktill.schemas import (
    CHAT_PAYLOADS,
    CRM_PAYLOADS,
    CUSTOMERS,
    HISTORY_PAGES,
    INSIGHT_PAGES,
    MESSAGES,
)
from clicktill.sources.feeds import FeedFolders, read_feed
from clicktill.sources.scratch import truncate_lineage
from clicktill.sources.store import Store


def replay_messages(
    spark: SparkSession, chat_dir: str, history_dir: str, store_dir: str
) -> None:
    """Merge messages from the live and history feeds, deduplicating by earliest arrival."""
    live_messages = chat.chat_messages(
        chat.parse_chat(read_feed(spark, CHAT_PAYLOADS, chat_dir))
    )
    pages = read_feed(spark, HISTORY_PAGES, history_dir)
    messages = union_by_name(
        live_messages, history.history_messages(history.parse_history(pages))
    )
    merge_columns = (*MESSAGES.columns, "received_at", "arrival")
    messages = truncate_lineage(
        messages.select(*(name for name in messages.columns if name in merge_columns))
    )
    with Store(spark, store_dir).batch() as batch:
        batch.merge(MESSAGES, filter_erased_items(batch, messages), merge_messages)


def replay_referrals(spark: SparkSession, chat_dir: str, store_dir: str) -> None:
    """Append referrals from the chat feed, skipping deliveries that were already processed."""
    referrals = chat.extract_referrals(read_feed(spark, CHAT_PAYLOADS, chat_dir))
    with Store(spark, store_dir).batch() as batch:
        append_referrals(batch, filter_erased_items(batch, truncate_lineage(referrals)))


def replay_order_phones(spark: SparkSession, crm_dir: str, store_dir: str) -> DataFrame:
    """Backfill missing phone numbers from orders with a psid and return the updated customers."""
    orders = filter_accepted(crm.parse_orders(read_feed(spark, CRM_PAYLOADS, crm_dir)))
    with Store(spark, store_dir).batch() as batch:
        backfilled = backfill_phones_from_orders(
            batch.read(CUSTOMERS), filter_erased_items(batch, orders)
        )
        updated = batch.update(CUSTOMERS, backfilled)
    return updated.new


def validate_feeds(spark: SparkSession, feeds: FeedFolders, store_dir: str) -> None:
    """Quarantine invalid items from all four feeds without loading the valid ones."""
    crm_payloads = read_feed(spark, CRM_PAYLOADS, feeds.crm_dir)
    insight_pages = read_feed(spark, INSIGHT_PAGES, feeds.insights_dir)
    history_pages = read_feed(spark, HISTORY_PAGES, feeds.history_dir)
    rejects = union_by_name(
        chat.chat_rejects(
            chat.parse_chat(read_feed(spark, CHAT_PAYLOADS, feeds.chat_dir))
        ),
        crm.order_rejects(crm.parse_orders(crm_payloads)),
        crm.link_rejects(crm.parse_links(crm_payloads)),
        insights.insight_rejects(insights.parse_insights(insight_pages)),
        history.history_rejects(history.parse_history(history_pages)),
    )
    with Store(spark, store_dir).batch() as batch:
        quarantine(batch, rejects)
