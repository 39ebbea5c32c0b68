"""Streaming job queries. Each processes all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.numbers import coalesce_zero
from clicktill.queries.inputs import (
    get_feed_folders,
    get_source_path,
    read_stored_tables,
    read_store_table,
    create_working_store,
)
from clicktill.schemas import CUSTOMERS, MESSAGES, ORDERS, REFERRALS, SPEND
from clicktill.sources.scratch import new_scratch_path
from clicktill.streaming import archive, receiver
from clicktill.streaming.click_matches import track_click_matches
from clicktill.streaming.daily_kpis import track_daily_kpis
from clicktill.streaming.dedupe import track_unique_messages
from clicktill.streaming.last_touch import track_last_touch
from clicktill.streaming.new_contacts import track_new_contacts
from clicktill.streaming.revenue import track_revenue_by_ad


def chat_webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the chat feed and return each customer with their message and referral counts."""
    store_dir = create_working_store(spark, data_dir)
    receiver.ingest_chat(spark, get_feed_folders(data_dir).chat_dir, store_dir)
    tables = read_stored_tables(spark, store_dir)
    customers = tables.customers.select(
        "psid", "platform", "page_id", "phone", "first_seen"
    )
    for name, df in (("messages", tables.messages), ("referrals", tables.referrals)):
        counts = df.groupBy("psid").agg(F.count("*").alias(name))
        customers = customers.join(counts, "psid", "left").withColumn(
            name, coalesce_zero(name)
        )
    return customers


def order_webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest point-of-sale orders and corrections and return the orders table."""
    store_dir = create_working_store(spark, data_dir)
    receiver.ingest_orders(spark, get_feed_folders(data_dir).crm_dir, store_dir)
    return read_store_table(spark, store_dir, ORDERS)


def identity_link_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest identity links created by staff and return the customers table."""
    store_dir = create_working_store(spark, data_dir)
    receiver.ingest_links(spark, get_feed_folders(data_dir).crm_dir, store_dir)
    return read_store_table(spark, store_dir, CUSTOMERS)


def live_feeds_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest chat events, orders and identity links together and return the customers table."""
    store_dir = create_working_store(spark, data_dir)
    feeds = get_feed_folders(data_dir)
    receiver.ingest_live_feeds(spark, feeds.chat_dir, feeds.crm_dir, store_dir)
    return read_store_table(spark, store_dir, CUSTOMERS)


def ad_spend_daily_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh over all landed insights pages and return the spend table."""
    store_dir = create_working_store(spark, data_dir)
    receiver.refresh_spend(spark, get_feed_folders(data_dir).insights_dir, store_dir)
    return read_store_table(spark, store_dir, SPEND)


def payload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw chat payloads and return a daily summary of the archive."""
    archive_dir = new_scratch_path(spark, "archive")
    archive.archive_payloads(spark, get_feed_folders(data_dir).chat_dir, archive_dir)
    return archive.describe_archive(archive.read_archive(spark, archive_dir))


def stream_message_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages in the chat feed, keeping the first delivery of each."""
    return track_unique_messages(
        spark, get_feed_folders(data_dir).chat_dir, new_scratch_path(spark, "view")
    )


def stream_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each contact's last touch from the chat feed."""
    chat_dir = get_feed_folders(data_dir).chat_dir
    return track_last_touch(spark, chat_dir, data_dir, new_scratch_path(spark, "view"))


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily KPIs from the chat feed."""
    chat_dir = get_feed_folders(data_dir).chat_dir
    return track_daily_kpis(spark, chat_dir, data_dir, new_scratch_path(spark, "view"))


def stream_new_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect first-time contacts in the chat feed."""
    chat_dir = get_feed_folders(data_dir).chat_dir
    return track_new_contacts(
        spark, chat_dir, data_dir, new_scratch_path(spark, "view")
    )


def stream_revenue_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update orders and revenue per last-touch ad from the point-of-sale feed."""
    crm_dir = get_feed_folders(data_dir).crm_dir
    return track_revenue_by_ad(
        spark, crm_dir, data_dir, new_scratch_path(spark, "view")
    )


def stream_click_to_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ad click to the first message within seven days, streaming both tables."""
    source_paths = get_source_path(data_dir, REFERRALS), get_source_path(
        data_dir, MESSAGES
    )
    return track_click_matches(spark, *source_paths, new_scratch_path(spark, "view"))
