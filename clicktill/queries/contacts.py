"""Queries for contact activity, message topics and ad attribution coverage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clicktill.operators import customers, people, threads, touches
from clicktill.period import Period
from clicktill.plans.maintenance import refresh_contact_sketches
from clicktill.plans.reporting import export_contact_metrics
from clicktill.queries.defaults import AS_OF, CONTACT_PERIOD
from clicktill.queries.inputs import (
    read_landed_feed,
    read_stored_tables,
    create_working_store,
)
from clicktill.reports import contacts, coverage, inbox, reach, sessions, topics
from clicktill.schemas import THREAD_LOOKUPS
from clicktill.sources.scratch import new_scratch_path


def contact_metrics_report(
    spark: SparkSession, data_dir: str, period: Period = CONTACT_PERIOD
) -> DataFrame:
    """Export and return the active and new contact counts for the period."""
    export_dir = new_scratch_path(spark, "export")
    return export_contact_metrics(
        spark, data_dir, export_dir, period.since, period.until, period.tz
    )


def conversations_by_ad(
    spark: SparkSession, data_dir: str, period: Period = CONTACT_PERIOD
) -> DataFrame:
    """Count the period's active contacts by last-touch ad."""
    return contacts.conversations_by_ad(
        contacts.period_contacts(read_stored_tables(spark, data_dir), period)
    )


def contact_profile(
    spark: SparkSession, data_dir: str, period: Period = CONTACT_PERIOD
) -> DataFrame:
    """Return one row per contact with their activity, status, and first- and last-touch ads."""
    return contacts.contact_profile(read_stored_tables(spark, data_dir), period)


def last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ad click for each contact."""
    return touches.last_touch(read_stored_tables(spark, data_dir).referrals)


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest ad click for each contact."""
    return touches.get_first_touch(read_stored_tables(spark, data_dir).referrals)


def contacts_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time contact counts by last-touch ad."""
    return contacts.contacts_by_ad(read_stored_tables(spark, data_dir))


def attributed_contacts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contact attributed to an ad, with a preview of their first message."""
    return contacts.attributed_contacts(read_stored_tables(spark, data_dir))


def latest_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five contacts who most recently sent a message."""
    return contacts.latest_conversations(read_stored_tables(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four dashboard KPIs for each day."""
    return contacts.daily_kpis(read_stored_tables(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of active contacts attributed to an ad."""
    return coverage.daily_coverage(read_stored_tables(spark, data_dir))


def overall_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time share of active contacts attributed to an ad."""
    return coverage.overall_coverage(read_stored_tables(spark, data_dir))


def capture_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily ad-attributed contacts with the platform's reported conversation counts."""
    return coverage.capture_fidelity(read_stored_tables(spark, data_dir))


def approx_rolling_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily, weekly and monthly distinct contacts."""
    return reach.rolling_contacts(
        refresh_contact_sketches(spark, create_working_store(spark, data_dir))
    )


def demand_topics(
    spark: SparkSession, data_dir: str, period: Period = CONTACT_PERIOD
) -> DataFrame:
    """Return the most common topics in customer messages for the period."""
    return topics.demand_topics(read_stored_tables(spark, data_dir), period)


def topics_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message topics of the contacts attributed to each ad."""
    return topics.topics_by_ad(read_stored_tables(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams in customer messages."""
    return topics.frequent_phrases(read_stored_tables(spark, data_dir))


def message_phone_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first mobile number from each message that contains one."""
    messages_with_phone = customers.message_phones(
        read_stored_tables(spark, data_dir).messages
    )
    return messages_with_phone.select("message_id", "psid", "direction", "phone")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each psid to a person or household cluster, linked transitively by phone number."""
    tables = read_stored_tables(spark, data_dir)
    return people.identity_clusters(
        people.resolve_identities(tables.customers, tables.orders)
    )


def pending_contacts_resolve(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return contacts missing a conversation id, with the lookup result for each."""
    pending = threads.pending_contacts(
        read_stored_tables(spark, data_dir).messages, as_of
    )
    return threads.resolve_conversations(
        pending, read_landed_feed(spark, data_dir, THREAD_LOOKUPS)
    )


def chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each contact's chat with a seven-day inactivity gap and attribute sessions to ads."""
    return sessions.chat_sessions(read_stored_tables(spark, data_dir))


def thread_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported and stored message counts for each conversation."""
    tables = read_stored_tables(spark, data_dir)
    return inbox.thread_completeness(tables.threads, tables.messages)
