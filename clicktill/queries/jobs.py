"""Batch job queries. Each runs against an isolated store and returns the job's output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.operators.quarantine import errors_by_payload
from clicktill.period import Period
from clicktill.plans import bootstrap, end_to_end, maintenance, replay
from clicktill.plans.history import load_history
from clicktill.plans.integrity import audit_store
from clicktill.plans.spend import sync_spend
from clicktill.queries.defaults import AS_OF, ATTRIBUTION_PERIOD, REFRESHED_PERIOD
from clicktill.queries.inputs import (
    get_feed_folders,
    get_source_path,
    read_stored_tables,
    read_store_table,
    create_working_store,
)
from clicktill.reports.attribution import restatement
from clicktill.schemas import (
    CUSTOMERS,
    MESSAGES,
    QUARANTINE,
    REFERRALS,
    THREAD_LOOKUPS,
    THREADS,
)
from clicktill.sources.scratch import new_scratch_path
from clicktill.streaming.receiver import ingest_live_feeds


def store_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start an empty store, import the tables and restart. Return row counts after each start."""
    store_dir = new_scratch_path(spark, "store")
    initial_counts = bootstrap.start_store(spark, store_dir).row_counts()
    bootstrap.import_tables(spark, data_dir, store_dir)
    restart_counts = bootstrap.start_store(spark, store_dir).row_counts()
    return initial_counts.withColumnRenamed("rows", "rows_at_first_start").join(
        restart_counts.withColumnRenamed("rows", "rows_after_restart"), ["name", "kind"]
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid items from all feeds and return the affected payloads."""
    store_dir = new_scratch_path(spark, "store")
    replay.validate_feeds(spark, get_feed_folders(data_dir), store_dir)
    return errors_by_payload(read_store_table(spark, store_dir, QUARANTINE))


def history_customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contacts from conversation history into the customers table and return it."""
    store_dir = create_working_store(spark, data_dir)
    load_history(
        spark, get_feed_folders(data_dir).history_dir, store_dir, tables=[CUSTOMERS]
    )
    return read_store_table(spark, store_dir, CUSTOMERS)


def messages_merge_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the live and history feeds into the messages table and return it."""
    store_dir = create_working_store(spark, data_dir)
    feeds = get_feed_folders(data_dir)
    replay.replay_messages(spark, feeds.chat_dir, feeds.history_dir, store_dir)
    return read_store_table(spark, store_dir, MESSAGES)


def referrals_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append referrals from the chat feed to the referrals table and return it."""
    store_dir = create_working_store(spark, data_dir)
    replay.replay_referrals(spark, get_feed_folders(data_dir).chat_dir, store_dir)
    return read_store_table(spark, store_dir, REFERRALS)


def phones_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill phones from incoming orders. Return each customer's phone and an update flag."""
    store_dir = create_working_store(spark, data_dir)
    changed_df = replay.replay_order_phones(
        spark, get_feed_folders(data_dir).crm_dir, store_dir
    )
    phones = read_store_table(spark, store_dir, CUSTOMERS).select("psid", "phone")
    return _flag_changed(phones, changed_df, "psid", "updated")


def phone_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill phones from stored messages. Return each customer's phone and an update flag."""
    store_dir = create_working_store(spark, data_dir)
    changed_df = maintenance.backfill_phones(spark, store_dir).changed
    phones = read_store_table(spark, store_dir, CUSTOMERS).select("psid", "phone")
    return _flag_changed(phones, changed_df, "psid", "updated")


def conversation_id_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill conversation ids. Return each message's conversation id, flagging filled rows."""
    store_dir = create_working_store(spark, data_dir)
    lookups_dir = get_source_path(data_dir, THREAD_LOOKUPS)
    changed_df = maintenance.repair_conversation_ids(
        spark, lookups_dir, store_dir, as_of
    ).changed
    ids = read_store_table(spark, store_dir, MESSAGES).select(
        "message_id", "psid", "conversation_id"
    )
    return _flag_changed(ids, changed_df, "message_id", "filled")


def conversations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the conversations table from the stored messages and return it."""
    store_dir = create_working_store(spark, data_dir)
    maintenance.refresh_conversations(spark, store_dir, AS_OF)
    return read_store_table(spark, store_dir, THREADS).drop("created_at")


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows violating each key, not-null, accepted-values and foreign key constraint."""
    return audit_store(spark, data_dir, new_scratch_path(spark, "findings"))


def late_data_restatement(
    spark: SparkSession, data_dir: str, period: Period = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Return ads whose metrics for a closed period change after merging late-arriving data."""
    store_dir = create_working_store(spark, data_dir)
    feeds = get_feed_folders(data_dir)
    ingest_live_feeds(spark, feeds.chat_dir, feeds.crm_dir, store_dir)
    sync_spend(
        spark, feeds.insights_dir, store_dir, since=period.since, until=period.until
    )
    return restatement(
        read_stored_tables(spark, data_dir),
        read_stored_tables(spark, store_dir),
        period,
    )


def feeds_to_roas(
    spark: SparkSession, data_dir: str, period: Period = REFRESHED_PERIOD
) -> DataFrame:
    """Refresh the stored tables from all feeds and return ROAS per ad."""
    store_dir = create_working_store(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    feeds = get_feed_folders(data_dir)
    return end_to_end.refresh_and_report_roas(
        spark, feeds, store_dir, export_dir, period
    )


def feeds_to_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feeds into an empty store and return customer lifetime value per ad."""
    store_dir = new_scratch_path(spark, "store")
    export_dir = new_scratch_path(spark, "export")
    feeds = get_feed_folders(data_dir)
    return end_to_end.refresh_and_report_clv(
        spark, feeds.chat_dir, feeds.crm_dir, feeds.history_dir, store_dir, export_dir
    )


def _flag_changed(
    df: DataFrame, changed_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    changed_keys = changed_df.select(key, F.lit(True).alias(flag_col))
    return df.join(changed_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
