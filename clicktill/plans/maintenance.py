"""Maintenance jobs that backfill, repair, refresh and compact stored tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.operators import threads
from clicktill.operators.customers import backfill_phones_from_chat
from clicktill.operators.skew import make_size_aware_lookup
from clicktill.period import Period
from clicktill.reports.reach import daily_contact_sketches
from clicktill.schemas import (
    CONTACT_SKETCHES,
    CUSTOMERS,
    MESSAGES,
    STORE_TABLES,
    THREAD_LOOKUPS,
    THREADS,
    Table,
)
from clicktill.sources.feeds import read_feed
from clicktill.sources.scratch import truncate_lineage
from clicktill.sources.store import Store

log = logging.getLogger(__name__)


class RepairResult(NamedTuple):
    """The changed rows and summary metrics of a repair job."""

    changed: DataFrame
    figures: dict[str, int]


def backfill_phones(spark: SparkSession, store_dir: str) -> RepairResult:
    """Backfill missing customer phone numbers by scanning all stored messages."""
    with Store(spark, store_dir).batch() as batch:
        backfilled = backfill_phones_from_chat(
            batch.read(CUSTOMERS), batch.read(MESSAGES)
        )
        updated = batch.update(CUSTOMERS, backfilled).new
    metrics = {"customers_updated": updated.count()}
    log.info("phone backfill: %s", metrics)
    return RepairResult(updated, metrics)


def repair_conversation_ids(
    spark: SparkSession,
    lookups_dir: str,
    store_dir: str,
    as_of: datetime | None = None,
    lookback_days: int = threads.LOOKBACK_DAYS,
) -> RepairResult:
    """Backfill conversation ids for recently active contacts from the landed lookups.

    Only recent messages are read to find those contacts, and only partitions that contain a
    backfilled message are rewritten.
    """
    lookups = read_feed(spark, THREAD_LOOKUPS, lookups_dir)
    with Store(spark, store_dir).batch() as batch:
        messages = batch.read(MESSAGES)
        pending = threads.pending_psids(
            messages, as_of or datetime.now(UTC), lookback_days
        )
        contacts = truncate_lineage(threads.resolve_conversations(pending, lookups))
        pending_count, resolved_count = contacts.agg(
            F.count("*"), F.count("conversation_id")
        ).first()
        resolved_ids = contacts.select(
            "psid", F.col("conversation_id").alias("found")
        ).dropna()
        join_resolved_ids = make_size_aware_lookup(resolved_ids, "psid", resolved_count)

        unthreaded = join_resolved_ids(
            threads.filter_unthreaded(messages).select("message_id", "psid", "sent_at")
        )
        by_partition = unthreaded.groupBy(batch.partition_of(MESSAGES))
        partition_counts = by_partition.agg(F.count("*"), F.count("found")).collect()
        affected_partitions = {
            partition for partition, _, filled in partition_counts if filled
        }
        repaired = threads.fill_conversation_ids(
            join_resolved_ids(batch.read(MESSAGES, affected_partitions))
        )
        if affected_partitions:
            batch.rewrite(MESSAGES, repaired, affected_partitions)
    metrics = {
        "pending_psids": pending_count,
        "resolved_psids": resolved_count,
        "messages_filled": sum(filled for _, _, filled in partition_counts),
        "messages_still_lacking": sum(
            missing - filled for _, missing, filled in partition_counts
        ),
    }
    log.info("conversation id repair: %s", metrics)
    return RepairResult(repaired.where("filled").drop("filled"), metrics)


def refresh_conversations(
    spark: SparkSession, store_dir: str, at: datetime | None = None
) -> RepairResult:
    """Update conversations from stored messages. They are otherwise written only by history loads."""
    with Store(spark, store_dir).batch() as batch:
        stored_tables = map(batch.read, (THREADS, MESSAGES, CUSTOMERS))
        updates = threads.compute_thread_updates(
            *stored_tables, at or datetime.now(UTC)
        )
        updated = batch.update(THREADS, updates).new
    return RepairResult(updated, {"conversations_changed": updated.count()})


def refresh_contact_sketches(
    spark: SparkSession, store_dir: str, period: Period | None = None
) -> DataFrame:
    """Rebuild daily contact sketches for ``period`` (default: all time) and return the full table."""
    store = Store(spark, store_dir)
    with store.batch() as batch:
        messages = batch.read(MESSAGES)
        if period:
            period_messages = messages.where(period.contains("sent_at"))
            batch.update(
                CONTACT_SKETCHES, daily_contact_sketches(period_messages, period.tz)
            )
        else:
            batch.replace(CONTACT_SKETCHES, daily_contact_sketches(messages))
    return store.read(CONTACT_SKETCHES)


def compact_store(
    spark: SparkSession, store_dir: str, tables: Sequence[Table] = STORE_TABLES
) -> None:
    """Compact each partition fragmented by multiple appends into a single directory."""
    with Store(spark, store_dir).batch() as batch:
        for table in filter(batch.has_table, tables):
            partitions = batch.marker.folders[table.name]
            if fragmented := {
                name for name, folders in partitions.items() if len(folders) > 1
            }:
                batch.replace(table, batch.read(table, fragmented), fragmented)


def list_unused(spark: SparkSession, store_dir: str) -> list[str]:
    """Return the paths in a store or live view that its current tables no longer reference."""
    return Store(spark, store_dir).unused_paths()
