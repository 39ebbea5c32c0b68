"""Streaming ingestion jobs that keep the business tables up to date.

Each job returns counts of ingested and rejected items, and resumes from its checkpoint when rerun.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clicktill.operators.history import parse_history
from clicktill.operators.insights import in_refresh_window, parse_insights
from clicktill.plans.history import apply_history
from clicktill.plans.maintenance import backfill_phones, repair_conversation_ids
from clicktill.plans.receive import ChatRules, Route, apply_items, parse_routes
from clicktill.plans.spend import apply_insights, upgrade_spend_table
from clicktill.schemas import (
    CHAT_PAYLOADS,
    CRM_PAYLOADS,
    HISTORY_PAGES,
    INSIGHT_PAGES,
    Feed,
)
from clicktill.sources.feeds import stream_feed
from clicktill.sources.store import Store
from clicktill.streaming.runner import CATCH_UP, StreamOptions, run_stream

_FEEDS: dict[Route, Feed] = {
    "events": CHAT_PAYLOADS,
    "orders": CRM_PAYLOADS,
    "links": CRM_PAYLOADS,
}


@dataclass(frozen=True)
class MaintenanceJobs:
    """Jobs that live ingestion runs between micro-batches, since a store allows only one writer."""

    lookups_dir: str | None = None
    """Landing folder of the lookups used to repair conversation ids."""

    insights_dir: str | None = None
    """Landing folder of the insights pages used to refresh spend."""

    history_dir: str | None = None
    """Landing folder of the history pages to load."""

    backfill: bool = False
    """Whether to backfill missing customer phone numbers from all stored messages."""

    upkeep_batches: int = 5
    """Interval between runs, in micro-batches, starting with the first batch."""

    def run(self, spark: SparkSession, store_dir: str, batch_id: int) -> None:
        if batch_id % self.upkeep_batches:
            return
        if self.insights_dir:
            refresh_spend(spark, self.insights_dir, store_dir)
        if self.history_dir:
            ingest_history(spark, self.history_dir, store_dir)
        if self.lookups_dir:
            repair_conversation_ids(spark, self.lookups_dir, store_dir)
        if self.backfill:
            backfill_phones(spark, store_dir)


def ingest_live_feeds(
    spark: SparkSession,
    chat_dir: str,
    crm_dir: str,
    store_dir: str,
    pace: StreamOptions = CATCH_UP,
    rules: ChatRules | None = None,
    upkeep: MaintenanceJobs | None = None,
) -> Counter[str]:
    """Ingest chat events, orders and links in one stream, so the customers table has one writer."""
    folders = {"events": chat_dir, "orders": crm_dir, "links": crm_dir}
    return _ingest(spark, folders, store_dir, pace, rules, upkeep)


def ingest_chat(
    spark: SparkSession,
    chat_dir: str,
    store_dir: str,
    pace: StreamOptions = CATCH_UP,
    rules: ChatRules | None = None,
) -> Counter[str]:
    """Ingest referrals, messages and senders, extracting phone numbers from customer messages."""
    return _ingest(spark, {"events": chat_dir}, store_dir, pace, rules)


def ingest_orders(
    spark: SparkSession, crm_dir: str, store_dir: str, pace: StreamOptions = CATCH_UP
) -> Counter[str]:
    """Upsert point-of-sale orders and corrections, propagating phone numbers to known customers."""
    return _ingest(spark, {"orders": crm_dir}, store_dir, pace)


def ingest_links(
    spark: SparkSession, crm_dir: str, store_dir: str, pace: StreamOptions = CATCH_UP
) -> Counter[str]:
    """Apply staff-created links between chat ids and phone numbers."""
    return _ingest(spark, {"links": crm_dir}, store_dir, pace)


def refresh_spend(
    spark: SparkSession,
    insights_dir: str,
    store_dir: str,
    pace: StreamOptions = CATCH_UP,
) -> Counter[str]:
    """Restate spend from each new insights page for the three days before its arrival date."""
    return _run_spend_stream(
        spark, insights_dir, store_dir, pace, "spend", in_refresh_window()
    )


def ingest_spend(
    spark: SparkSession,
    insights_dir: str,
    store_dir: str,
    pace: StreamOptions = CATCH_UP,
) -> Counter[str]:
    """Restate spend from each new insights page for every day it covers."""
    return _run_spend_stream(
        spark, insights_dir, store_dir, pace, "all-spend", F.lit(True)
    )


def ingest_history(
    spark: SparkSession, history_dir: str, store_dir: str
) -> Counter[str]:
    """Load new history pages in a single batch so that conflicts are resolved by arrival order."""
    items = parse_history(stream_feed(spark, HISTORY_PAGES, history_dir))
    return run_stream(
        items, Store(spark, store_dir), "history", apply_history, CATCH_UP
    )


def _run_spend_stream(
    spark: SparkSession,
    insights_dir: str,
    store_dir: str,
    pace: StreamOptions,
    stream_name: str,
    is_wanted: Column,
) -> Counter[str]:
    upgrade_spend_table(spark, store_dir)
    items = parse_insights(
        stream_feed(spark, INSIGHT_PAGES, insights_dir, pace.max_files)
    )
    apply_micro_batch = partial(apply_insights, is_wanted=is_wanted)
    return run_stream(
        items, Store(spark, store_dir), stream_name, apply_micro_batch, pace
    )


def _ingest(
    spark: SparkSession,
    folders: Mapping[Route, str],
    store_dir: str,
    pace: StreamOptions,
    rules: ChatRules | None = None,
    upkeep: MaintenanceJobs | None = None,
) -> Counter[str]:
    rules = rules or ChatRules()
    payloads = {
        route: stream_feed(spark, _FEEDS[route], folder, pace.max_files)
        for route, folder in folders.items()
    }
    return run_stream(
        parse_routes(payloads, rules),
        Store(spark, store_dir),
        "-".join(folders),
        partial(apply_items, rules=rules),
        pace,
        after_batch=partial((upkeep or MaintenanceJobs()).run, spark, store_dir),
    )
