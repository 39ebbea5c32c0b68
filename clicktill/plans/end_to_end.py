"""End-to-end pipelines that turn raw feeds into an exported report in one call.

Each stage completes independently and reads only unprocessed files, so the same call resumes an
interrupted run or performs the next day's incremental load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktill.period import Period
from clicktill.plans.bootstrap import start_store
from clicktill.plans.maintenance import backfill_phones
from clicktill.plans.reporting import export_ad_attribution, export_clv_by_ad
from clicktill.sources.feeds import FeedFolders
from clicktill.streaming.receiver import ingest_history, ingest_live_feeds, ingest_spend


def refresh_and_report_roas(
    spark: SparkSession,
    feeds: FeedFolders,
    store_dir: str,
    export_dir: str,
    period: Period,
) -> DataFrame:
    """Refresh all six tables from the four feeds, then export return on ad spend."""
    _refresh_customer_data(
        spark, feeds.chat_dir, feeds.crm_dir, feeds.history_dir, store_dir
    )
    ingest_spend(spark, feeds.insights_dir, store_dir)
    return export_ad_attribution(
        spark, store_dir, export_dir, period.since, period.until, period.tz
    )


def refresh_and_report_clv(
    spark: SparkSession,
    chat_dir: str,
    crm_dir: str,
    history_dir: str,
    store_dir: str,
    export_dir: str,
) -> DataFrame:
    """Ingest chat, CRM and history into a new or existing store, then export CLV by ad."""
    _refresh_customer_data(spark, chat_dir, crm_dir, history_dir, store_dir)
    return export_clv_by_ad(spark, store_dir, export_dir)


def _refresh_customer_data(
    spark: SparkSession, chat_dir: str, crm_dir: str, history_dir: str, store_dir: str
) -> None:
    start_store(spark, store_dir)
    ingest_live_feeds(spark, chat_dir, crm_dir, store_dir)
    ingest_history(spark, history_dir, store_dir)
    backfill_phones(spark, store_dir)
