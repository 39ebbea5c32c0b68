"""Sync the ad platform's daily metrics into the spend table."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.operators.insights import insight_rejects, parse_insights
from clicktill.operators.merge import upsert_spend
from clicktill.operators.quarantine import filter_accepted
from clicktill.plans.receive import quarantine
from clicktill.schemas import INSIGHT_PAGES, SPEND
from clicktill.session import run_concurrently
from clicktill.sources.feeds import read_feed
from clicktill.sources.scratch import cached
from clicktill.sources.store import Batch, Store

log = logging.getLogger(__name__)


def upgrade_spend_table(
    spark: SparkSession, store_dir: str, at: datetime | None = None
) -> bool:
    """Migrate a legacy spend table to the current schema. Returns whether columns were added.

    Existing rows get nulls for metrics that were never fetched, and ``at`` (default: now) as their
    ``synced_at`` timestamp.
    """
    with Store(spark, store_dir).batch() as batch:
        # Batches always write the current schema, so only the store's initial files can lack columns.
        initial_dirs = batch.folders(SPEND, partitions=())
        missing_columns = (
            SPEND.columns.keys() - spark.read.parquet(initial_dirs[0]).columns
            if initial_dirs
            else ()
        )
        if missing_columns:
            rows = batch.read(SPEND, partitions=())
            if "synced_at" in missing_columns:
                upgraded_at = F.lit(at or datetime.now(UTC))
                rows = rows.withColumn(
                    "synced_at", F.coalesce("synced_at", upgraded_at)
                )
            batch.replace(SPEND, rows, partitions=())
    return bool(missing_columns)


def sync_spend(
    spark: SparkSession,
    insights_dir: str,
    store_dir: str,
    accounts: Sequence[str] | None = None,
    since: date | None = None,
    until: date | None = None,
) -> Counter[str]:
    """Upsert landed spend records, optionally filtered by ``accounts``, ``since`` and ``until``.

    Returns the number of records upserted per account; call ``total()`` for the overall count.
    """
    upgrade_spend_table(spark, store_dir)
    pages = read_feed(spark, INSIGHT_PAGES, insights_dir)
    if accounts is not None:
        pages = pages.where(F.col("account_id").isin(list(accounts)))
    in_range = F.col("date").between(since or F.col("date"), until or F.col("date"))
    with Store(spark, store_dir).batch() as batch:
        upsert_counts = apply_insights(batch, parse_insights(pages), in_range)
    log.info(
        "upserted %d spend records, by account: %s",
        upsert_counts.total(),
        dict(upsert_counts),
    )
    return upsert_counts


def apply_insights(batch: Batch, rows: DataFrame, is_wanted: Column) -> Counter[str]:
    """Upsert valid records matching ``is_wanted`` and quarantine invalid ones.

    Only stored spend for the incoming dates is read, and only those partitions are rewritten.
    Returns the number of records upserted per account.
    """
    with cached(rows.drop("actions")) as items:
        records = filter_accepted(items).where(is_wanted)
        upsert_counts = Counter(dict(records.groupBy("account_id").count().collect()))
        upsert_step = partial(batch.merge, SPEND, records, upsert_spend)
        run_concurrently(
            batch.spark,
            [upsert_step, partial(quarantine, batch, insight_rejects(items))],
        )
    batch.counts["spend_records_upserted"] += upsert_counts.total()
    return upsert_counts
