"""Load conversation history, which includes the text of past chats but no ad ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.numbers import total
from clicktill.operators import history
from clicktill.operators.merge import upsert_threads
from clicktill.operators.ranking import first_per_key
from clicktill.plans.receive import quarantine, filter_erased_items
from clicktill.schemas import CUSTOMERS, HISTORY_PAGES, MESSAGES, THREADS, Table
from clicktill.session import run_concurrently
from clicktill.sources.feeds import read_feed
from clicktill.sources.scratch import truncate_lineage, materialize_scratch_table
from clicktill.sources.store import Batch, Store

_TABLES = (THREADS, CUSTOMERS, MESSAGES)


def load_history(
    spark: SparkSession,
    history_dir: str,
    store_dir: str,
    tables: Sequence[Table] = _TABLES,
) -> None:
    """Upsert all landed conversations and insert any new customers and messages.

    ``tables`` restricts the load to a subset of these tables. Invalid items are always quarantined.
    """
    items = history.parse_history(read_feed(spark, HISTORY_PAGES, history_dir))
    with Store(spark, store_dir).batch() as batch:
        apply_history(batch, items, tables)


def apply_history(
    batch: Batch, items: DataFrame, tables: Sequence[Table] = _TABLES
) -> None:
    """Merge parsed history, staging it as Parquet so each step benefits from column pruning."""
    items = filter_erased_items(batch, materialize_scratch_table(items))
    item_count, message_count = items.agg(
        F.count("*"), total(F.array_size("messages.sent_at"))
    ).first()
    batch.counts["conversations_read"] += item_count
    threads = history.history_threads(items)
    customers = history.history_customers(items)
    messages = history.history_messages(items)
    steps = {
        THREADS: partial(
            batch.merge, THREADS, threads, upsert_threads, at_most=item_count
        ),
        CUSTOMERS: partial(
            _insert_missing, batch, CUSTOMERS, customers, at_most=item_count
        ),
        MESSAGES: partial(
            _insert_missing, batch, MESSAGES, messages, at_most=message_count
        ),
    }
    quarantine_step = partial(_quarantine_rejects, batch, items)
    run_concurrently(
        batch.spark,
        [*(step for t, step in steps.items() if t in tables), quarantine_step],
    )


def _quarantine_rejects(batch: Batch, items: DataFrame) -> None:
    """Quarantine rejected history items.

    The rejects are materialized first because computing them scans every message, and
    :func:`quarantine` reads them three times.
    """
    quarantine(batch, truncate_lineage(history.history_rejects(items)))


def _insert_missing(
    batch: Batch, table: Table, offers: DataFrame, at_most: int
) -> None:
    """Insert the earliest-arriving row for each new key. Existing rows are never overwritten."""
    new_rows = first_per_key(batch.unseen(table, offers, at_most), table.key, "arrival")
    batch.append(table, new_rows.withColumnRenamed("received_at", "created_at"))
