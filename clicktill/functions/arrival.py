"""Arrival-order sort keys for first-write-wins and last-write-wins merges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktill.schemas import (
    CHAT_PAYLOADS,
    CRM_PAYLOADS,
    HISTORY_PAGES,
    INSIGHT_PAGES,
    Feed,
)

# Tie-break order for payloads from different feeds with the same timestamp and ID.
_FEED_ORDER = (CHAT_PAYLOADS, CRM_PAYLOADS, HISTORY_PAGES, INSIGHT_PAGES)


def arrival_key(
    feed: Feed, outer_pos: str | None = None, inner_pos: str | None = None
) -> Column:
    """Build a unique sort key that orders payload items by ingestion time, not event time.

    The key depends only on the raw rows, not on files, partitions or batches, so the order is
    deterministic across replays.
    """
    return F.struct(
        "received_at",
        "payload_id",
        F.lit(_FEED_ORDER.index(feed)).alias("feed"),
        (F.col(outer_pos) if outer_pos else F.lit(0)).alias("outer_pos"),
        (F.col(inner_pos) if inner_pos else F.lit(0)).alias("inner_pos"),
    ).alias("arrival")


def lineage_sort_key(lineage: Column | str) -> Column:
    """Build a null-safe lineage sort key. Null (data that predates the feeds) sorts first."""
    return F.named_struct(F.lit("arrival"), lineage)
