"""Quarantine invalid feed items so that one bad item never blocks the rest.

Every parser returns valid and invalid items together. Invalid items have a non-null ``fault`` and
carry their ``raw`` content, so a single pass over a feed populates both tables and quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.schemas import Feed
from clicktill.sources.feeds import CORRUPT_RECORD_COLUMN


def filter_accepted(items: DataFrame) -> DataFrame:
    """Return the valid parsed items, those with a null ``fault``."""
    return items.where(F.col("fault").isNull()).drop("fault", "raw")


def to_quarantine_rows(items: DataFrame, feed: Feed, *position_cols: str) -> DataFrame:
    """Convert the invalid parsed items to quarantine table rows.

    ``position_cols`` are the columns that locate an item in its payload, outermost first.
    """
    position = F.array_compact(F.array(*position_cols).cast("array<int>"))
    # Fall back to a content hash for corrupt records that have no payload id.
    payload_key = F.coalesce(F.col("payload_id").cast("string"), F.sha2("raw", 256))
    item_id = F.concat_ws(
        "/", F.lit(feed.name), payload_key, position.cast("array<string>")
    )
    return items.where(F.col("fault").isNotNull()).select(
        item_id.alias("item_id"),
        F.lit(feed.name).alias("feed"),
        "payload_id",
        "received_at",
        position.alias("position"),
        F.col("fault").alias("reason"),
        "raw",
    )


def corrupt_record_text(raw_df: DataFrame) -> Column:
    """Return the raw text of a corrupt feed record, or null if the record was parsed."""
    return (
        F.col(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in raw_df.columns
        else F.lit(None).cast("string")
    )


def errors_by_payload(quarantine: DataFrame) -> DataFrame:
    """Return the rejected item count and distinct reasons for each quarantined payload."""
    return quarantine.groupBy("feed", "payload_id", "received_at").agg(
        F.count("*").alias("rejected"),
        F.array_join(F.sort_array(F.collect_set("reason")), "; ").alias("reasons"),
    )
