"""Conflict resolution rules for merging feed rows into keyed tables.

Each rule takes a batch of incoming rows (``offers``) with an ``arrival`` key, and the ``stored``
rows with matching table keys. It returns only the changed rows, marked as inserts or updates.
Merged rows retain their arrival key, so merges are idempotent and give the same result when a
batch is split or applied out of order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.functions.arrival import lineage_sort_key
from clicktill.operators.frames import union_by_name
from clicktill.operators.ranking import first_per_key
from clicktill.schemas import (
    CHANGE,
    INSERT,
    MESSAGES,
    ORDERS,
    SPEND,
    THREADS,
    UPDATE,
    Table,
)


def change_type(is_update: Column) -> Column:
    """Return the ``change`` column that marks a merged row as an insert or an update."""
    return F.when(is_update, UPDATE).otherwise(INSERT).alias(CHANGE)


def merge_first_arrival(
    stored: DataFrame, offers: DataFrame, table: Table
) -> DataFrame:
    """Keep the entire row with the earliest arrival per key, regardless of merge order."""
    key_cols = list(table.key)
    stored_arrivals = stored.select(
        *key_cols, lineage_sort_key("first_arrival").alias("held")
    )
    value_cols = [
        name
        for name in offers.columns
        if name in table.columns and name not in key_cols
    ]
    return (
        first_per_key(offers, key_cols, "arrival", [*value_cols, "arrival"])
        .join(stored_arrivals, key_cols, "left")
        .where(F.col("held").isNull() | (lineage_sort_key("arrival") < F.col("held")))
        .select(
            *key_cols,
            *value_cols,
            F.col("arrival").alias("first_arrival"),
            change_type(F.col("held").isNotNull()),
        )
    )


def keep_last(
    stored: DataFrame, offers: DataFrame, table: Table, set_once: Sequence[str] = ()
) -> DataFrame:
    """Upsert the latest arrival per key, overwriting existing values even with nulls.

    The ``set_once`` columns are the exception: they keep their stored or earliest-arriving values.
    """
    update_cols = [
        name for name in table.columns if name not in (*table.key, *set_once)
    ]
    versions = union_by_name(
        stored.withColumn("is_stored", F.lit(True)),
        offers.withColumns(
            {
                **dict.fromkeys(table.lineage, F.col("arrival")),
                "is_stored": F.lit(False),
            }
        ),
    )
    # Prefer the stored version when arrivals tie, so replaying a row is a no-op.
    latest = F.max_by(
        F.struct(*update_cols, "last_arrival", F.col("is_stored").alias("same_last")),
        F.struct("last_arrival", "is_stored"),
    )
    agg_exprs = {"latest": latest}
    is_unchanged = F.col("same_last")
    if set_once:
        agg_exprs["earliest"] = F.min_by(
            F.struct(
                *set_once, "first_arrival", F.col("is_stored").alias("same_first")
            ),
            F.struct("first_arrival", ~F.col("is_stored")),
        )
        is_unchanged &= F.col("same_first")
    return (
        versions.groupBy(*table.key)
        .agg(
            change_type(F.max("is_stored")),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select(*table.key, CHANGE, *(f"{name}.*" for name in agg_exprs))
        .where(~is_unchanged)
        .select(*table.stored_columns, CHANGE)
    )


def merge_messages(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Deduplicate messages by first arrival, even if a later duplicate adds a conversation id."""
    return merge_first_arrival(
        stored, messages.withColumnRenamed("received_at", "created_at"), MESSAGES
    )


def upsert_orders(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """Upsert orders, overwriting every column except the original ``created_at``."""
    incoming = orders.withColumnRenamed("received_at", "created_at")
    return keep_last(stored, incoming, ORDERS, set_once=["created_at"])


def upsert_spend(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert daily ad spend. Revised figures overwrite earlier ones instead of adding to them."""
    return keep_last(
        stored, records.withColumnRenamed("received_at", "synced_at"), SPEND
    )


def upsert_threads(stored: DataFrame, threads: DataFrame) -> DataFrame:
    """Upsert conversations. Later snapshots update only the message count and last message time."""
    set_once = [
        "psid",
        "page_id",
        "platform",
        "first_message_at",
        "is_new_contact",
        "created_at",
    ]
    incoming = threads.withColumnRenamed("received_at", "created_at")
    return keep_last(
        stored, incoming.withColumn("is_new_contact", F.lit(False)), THREADS, set_once
    )
