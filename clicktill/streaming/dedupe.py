"""Deduplicate redelivered messages in the chat stream.

Spark's state store tracks the earliest arrival of each message id. There is no watermark because a
duplicate can arrive arbitrarily late. Each micro-batch looks up only its own ids, regardless of how
many have already been processed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.operators.chat import chat_messages, parse_chat
from clicktill.operators.frames import union_by_name
from clicktill.operators.merge import change_type
from clicktill.schemas import CHANGE, CHAT_PAYLOADS, Table
from clicktill.sources.feeds import stream_feed
from clicktill.sources.scratch import truncate_lineage
from clicktill.sources.store import Batch, Store
from clicktill.streaming.runner import CATCH_UP, StreamOptions, run_stream

UNIQUE_MESSAGES = Table(
    "unique_messages",
    {
        "message_id": "string",
        "psid": "string",
        "direction": "string",
        "body": "string",
        "sent_at": "timestamp",
        "received_at": "timestamp",
    },
    key=("message_id",),
    dated_by="received_at",
)

# Message ids already stored when a view was bootstrapped. Used once to seed its streaming state.
KNOWN_MESSAGES = Table("known_messages", {"message_id": "string"}, key=("message_id",))


def track_unique_messages(
    spark: SparkSession, chat_dir: str, view_dir: str, pace: StreamOptions = CATCH_UP
) -> DataFrame:
    """Maintain and return a table with the first delivery of each message."""

    def apply_micro_batch(batch: Batch, rows: DataFrame) -> None:
        batch.apply(UNIQUE_MESSAGES, get_first_deliveries(truncate_lineage(rows)))

    payloads = stream_feed(spark, CHAT_PAYLOADS, chat_dir, pace.max_files)
    messages = chat_messages(parse_chat(payloads)).select(
        *UNIQUE_MESSAGES.columns, "arrival"
    )
    view = Store(spark, view_dir)
    run_stream(
        with_first_delivery_changes(messages),
        view,
        UNIQUE_MESSAGES.name,
        apply_micro_batch,
        pace,
    )
    return view.read(UNIQUE_MESSAGES)


def with_first_delivery_changes(
    deliveries: DataFrame, known_dirs: Sequence[str] = ()
) -> DataFrame:
    """Return the delivery stream plus a ``change`` row for the first delivery of each message id.

    The change is an update if it supersedes a delivery that was read earlier but arrived later. Ids
    in ``known_dirs`` count as already delivered. Pass each micro-batch to
    :func:`get_first_deliveries`.
    """
    seed_streams = (
        stream_feed(deliveries.sparkSession, KNOWN_MESSAGES, path)
        for path in known_dirs
    )
    arrivals = union_by_name(deliveries.select("message_id", "arrival"), *seed_streams)
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_timestamp = F.current_timestamp()
    by_id = arrivals.withColumn("batch", batch_timestamp).groupBy("message_id")
    by_id = by_id.agg(
        F.min(F.struct("arrival", "batch")).alias("winner"),
        change_type(F.min("batch") != F.max("batch")),
    )
    changes = by_id.where(F.col("winner.batch") == batch_timestamp).select(
        "winner.arrival", CHANGE
    )
    return union_by_name(deliveries, changes.dropna())


def get_first_deliveries(df: DataFrame) -> DataFrame:
    """Return the first deliveries as a change set for a message table.

    ``df`` must be a materialized micro-batch of :func:`with_first_delivery_changes`.
    """
    is_change = F.col(CHANGE).isNotNull()
    deliveries = df.where(~is_change & F.col("message_id").isNotNull()).drop(CHANGE)
    changes = df.where(is_change).select("arrival", CHANGE)
    return deliveries.dropDuplicates(["arrival"]).join(changes, "arrival")
