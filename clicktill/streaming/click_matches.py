"""Incrementally match each ad click to the first message that follows it.

A stream-stream join would pair each of a contact's clicks with every message, and its watermark
would drop late rows. Instead, each micro-batch reruns an as-of join for only the affected contacts
and time range.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.times import to_micros, micros_between
from clicktill.operators.frames import union_by_name
from clicktill.operators.merge import change_type
from clicktill.operators.messages import filter_inbound_with_sender_and_time
from clicktill.operators.sequences import as_of_join
from clicktill.operators.skew import key_set
from clicktill.operators.touches import ATTRIBUTION_WINDOW, get_ad_touches
from clicktill.schemas import MESSAGES, REFERRALS, Table
from clicktill.sources.feeds import stream_feed
from clicktill.sources.scratch import cached
from clicktill.sources.store import Batch, Store
from clicktill.streaming.runner import CATCH_UP, StreamOptions, run_stream

CLICKS = Table(
    "clicks",
    {"id": "bigint", "psid": "string", "ad_id": "string", "referred_at": "timestamp"},
    key=("id",),
    dated_by="referred_at",
)

INBOUND_TIMES = Table(
    "inbound_times",
    {"psid": "string", "message_id": "string", "sent_at": "timestamp"},
    key=("message_id",),
    dated_by="sent_at",
)

CLICK_MATCHES = Table(
    "click_matches",
    {**CLICKS.columns, **INBOUND_TIMES.columns},
    key=("id",),
    dated_by="referred_at",
)


def track_click_matches(
    spark: SparkSession,
    referrals_dir: str,
    messages_dir: str,
    view_dir: str,
    pace: StreamOptions = CATCH_UP,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Maintain and return a view of each click's earliest inbound message within ``window``.

    The view is stored in ``view_dir``. The two input folders must receive rows of the referrals and
    messages tables without duplicates.
    """
    clicks = get_ad_touches(
        stream_feed(spark, REFERRALS, referrals_dir, pace.max_files)
    )
    messages = filter_inbound_with_sender_and_time(
        stream_feed(spark, MESSAGES, messages_dir, pace.max_files)
    )
    events = union_by_name(
        clicks.dropna(subset=["psid", "referred_at"]).select(*CLICKS.columns),
        messages.select(*INBOUND_TIMES.columns),
    )
    view = Store(spark, view_dir)
    run_stream(
        events,
        view,
        CLICK_MATCHES.name,
        partial(_apply_micro_batch, window=to_micros(window)),
        pace,
    )
    return view.read(CLICK_MATCHES)


def _apply_micro_batch(batch: Batch, rows: DataFrame, window: int) -> None:
    new_events = union_by_name(
        batch.append(CLICKS, rows.where(F.col("referred_at").isNotNull())),
        batch.append(INBOUND_TIMES, rows.where(F.col("sent_at").isNotNull())),
    )
    event_time = F.unix_micros(F.coalesce("referred_at", "sent_at"))
    min_time, max_time = new_events.agg(F.min(event_time), F.max(event_time)).first()
    if min_time is None:
        return

    def read_in_range(table: Table, end_time: int, contacts: DataFrame) -> DataFrame:
        bounds = (
            F.timestamp_micros(F.lit(bound)) for bound in (min_time - window, end_time)
        )
        rows = batch.read(table).where(F.col(table.dated_by).between(*bounds))
        return rows.join(key_set(contacts, ["psid"]), "psid", "left_semi")

    with cached(read_in_range(CLICKS, max_time, new_events)) as clicks:
        if not clicks.count():
            return
        messages = (
            read_in_range(INBOUND_TIMES, max_time + window, clicks)
            .groupBy("psid", "sent_at")
            .agg(F.min("message_id").alias("message_id"))
        )
        candidates = as_of_join(
            clicks, messages, "psid", "referred_at", "sent_at", "forward"
        )
    matches = candidates.where(micros_between("referred_at", "sent_at") <= window)
    stored = read_in_range(CLICK_MATCHES, max_time, new_events).select(
        "id", F.col("message_id").alias("held")
    )
    changed = matches.join(stored, "id", "left").where(
        ~F.col("held").eqNullSafe(F.col("message_id"))
    )
    batch.apply(
        CLICK_MATCHES, changed.select("*", change_type(F.col("held").isNotNull()))
    )
