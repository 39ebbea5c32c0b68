"""Sessionization of each contact's messages into conversations, as counted by the ad platform."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktill.functions.numbers import sum_columns
from clicktill.functions.times import to_micros, micros_between
from clicktill.operators.messages import filter_inbound_with_sender_and_time
from clicktill.operators.ranking import last_per_key
from clicktill.operators.sequences import as_of_join
from clicktill.operators.touches import ATTRIBUTION_WINDOW, get_ad_touches
from clicktill.sources.tables import Tables


def chat_sessions(
    tables: Tables, session_gap: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Sessionize each contact's inbound messages, splitting on gaps of at least ``session_gap``.

    Returns one row per session, attributed to the latest touch at or before the session's end.
    Touches that precede its start by ``session_gap`` or more are ignored.
    """
    gap_micros = to_micros(session_gap)
    contact_window = Window.partitionBy("psid").orderBy("started_at")
    time_bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    is_same_session = (
        micros_between(F.lag("ended_at").over(contact_window), "started_at")
        < gap_micros
    )
    # Pre-aggregate into gap-sized time buckets. A bucket cannot contain a session boundary, so the
    # window function only needs one row per bucket.
    sessions = (
        filter_inbound_with_sender_and_time(tables.messages)
        .withColumns(dict.fromkeys(("started_at", "ended_at"), F.col("sent_at")))
        .groupBy(
            "psid",
            F.unix_micros("sent_at") - F.pmod(F.unix_micros("sent_at"), gap_micros),
        )
        .agg(*time_bounds, F.count("*").alias("messages"))
        .withColumn("opens", ~is_same_session.eqNullSafe(True))
        .withColumn("session_no", F.count_if("opens").over(contact_window).cast("int"))
        .groupBy("psid", "session_no")
        .agg(*time_bounds, *sum_columns("messages"))
    )
    clicks = last_per_key(
        get_ad_touches(tables.referrals), ["psid", "referred_at"], "serial", ["ad_id"]
    )
    is_recent = micros_between("referred_at", "started_at") < gap_micros
    touch_columns = (
        F.when(is_recent, F.col(name)).alias(name) for name in ("ad_id", "referred_at")
    )
    matched = as_of_join(
        sessions, clicks, "psid", "ended_at", "referred_at", "backward"
    )
    return matched.select(*sessions.columns, *touch_columns)
