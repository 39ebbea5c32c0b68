"""Approximate distinct active contacts over rolling windows, using daily HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.functions.times import local_date
from clicktill.operators.messages import filter_inbound_with_sender_and_time
from clicktill.period import BUSINESS_TZ

# 2^14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_contact_sketches(messages: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Return the exact inbound ``messages`` count and a ``sketch`` of senders per local ``day``."""
    return (
        filter_inbound_with_sender_and_time(messages)
        .groupBy(local_date("sent_at", tz).alias("day"))
        .agg(
            F.count("*").alias("messages"),
            # Hash first because the sketch ignores empty strings, which are valid psids.
            F.hll_sketch_agg(F.xxhash64("psid"), _SKETCH_BITS).alias("sketch"),
        )
    )


def rolling_contacts(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct ``contacts_<n>d`` over the n days ending on each day that has a sketch."""
    day_offset = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("sketch")))
        ).alias(f"contacts_{days}d")
        for days in window_sizes
    )
    return (
        exploded.groupBy(F.date_add("day", day_offset).alias("day"))
        .agg(
            F.max(F.when(day_offset == 0, F.col("messages"))).alias("messages"),
            *estimates,
        )
        .where(F.col("messages").isNotNull())
    )
