"""Incrementally maintain each contact's last-touch ad from clicks that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.numbers import sum_columns
from clicktill.operators.chat import extract_referrals
from clicktill.operators.frames import union_by_name
from clicktill.operators.merge import change_type
from clicktill.operators.referrals import to_referral_rows
from clicktill.operators.touches import recency_sort_key, get_ad_touches
from clicktill.schemas import ARRIVAL, CHAT_PAYLOADS, Table
from clicktill.sources.feeds import stream_feed
from clicktill.sources.scratch import cached
from clicktill.sources.store import Batch, Store
from clicktill.streaming.runner import CATCH_UP, StreamOptions, run_stream

LAST_TOUCHES = Table(
    "last_touches",
    {
        "psid": "string",
        "ad_id": "string",
        "ref": "string",
        "referred_at": "timestamp",
        "touches": "bigint",
    },
    key=("psid",),
    lineage=("first_arrival",),
    dated_by="referred_at",
)

# Clicks from the feed that the store had already ingested when the view was bootstrapped.
KNOWN_CLICKS = Table(
    "known_clicks",
    {"first_arrival": ARRIVAL},
    key=("first_arrival",),
    dated_by="first_arrival.received_at",
    key_fixes_date=True,
)


def track_last_touch(
    spark: SparkSession,
    chat_dir: str,
    store_dir: str,
    view_dir: str,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain each psid's latest touch and touch count in ``view_dir`` and return them.

    The view is bootstrapped from the referrals in ``store_dir`` on the first run and never reads
    them again. Feed clicks already included in those referrals are skipped.
    """
    view = Store(spark, view_dir)
    with view.batch() as batch:
        if not batch.has_table(LAST_TOUCHES):
            stored = get_ad_touches(Store(spark, store_dir).tables().referrals).dropna(
                subset="psid"
            )
            contacts = stored.groupBy("psid").agg(
                _latest_touch(recency_sort_key()), F.count("*").alias("touches")
            )
            batch.append(LAST_TOUCHES, contacts.select("*", "latest.*"))
            batch.append(KNOWN_CLICKS, stored.dropna(subset="first_arrival"))
    referrals = extract_referrals(
        stream_feed(spark, CHAT_PAYLOADS, chat_dir, pace.max_files)
    )
    run_stream(
        get_ad_touches(to_referral_rows(referrals)),
        view,
        LAST_TOUCHES.name,
        _apply_micro_batch,
        pace,
    )
    return view.read(LAST_TOUCHES)


def _apply_micro_batch(batch: Batch, rows: DataFrame) -> None:
    with cached(rows) as clicks:
        new_clicks = batch.unseen(KNOWN_CLICKS, clicks)
        batch.merge(
            LAST_TOUCHES, new_clicks.withColumn("touches", F.lit(1)), _merge_clicks
        )


def _merge_clicks(stored: DataFrame, clicks: DataFrame) -> DataFrame:
    return (
        union_by_name(stored.withColumn("is_stored", F.lit(True)), clicks)
        .groupBy("psid")
        .agg(
            _latest_touch(F.struct("referred_at", "first_arrival")),
            *sum_columns("touches"),
            change_type(F.count("is_stored") > 0),
        )
        .select("*", "latest.*")
    )


def _latest_touch(sort_key: Column) -> Column:
    return F.max_by(
        F.struct("ad_id", "ref", "referred_at", "first_arrival"), sort_key
    ).alias("latest")
