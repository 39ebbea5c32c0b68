"""Incrementally maintain the dashboard's daily KPIs, restating past days for late events.

A new click re-attributes a contact on every day they sent a message, so no window can be finalized.
Instead, the view stores one row per contact with their active days and last touch. Each micro-batch
subtracts the old versions of changed rows from the counts and adds the new versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.numbers import sum_columns
from clicktill.functions.times import local_date
from clicktill.operators.chat import chat_messages, parse_chat, extract_referrals
from clicktill.operators.frames import union_by_name
from clicktill.operators.merge import change_type
from clicktill.operators.messages import filter_inbound
from clicktill.operators.referrals import to_referral_rows
from clicktill.operators.touches import get_ad_touches
from clicktill.period import BUSINESS_TZ
from clicktill.reports.contacts import kpis_from_counts
from clicktill.schemas import ARRIVAL, CHAT_PAYLOADS, Table, to_ddl
from clicktill.sources.feeds import stream_feed
from clicktill.sources.scratch import truncate_lineage
from clicktill.sources.store import Batch, MergeResult, Store
from clicktill.sources.tables import Tables, conform_to_schema
from clicktill.streaming.dedupe import (
    KNOWN_MESSAGES,
    get_first_deliveries,
    with_first_delivery_changes,
)
from clicktill.streaming.runner import CATCH_UP, StreamOptions, run_stream

# Field order matters: structs compare field by field, so the maximum is the latest touch.
_TOUCH_COLUMNS = {
    "referred_at": "timestamp",
    "first_arrival": ARRIVAL,
    "id": "bigint",
    "ad_id": "string",
}

CONTACT_DAYS = Table(
    "contact_days",
    {
        "psid": "string",
        "days": "array<struct<day: date, messages: bigint>>",
        "last_day": "date",
        "touch": f"struct<{to_ddl(_TOUCH_COLUMNS)}>",
    },
    key=("psid",),
    dated_by="last_day",
)

# How each streamed message was counted, so it can be retracted if an earlier delivery is read later.
MESSAGE_DAYS = Table(
    "message_days",
    {"message_id": "string", "psid": "string", "direction": "string", "day": "date"},
    key=("message_id",),
    dated_by="day",
)

DAILY_AD_CONTACTS = Table(
    "daily_ad_contacts",
    {"day": "date", "ad_id": "string", "is_touched": "boolean", "contacts": "bigint"},
    key=("day", "ad_id", "is_touched"),
)

DAILY_KPIS = Table(
    "daily_kpis",
    {
        "day": "date",
        "contacts": "bigint",
        "contacts_from_ads": "bigint",
        "ads_share_pct": "double",
        "active_ads": "bigint",
    },
    key=("day",),
)


def track_daily_kpis(
    spark: SparkSession,
    chat_dir: str,
    store_dir: str,
    view_dir: str,
    pace: StreamOptions = CATCH_UP,
    tz: str = BUSINESS_TZ,
) -> DataFrame:
    """Maintain the daily KPIs in ``view_dir`` and return them.

    The view is bootstrapped from the tables in ``store_dir`` on the first run and never reads them
    again.
    """
    view = Store(spark, view_dir)
    with view.batch() as batch:
        if not batch.has_table(DAILY_KPIS):
            _start(batch, Store(spark, store_dir).tables(), tz)
    payloads = stream_feed(spark, CHAT_PAYLOADS, chat_dir, pace.max_files)
    messages = chat_messages(parse_chat(payloads)).withColumn(
        "day", local_date("sent_at", tz)
    )
    messages = messages.select(*MESSAGE_DAYS.columns, "arrival")
    clicks = _get_click_touches(to_referral_rows(extract_referrals(payloads)))
    events = union_by_name(
        with_first_delivery_changes(messages, batch.folders(KNOWN_MESSAGES)), clicks
    )
    run_stream(events, view, DAILY_KPIS.name, _apply_micro_batch, pace)
    return view.read(DAILY_KPIS)


def _start(batch: Batch, tables: Tables, tz: str) -> None:
    batch.append(KNOWN_MESSAGES, tables.messages)
    messages = tables.messages.withColumn("day", local_date("sent_at", tz))
    updates = union_by_name(
        _get_message_deltas(messages, 1), _get_click_touches(tables.referrals)
    )
    empty_df = batch.read(CONTACT_DAYS)
    _update_daily_kpis(
        batch,
        MergeResult(
            batch.append(CONTACT_DAYS, _merge_contact_updates(empty_df, updates)),
            empty_df,
        ),
    )


def _apply_micro_batch(batch: Batch, rows: DataFrame) -> None:
    events = truncate_lineage(rows)
    messages = batch.apply(MESSAGE_DAYS, get_first_deliveries(events))
    clicks = events.select("psid", "touch").dropna()
    updates = union_by_name(
        _get_message_deltas(messages.new, 1),
        _get_message_deltas(messages.replaced, -1),
        clicks,
    )
    _update_daily_kpis(
        batch, batch.merge(CONTACT_DAYS, updates, _merge_contact_updates)
    )


def _get_message_deltas(messages: DataFrame, sign: int) -> DataFrame:
    return (
        filter_inbound(messages)
        .select("psid", "day", F.lit(sign).alias("messages"))
        .dropna()
    )


def _get_click_touches(referrals: DataFrame) -> DataFrame:
    clicks = conform_to_schema(
        get_ad_touches(referrals), {"psid": "string", **_TOUCH_COLUMNS}
    )
    return clicks.select("psid", F.struct(*_TOUCH_COLUMNS).alias("touch")).dropna()


def _merge_contact_updates(stored: DataFrame, news: DataFrame) -> DataFrame:
    stored_days = stored.select(
        "psid", "touch", F.lit(True).alias("is_stored"), F.inline_outer("days")
    )
    contact_aggs = F.max("touch").alias("touch"), F.max("is_stored").alias("is_stored")
    active_day = F.when(F.col("messages") > 0, F.struct("day", "messages"))
    return (
        union_by_name(stored_days, news)
        .groupBy("psid", "day")
        .agg(*sum_columns("messages"), *contact_aggs)
        .groupBy("psid")
        .agg(
            F.collect_list(active_day).alias("days"),
            F.max("day").alias("last_day"),
            *contact_aggs,
        )
        .select("*", change_type(F.col("is_stored")))
    )


def _update_daily_kpis(batch: Batch, contacts: MergeResult) -> None:
    def get_contact_deltas(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            F.explode("days.day").alias("day"),
            "touch.ad_id",
            F.col("touch").isNotNull().alias("is_touched"),
            F.lit(sign).alias("contacts"),
        )

    deltas = get_contact_deltas(contacts.new, 1), get_contact_deltas(
        contacts.replaced, -1
    )
    counts = (
        union_by_name(batch.read(DAILY_AD_CONTACTS), *deltas)
        .groupBy(*DAILY_AD_CONTACTS.key)
        .agg(*sum_columns("contacts"))
    )
    updated_counts = batch.replace(
        DAILY_AD_CONTACTS, counts.where(F.col("contacts") > 0)
    )
    batch.replace(DAILY_KPIS, kpis_from_counts(updated_counts))
