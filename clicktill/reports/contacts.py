"""Contact reports: activity, new versus returning status, and ad attribution.

A *contact* is one psid, and a "conversation" in these reports is a contact with an inbound message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktill.functions.numbers import percent, total, sum_columns
from clicktill.functions.times import local_clock
from clicktill.operators.messages import (
    active_contacts,
    contact_days,
    first_message,
    filter_inbound,
    filter_inbound_with_sender_and_time,
)
from clicktill.operators.touches import (
    flag_touched,
    get_last_touch_ads,
    last_touch,
    recency_sort_key,
    first_touch_sort_key,
    get_touched_contacts,
    get_ad_touches,
)
from clicktill.period import BUSINESS_TZ, Period
from clicktill.sources.scratch import truncate_lineage
from clicktill.sources.tables import Tables


def period_contacts(tables: Tables, period: Period) -> DataFrame:
    """Count the period's conversations and new contacts by ``is_touched`` and last-touch ad.

    Messages with a null psid count as at most one new contact, and never as a conversation.
    """
    return (
        active_contacts(tables.messages, period)
        .join(flag_touched(get_last_touch_ads(tables.referrals)), "psid", "left")
        .groupBy("is_touched", "ad_id")
        .agg(
            F.count("psid").alias("conversations"),
            F.count_if("is_new").alias("new_contacts"),
        )
    )


def contact_metrics(counts: DataFrame, period: Period) -> DataFrame:
    """Aggregate :func:`period_contacts` into one row of total, new and returning contact counts."""
    returning_count = F.greatest(
        total("conversations") - total("new_contacts"), F.lit(0)
    )
    return counts.agg(
        *period.labels(),
        total("conversations").alias("total_conversations"),
        total("new_contacts").alias("new_contacts"),
        returning_count.alias("returning_contacts"),
        total(F.when(F.col("is_touched"), F.col("new_contacts"))).alias(
            "new_contacts_from_ads"
        ),
    )


def conversations_by_ad(counts: DataFrame) -> DataFrame:
    """Filter :func:`period_contacts` to ad-attributed rows, including those with a null ad id."""
    return counts.where("is_touched").drop("is_touched")


def contacts_by_ad(tables: Tables) -> DataFrame:
    """Count all-time contacts per last-touch ad, with or without messages, largest count first."""
    return (
        last_touch(tables.referrals, ["ad_id"])
        .groupBy("ad_id")
        .agg(F.count("*").alias("contacts"))
        .orderBy(F.desc("contacts"), "ad_id")
    )


def contact_profile(tables: Tables, period: Period) -> DataFrame:
    """Return activity, period status and first and last ad per contact with an inbound message."""
    activity = (
        filter_inbound(tables.messages)
        .where(F.col("psid").isNotNull())
        .groupBy("psid")
        .agg(
            F.count("*").alias("inbound_messages"),
            F.min("sent_at").alias("first_inbound_at"),
            F.max("sent_at").alias("last_inbound_at"),
            F.bool_or(period.contains("sent_at")).alias("is_active"),
        )
    )
    contact_ads = (
        get_ad_touches(tables.referrals)
        .groupBy("psid")
        .agg(
            F.min_by("ad_id", first_touch_sort_key()).alias("first_ad"),
            F.max_by("ad_id", recency_sort_key()).alias("last_ad"),
        )
    )
    status = (
        F.when(period.contains("first_inbound_at"), "new")
        .when(F.col("is_active"), "returning")
        .otherwise("inactive")
    )
    return activity.join(flag_touched(contact_ads), "psid", "left").select(
        "psid",
        "inbound_messages",
        "first_inbound_at",
        "last_inbound_at",
        status.alias("status"),
        F.col("is_touched").isNotNull().alias("from_ads"),
        "first_ad",
        "last_ad",
    )


def attributed_contacts(tables: Tables) -> DataFrame:
    """Return ad-attributed contacts with a preview of their first message, latest touch first."""
    return (
        last_touch(tables.referrals, ["ad_id", "referred_at"])
        .join(first_message(tables.messages), "psid", "left")
        .orderBy(F.desc_nulls_first("referred_at"), "psid")
    )


def latest_conversations(
    tables: Tables, limit: int = 5, tz: str = BUSINESS_TZ
) -> DataFrame:
    """Return the most recently active contacts with their first message and ads/organic origin."""
    messages = filter_inbound_with_sender_and_time(tables.messages)
    recency_order = [F.desc("last_inbound_at"), F.asc("psid")]
    latest_contacts = truncate_lineage(
        messages.groupBy("psid")
        .agg(F.max("sent_at").alias("last_inbound_at"))
        .orderBy(*recency_order)
        .limit(limit)
    )
    # Collect the few psids as literals so Parquet predicate pushdown can skip most row groups.
    psid_filter = F.col("psid").isin([row.psid for row in latest_contacts.collect()])
    first_messages = first_message(messages.where(psid_filter))
    touched_contacts = get_touched_contacts(tables.referrals.where(psid_filter))
    return (
        latest_contacts.join(first_messages, "psid")
        .join(touched_contacts, "psid", "left")
        .select(
            F.row_number().over(Window.orderBy(*recency_order)).alias("list_rank"),
            F.right("psid", F.lit(6)).alias("psid_tail"),
            "first_message",
            F.when(F.col("is_touched"), "ads").otherwise("organic").alias("origin"),
            "last_inbound_at",
            local_clock("last_inbound_at", tz).alias("local_time"),
        )
    )


def daily_kpis(tables: Tables, tz: str = BUSINESS_TZ) -> DataFrame:
    """Count active contacts, ad-attributed contacts and their distinct ads per local day."""
    return kpis_from_counts(daily_contacts_by_ad(tables.messages, tables.referrals, tz))


def daily_contacts_by_ad(
    messages: DataFrame, referrals: DataFrame, tz: str
) -> DataFrame:
    """Count contacts with inbound messages by ``day``, last-touch ``ad_id`` and ``is_touched``.

    Unlike the KPIs, these counts are additive across disjoint sets of contacts.
    """
    return (
        contact_days(filter_inbound_with_sender_and_time(messages), tz)
        .join(flag_touched(get_last_touch_ads(referrals)), "psid", "left")
        .groupBy("day", "ad_id", F.col("is_touched").isNotNull().alias("is_touched"))
        .agg(F.count("*").alias("contacts"))
    )


def kpis_from_counts(counts: DataFrame) -> DataFrame:
    """Roll :func:`daily_contacts_by_ad` up to the daily KPIs."""
    daily_totals = counts.groupBy("day").agg(
        *sum_columns("contacts"),
        total(F.when(F.col("is_touched"), F.col("contacts"))).alias(
            "contacts_from_ads"
        ),
        F.count("ad_id").alias("active_ads"),
    )
    return daily_totals.select(
        "day",
        "contacts",
        "contacts_from_ads",
        percent("contacts_from_ads", "contacts").alias("ads_share_pct"),
        "active_ads",
    )
