"""Attribution coverage: the share of chat contacts that can be attributed to an ad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.functions.numbers import percent
from clicktill.functions.text import is_non_empty
from clicktill.operators.messages import contact_days
from clicktill.operators.quarantine import filter_accepted
from clicktill.operators.touches import AD_SOURCE, get_touched_contacts
from clicktill.period import BUSINESS_TZ
from clicktill.sources.tables import Tables


def daily_coverage(tables: Tables, tz: str = "UTC") -> DataFrame:
    """Compute daily coverage of contacts with inbound or outbound messages, latest day first."""
    contacts = contact_days(tables.messages, tz)
    return _compute_coverage(contacts, tables.referrals, "day").orderBy(F.desc("day"))


def overall_coverage(tables: Tables) -> DataFrame:
    """Compute all-time coverage of contacts with inbound or outbound messages, as one row."""
    return _compute_coverage(
        tables.messages.select("psid").distinct(), tables.referrals
    )


def capture_fidelity(tables: Tables, tz: str = BUSINESS_TZ) -> DataFrame:
    """Compare ad-attributed contacts with platform-reported conversations per local day.

    A low percentage indicates missed referrals. It can exceed 100 because contacts are counted
    again when they message on later days.
    """
    coverage = _compute_coverage(
        contact_days(tables.messages, tz), tables.referrals, "day"
    )
    reported_counts = tables.spend.groupBy(F.col("date").alias("day")).agg(
        F.sum("results_msg").alias("reported_conversations")
    )
    return coverage.join(reported_counts, "day", "left").select(
        "day",
        "attributed_contacts",
        "reported_conversations",
        percent("attributed_contacts", "reported_conversations").alias("fidelity_pct"),
    )


def coverage_by_platform(chat_items: DataFrame) -> DataFrame:
    """Compute the share of ad-referred contacts that have an ad id, per page and platform.

    Uses raw events because stored referrals do not record their platform.
    """
    is_ad_referral = F.col("referral.is_traceable") & (
        F.col("referral.source") == AD_SOURCE
    )
    return (
        filter_accepted(chat_items)
        .groupBy("page_id", "platform", "psid")
        .agg(
            F.bool_or(~F.col("message.is_echo")).alias("wrote"),
            F.bool_or(is_ad_referral).alias("from_ad"),
            F.bool_or(is_ad_referral & is_non_empty("referral.ad_id")).alias(
                "has_ad_id"
            ),
        )
        .where("wrote")
        .groupBy("page_id", "platform")
        .agg(
            F.count("*").alias("contacts"),
            F.count_if("from_ad").alias("contacts_from_ads"),
            F.count_if("has_ad_id").alias("contacts_with_ad_id"),
        )
        .withColumn("ad_id_pct", percent("contacts_with_ad_id", "contacts_from_ads"))
    )


def _compute_coverage(
    contacts: DataFrame, referrals: DataFrame, *group_cols: str
) -> DataFrame:
    return (
        contacts.join(get_touched_contacts(referrals), "psid", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("psid").alias("contacts"),
            F.count("is_touched").alias("attributed_contacts"),
        )
        .withColumn("coverage_pct", percent("attributed_contacts", "contacts"))
    )
