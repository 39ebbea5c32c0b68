"""First- and last-touch attribution for contacts and phones. A *touch* is a referral from an ad.

Touches are ranked over all history, regardless of the reporting period. A touch without an ad id is
still ranked and can be selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.functions.text import is_non_empty
from clicktill.operators.ranking import first_per_key, last_per_key

AD_SOURCE = "ADS"

# How long after a click the ad platform still attributes a new conversation to it.
ATTRIBUTION_WINDOW = timedelta(days=7)


def get_ad_touches(referrals: DataFrame) -> DataFrame:
    """Return ad referrals, with a ``serial`` column that breaks timestamp ties by arrival order.

    This matches id order unless batches were ingested out of order.
    """
    serial = F.struct(
        *(name for name in ("first_arrival", "id") if name in referrals.columns)
    )
    return referrals.where(F.col("source") == AD_SOURCE).withColumn("serial", serial)


def recency_sort_key() -> Column:
    """Return a sort key whose maximum is the last touch: time (nulls lowest), then ``serial``."""
    return F.struct("referred_at", "serial")


def first_touch_sort_key(tie_break: str = "serial") -> Column:
    """Return a sort key whose minimum is the first touch: time (nulls last), then ``tie_break``."""
    return F.struct(
        F.col("referred_at").isNull().alias("is_untimed"), "referred_at", tie_break
    )


def last_touch(
    referrals: DataFrame,
    columns: Sequence[str] = ("ad_id", "ref", "source", "referred_at"),
) -> DataFrame:
    """Return the latest touch for each psid. Touches with a null psid form one group."""
    return last_per_key(
        get_ad_touches(referrals), ["psid"], recency_sort_key(), columns
    )


def get_first_touch(
    referrals: DataFrame, columns: Sequence[str] = ("ad_id", "referred_at")
) -> DataFrame:
    """Return the earliest touch for each psid. Touches with a null psid form one group."""
    return first_per_key(
        get_ad_touches(referrals), ["psid"], first_touch_sort_key(), columns
    )


def get_last_touch_ads(referrals: DataFrame) -> DataFrame:
    """Return the last-touch ``ad_id`` for each non-null ``psid`` that has a touch."""
    return last_touch(referrals.where(F.col("psid").isNotNull()), ["ad_id"])


def get_touched_contacts(referrals: DataFrame) -> DataFrame:
    """Return each touched ``psid``. Cheaper than :func:`get_last_touch_ads` if no ad is needed."""
    return flag_touched(get_ad_touches(referrals).select("psid").distinct())


def flag_touched(contacts: DataFrame) -> DataFrame:
    """Add ``is_touched``, which after a left join is true for a match and null otherwise."""
    return contacts.withColumn("is_touched", F.lit(True))


def get_first_touch_by_phone(customers: DataFrame, referrals: DataFrame) -> DataFrame:
    """Return the earliest touch for each phone, across all psids that share it."""
    customer_phones = customers.where(is_non_empty("phone")).select("psid", "phone")
    first_touches = customer_phones.join(
        get_first_touch(referrals).withColumnRenamed("ad_id", "first_ad"), "psid"
    )
    return first_per_key(
        first_touches, ["phone"], first_touch_sort_key(tie_break="psid")
    )
