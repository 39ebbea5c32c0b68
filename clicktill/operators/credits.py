"""Attribution rules for crediting orders to ads.

*Shared credit* (main report): an order is paired with every customer who has its phone. Each pair
credits the last-touch ad of the order's psid or, if that is null, of the customer. A shared phone
therefore multiplies revenue, but not the order count.

*Any key* (lifetime view): an order matches, by psid or phone, every contact who has a touch.

*By owner* (reports that count each order once): an order's owner key is its psid, falling back to
its phone. A phone's touches are those of all customers who share it.

Placeholder phones are heavily skewed keys in both orders and customers. To avoid join fan-out,
totals are computed by multiplying counts; only the two ``*_pairs`` functions build the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.functions.numbers import coalesce_zero, total, sum_columns
from clicktill.operators.frames import union_by_name
from clicktill.operators.ranking import last_per_key
from clicktill.operators.sequences import as_of_join
from clicktill.operators.skew import (
    many_to_many_join,
    has_skewed_key,
    lookup_join,
    rows_per_task,
)
from clicktill.operators.touches import (
    get_last_touch_ads,
    last_touch,
    recency_sort_key,
    get_ad_touches,
)
from clicktill.sources.scratch import truncate_lineage


class AttributionLookups(NamedTuple):
    """Last-touch ad per psid, and customer counts (``pairs``) per phone and per phone and ad."""

    contact_ads: DataFrame
    shared_phones: DataFrame
    phone_ads: DataFrame


def order_totals(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``orders`` and sum ``revenue`` per key."""
    return orders.groupBy(*keys).agg(
        F.count("*").alias("orders"), *sum_columns("revenue")
    )


def shared_credit(
    orders: DataFrame,
    customers: DataFrame,
    referrals: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate distinct ``orders`` and paired ``revenue`` per ad and ``by`` order columns."""
    totals = order_totals(orders, "psid", "phone", *by)
    lookups = build_attribution_lookups(customers, referrals)
    if not by:
        # Customer counts per phone are used twice: to multiply revenue and to detect skew.
        lookups = lookups._replace(
            shared_phones=truncate_lineage(lookups.shared_phones)
        )
    return credit_totals(totals, lookups, by, _phone_holders(customers))


def build_attribution_lookups(
    customers: DataFrame, referrals: DataFrame
) -> AttributionLookups:
    ads = get_last_touch_ads(referrals).where(F.col("ad_id").isNotNull())
    customer_phones = _phone_holders(customers)
    pair_count = F.count("*").alias("pairs")
    return AttributionLookups(
        contact_ads=ads,
        shared_phones=customer_phones.groupBy("phone")
        .agg(pair_count)
        .where(F.col("pairs") > 1),
        phone_ads=customer_phones.join(ads, "psid")
        .groupBy("phone", "ad_id")
        .agg(pair_count),
    )


def credit_totals(
    totals: DataFrame,
    lookups: AttributionLookups,
    by: Sequence[str] = (),
    customer_phones: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`shared_credit` from :func:`order_totals` per psid, phone and ``by``.

    The result is linear in ``totals``, so negative totals retract earlier credit. Skewed phones
    are cheaper to detect in ``customer_phones`` than in lookups that are not yet materialized.
    Totals with a psid are computed once, and a single pass checks both join keys for skew.
    """
    psid_totals = truncate_lineage(totals.where(F.col("psid").isNotNull()))
    join_keys = psid_totals.unpivot([], ["psid", "phone"], "kind", "key")
    is_skewed = has_skewed_key(join_keys, join_keys.columns)
    credited = lookup_join(psid_totals, lookups.contact_ads, "psid", may_skew=is_skewed)
    psid_totals = lookup_join(
        credited,
        lookups.shared_phones,
        "phone",
        "left",
        counted_in=psid_totals,
        may_skew=is_skewed,
    )

    phone_totals = totals.where(F.col("psid").isNull())
    if by:
        credited_by_phone = many_to_many_join(lookups.phone_ads, phone_totals, "phone")
    else:
        skewed_phones = lookups.shared_phones.where(
            F.col("pairs") > rows_per_task(totals)
        )
        credited_by_phone = lookup_join(
            lookups.phone_ads,
            phone_totals,
            "phone",
            counted_in=customer_phones,
            may_skew=not skewed_phones.isEmpty(),
        )

    paired_revenue = total(F.col("revenue") * F.coalesce("pairs", F.lit(1)))
    return (
        union_by_name(psid_totals, credited_by_phone)
        .groupBy("ad_id", *by)
        .agg(*sum_columns("orders"), paired_revenue.alias("revenue"))
    )


def shared_credit_pairs(
    orders: DataFrame, customers: DataFrame, referrals: DataFrame
) -> DataFrame:
    """Return the order-customer pairs that :func:`shared_credit` aggregates, including null ads."""
    ads = get_last_touch_ads(referrals).withColumnRenamed("psid", "credited_psid")
    customer_phones = _phone_holders(customers).withColumnRenamed(
        "psid", "customer_psid"
    )
    orders = orders.select(
        "order_id",
        "phone",
        F.col("psid").alias("credited_psid"),
        _revenue(),
        "ordered_at",
    )
    credited_by_psid = lookup_join(orders, ads, "credited_psid")
    customer_ads = customer_phones.withColumn(
        "credited_psid", F.col("customer_psid")
    ).join(ads, "credited_psid")
    without_psid = orders.where(F.col("credited_psid").isNull()).drop("credited_psid")
    return union_by_name(
        many_to_many_join(credited_by_psid, customer_phones, "phone"),
        lookup_join(
            credited_by_psid,
            customer_phones.select("phone").distinct(),
            "phone",
            "left_anti",
        ),
        many_to_many_join(without_psid, customer_ads, "phone"),
    ).select(
        "order_id", "customer_psid", "credited_psid", "ad_id", "revenue", "ordered_at"
    )


def any_key_credit(
    orders: DataFrame, customers: DataFrame, referrals: DataFrame
) -> DataFrame:
    """Aggregate ``contacts``, distinct matched ``orders`` and ``revenue`` per last-touch ad."""
    contacts = _last_touch_with_phone(customers, referrals)
    # Keep psid-only matches. Orders that also match the contact's phone count in the phone join.
    psid_only_matches = lookup_join(
        order_totals(orders, "psid", "phone"),
        contacts.withColumnRenamed("phone", "held"),
        "psid",
    ).where(~_is_same_phone("held"))
    per_phone = (
        union_by_name(contacts, psid_only_matches.drop("psid"))
        .groupBy("ad_id", "phone")
        .agg(
            F.count("psid").alias("contacts"),
            total("orders").alias("direct_orders"),
            total("revenue").alias("direct_revenue"),
        )
    )
    phones = union_by_name(customers.select("phone"), orders)
    totals = order_totals(orders, "phone")
    matched = lookup_join(per_phone, totals, "phone", "left", counted_in=phones)
    # If one of the ad's contacts has this phone, its order count already includes the psid matches.
    distinct_orders = F.coalesce(
        F.when(F.col("contacts") > 0, F.col("orders")), "direct_orders"
    )
    return matched.groupBy("ad_id").agg(
        *sum_columns("contacts"),
        total(distinct_orders).alias("orders"),
        total(
            F.col("contacts") * coalesce_zero("revenue") + F.col("direct_revenue")
        ).alias("revenue"),
    )


def any_key_pairs(
    orders: DataFrame, customers: DataFrame, referrals: DataFrame
) -> DataFrame:
    """Return the matches that :func:`any_key_credit` aggregates, plus a row per unmatched contact.

    Psid and phone are joined separately because an OR condition would force a nested loop join.
    """
    contacts = _last_touch_with_phone(customers, referrals)
    orders = orders.select("order_id", "psid", "phone", _revenue())
    psid_matches = lookup_join(
        orders, contacts.withColumnRenamed("phone", "held"), "psid"
    ).withColumn("matched_on", F.when(_is_same_phone("held"), "both").otherwise("psid"))
    phone_only_matches = (
        many_to_many_join(
            orders.withColumnRenamed("psid", "order_psid"), contacts, "phone"
        )
        .where(~F.col("order_psid").eqNullSafe(F.col("psid")))
        .withColumn("matched_on", F.lit("phone"))
    )
    unmatched = contacts.join(orders.select("psid").distinct(), "psid", "left_anti")
    order_phones = orders.select("phone").distinct()
    unmatched = lookup_join(
        unmatched, order_phones, "phone", "left_anti", counted_in=customers
    )
    return union_by_name(psid_matches, phone_only_matches, unmatched).select(
        "psid", "order_id", "ad_id", "matched_on", "revenue"
    )


def owner() -> Column:
    """Return the ``owner`` key: the psid, falling back to the phone, or null if both are null."""
    return F.coalesce(owner_key("psid"), owner_key("phone")).alias("owner")


def owner_key(key_col: str) -> Column:
    """Prefix a ``psid`` or ``phone`` value with its column name so the key types cannot collide."""
    return F.concat(F.lit(f"{key_col}:"), key_col)


def explode_owner_keys(df: DataFrame) -> DataFrame:
    """Explode each row into one row per non-null ``owner`` key (psid and phone)."""
    owner_keys = F.explode(F.array(owner_key("psid"), owner_key("phone")))
    return df.withColumn("owner", owner_keys).where(F.col("owner").isNotNull())


def key_touches_by_owner(touches: DataFrame, customers: DataFrame) -> DataFrame:
    """Key each touch row by both its psid and the matching customer's phone."""
    with_phone = lookup_join(touches, _phone_holders(customers), "psid", "left")
    return explode_owner_keys(with_phone).drop("phone")


def single_credit(
    orders: DataFrame,
    customers: DataFrame,
    referrals: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`shared_credit`, but attribute each order only once, to its owner's last touch."""
    last_touches = last_touch(referrals, ["ad_id", "referred_at", "serial"])
    candidates = explode_owner_keys(
        last_touches.join(_phone_holders(customers), "psid", "left")
    )
    owner_ads = last_per_key(
        candidates, ["owner"], recency_sort_key(), ["ad_id"]
    ).dropna(subset="ad_id")
    join_fn = lookup_join if by else DataFrame.join
    credited = join_fn(order_totals(orders, owner(), *by), owner_ads, "owner")
    return credited.groupBy("ad_id", *by).agg(*sum_columns("orders", "revenue"))


def touch_before_order(
    orders: DataFrame, customers: DataFrame, referrals: DataFrame
) -> DataFrame:
    """As-of join each order to its owner's last touch at or before it, ignoring later clicks."""
    touches = get_ad_touches(referrals).select("psid", "ad_id", "referred_at", "serial")
    latest_per_timestamp = last_per_key(
        key_touches_by_owner(touches, customers),
        ["owner", "referred_at"],
        "serial",
        ["psid", "ad_id"],
    )
    keyed_orders = orders.select("order_id", "ordered_at", _revenue(), owner())
    return as_of_join(
        keyed_orders,
        latest_per_timestamp,
        "owner",
        "ordered_at",
        "referred_at",
        "backward",
    ).select("order_id", "ordered_at", "revenue", "psid", "ad_id", "referred_at")


def _phone_holders(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("phone").isNotNull()).select("psid", "phone")


def _last_touch_with_phone(customers: DataFrame, referrals: DataFrame) -> DataFrame:
    return last_touch(referrals, ["ad_id"]).join(
        _phone_holders(customers), "psid", "left"
    )


def _is_same_phone(other_col: str) -> Column:
    return F.coalesce(F.col("phone") == F.col(other_col), F.lit(False))


def _revenue() -> Column:
    return F.col("revenue").cast("bigint").alias("revenue")
