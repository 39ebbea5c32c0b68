"""Ad-to-purchase journey reports: conversion funnel, attribution models and Markov conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.functions.numbers import coalesce_zero, total, sum_columns
from clicktill.functions.text import is_non_empty
from clicktill.operators.credits import order_totals, key_touches_by_owner, owner
from clicktill.operators.frames import union_by_name
from clicktill.operators.markov import absorption_probability
from clicktill.operators.messages import filter_inbound
from clicktill.operators.sequences import with_previous
from clicktill.operators.skew import lookup_join
from clicktill.operators.touches import (
    get_last_touch_ads,
    recency_sort_key,
    first_touch_sort_key,
    get_ad_touches,
)
from clicktill.sources.scratch import truncate_lineage, materialize_scratch_table
from clicktill.sources.tables import Tables


def ad_funnel(tables: Tables) -> DataFrame:
    """Count contacts per last-touch ad at each stage: click, message, phone, order and reorder."""
    last_touches = get_last_touch_ads(tables.referrals).where(
        F.col("ad_id").isNotNull()
    )
    senders = (
        filter_inbound(tables.messages)
        .select("psid")
        .distinct()
        .withColumn("wrote", F.lit(True))
    )
    wrote_with_phone = F.col("wrote") & F.col("phone").isNotNull()
    return (
        _with_order_count(last_touches.join(senders, "psid", "left"), tables)
        .groupBy("ad_id")
        .agg(
            F.count("*").alias("touched"),
            F.count("wrote").alias("wrote"),
            F.count_if(wrote_with_phone).alias("with_phone"),
            F.count_if(wrote_with_phone & (F.col("orders") >= 1)).alias("buyers"),
            F.count_if(wrote_with_phone & (F.col("orders") >= 2)).alias(
                "repeat_buyers"
            ),
        )
    )


def touch_model_comparison(tables: Tables) -> DataFrame:
    """Compare each ad's revenue under first-touch, last-touch and linear attribution."""
    clicks = _get_ad_clicks(tables).select("psid", "ad_id", "referred_at", "serial")
    owner_ads = truncate_lineage(
        key_touches_by_owner(clicks, tables.customers)
        .groupBy("owner", "ad_id")
        .agg(
            F.min(first_touch_sort_key()).alias("earliest"),
            F.max(recency_sort_key()).alias("latest"),
        )
    )
    owners = owner_ads.groupBy("owner").agg(
        F.count("*").alias("ads"),
        F.min_by("ad_id", "earliest").alias("first_ad"),
        F.max_by("ad_id", "latest").alias("last_ad"),
    )
    buyers = owners.join(order_totals(tables.orders, owner()), "owner")
    ad_id, revenue = F.col("ad_id"), F.col("revenue")
    # Use decimals for a deterministic total; a sum of doubles depends on row order.
    linear_share = revenue.cast("decimal(20,0)") / F.col("ads")
    return (
        lookup_join(owner_ads, buyers, "owner")
        .groupBy("ad_id")
        .agg(
            total(F.when(ad_id == F.col("first_ad"), revenue)).alias(
                "first_touch_revenue"
            ),
            total(F.when(ad_id == F.col("last_ad"), revenue)).alias(
                "last_touch_revenue"
            ),
            F.sum(linear_share).cast("double").alias("even_revenue"),
            total("orders").alias("orders_touched"),
        )
    )


def journey_conversion_chance(tables: Tables) -> DataFrame:
    """Estimate each ad's eventual conversion probability from observed ad-to-ad transitions.

    A journey is a contact's ads in chronological order, with consecutive duplicates collapsed.
    Modeling journeys as a Markov chain also credits ads that assist a later conversion.
    """
    clicks = _get_ad_clicks(tables).dropna(subset=["psid", "referred_at"])
    steps = with_previous(
        clicks.select("psid", "ad_id", "referred_at", "serial"),
        keys=["psid"],
        order=["referred_at", "serial"],
        value="ad_id",
        name="state",
    )
    transitions = steps.where(F.col("state") != F.col("ad_id")).select(
        "state", F.col("ad_id").alias("next")
    )
    outcomes = _with_order_count(get_last_touch_ads(clicks), tables).select(
        F.col("ad_id").alias("state"), (F.col("orders") > 0).alias("bought")
    )
    outgoing_counts = materialize_scratch_table(
        union_by_name(transitions, outcomes)
        .groupBy("state", "next")
        .agg(F.count("*").alias("times"), F.count_if("bought").alias("successes"))
    )
    states = outgoing_counts.groupBy("state").agg(
        total("times").alias("visits"), *sum_columns("successes")
    )
    transition_counts = outgoing_counts.where(F.col("next").isNotNull()).drop(
        "successes"
    )
    return states.join(
        absorption_probability(states, transition_counts), "state"
    ).select(
        F.col("state").alias("ad_id"),
        "visits",
        F.col("successes").alias("direct_conversions"),
        F.col("chance").alias("conversion_chance"),
    )


def _get_ad_clicks(tables: Tables) -> DataFrame:
    return get_ad_touches(tables.referrals).where(F.col("ad_id").isNotNull())


def _with_order_count(contacts: DataFrame, tables: Tables) -> DataFrame:
    """Add each contact's ``phone`` and the number of ``orders`` matching their psid or phone."""
    phones = tables.customers.where(is_non_empty("phone")).select("psid", "phone")
    psid_order_totals = order_totals(
        tables.orders.where(F.col("psid").isNotNull()), "psid", "phone"
    )
    psid_only_counts = (
        psid_order_totals.join(phones, ["psid", "phone"], "left_anti")
        .groupBy("psid")
        .agg(total("orders").alias("by_psid"))
    )
    counts_by_phone = tables.orders.groupBy("phone").agg(F.count("*").alias("by_phone"))
    enriched_contacts = contacts.join(phones, "psid", "left").join(
        psid_only_counts, "psid", "left"
    )
    return lookup_join(
        enriched_contacts, counts_by_phone, "phone", "left", counted_in=phones
    ).select(
        *contacts.columns,
        "phone",
        (coalesce_zero("by_psid") + coalesce_zero("by_phone")).alias("orders"),
    )
