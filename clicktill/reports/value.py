"""Customer lifetime value (CLV), attributed to each customer's first-touch ad.

Customers are keyed by the phone number on their orders, so shared phones are not double-counted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktill.functions.numbers import ratio, total, sum_columns
from clicktill.functions.text import is_non_empty
from clicktill.functions.times import local_date, to_micros, micros_between
from clicktill.operators.credits import owner_key, order_totals, owner
from clicktill.operators.frames import union_by_name
from clicktill.operators.people import resolve_identities
from clicktill.operators.touches import (
    get_first_touch,
    get_first_touch_by_phone,
    first_touch_sort_key,
)
from clicktill.period import BUSINESS_TZ
from clicktill.sources.tables import Tables

# Label for customers with no known acquiring ad.
ORGANIC = "(organic/unknown)"
TOP_CUSTOMERS = 500

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def customer_value(tables: Tables) -> DataFrame:
    """Return each customer's acquiring ad, order count, CLV, and first and last order times."""
    return _get_phone_acquisitions(tables).select(
        "phone", "first_ad", "orders", "clv", "first_order", "last_order"
    )


def top_customers(tables: Tables, limit: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``limit`` customers by lifetime value, in descending order."""
    return customer_value(tables).orderBy(F.desc("clv"), "phone").limit(limit)


def clv_by_ad(tables: Tables) -> DataFrame:
    """Return customer and order counts with total and average CLV per acquiring ad."""
    ad_totals = (
        _get_phone_acquisitions(tables)
        .groupBy(_ad_or_organic())
        .agg(F.count("*").alias("customers"), *sum_columns("clv", "orders"))
    )
    return ad_totals.select(
        "first_ad",
        "customers",
        "clv",
        ratio("clv", "customers", 0).alias("avg_clv"),
        "orders",
    )


def person_clv_by_ad(tables: Tables) -> DataFrame:
    """Aggregate CLV per acquiring ad after identity resolution.

    Includes orders with a secondary phone or no phone. Orders that can only be matched through a
    placeholder phone are excluded.
    """
    identities = resolve_identities(tables.customers, tables.orders)
    person_lookup = union_by_name(identities.psids, identities.phones).select(
        owner(), "person_id", F.lit(True).alias("is_linked")
    )
    orders = tables.orders.withColumns(
        {key: F.nullif(key, F.lit("")) for key in ("psid", "phone")}
    )
    first_touches = get_first_touch(
        tables.referrals, ["ad_id", "referred_at", "serial"]
    ).select(
        owner_key("psid").alias("owner"),
        "ad_id",
        first_touch_sort_key().alias("seniority"),
    )
    facts = union_by_name(order_totals(orders, owner()), first_touches).join(
        person_lookup, "owner", "left"
    )
    # Treat a phone with no linked psid as a separate person.
    person_key = F.when(F.col("is_linked"), owner_key("person_id")).otherwise(
        F.col("owner")
    )
    return (
        facts.where(person_key.isNotNull())
        .groupBy(person_key)
        .agg(
            F.min_by("ad_id", "seniority").alias("first_ad"),
            *sum_columns("orders", "revenue"),
        )
        .where(F.col("orders") > 0)
        .groupBy(_ad_or_organic())
        .agg(
            F.count("*").alias("persons"),
            *sum_columns("orders"),
            total("revenue").alias("clv"),
        )
    )


def acquisition_cohorts(tables: Tables, tz: str = BUSINESS_TZ) -> DataFrame:
    """Return monthly and cumulative revenue by first-order cohort and channel (ads or organic)."""
    month = F.trunc("day", "month").alias("month")
    monthly_totals = order_totals(_get_orders_with_day(tables, tz), "phone", month)
    cohort_month = F.min("month").over(Window.partitionBy("phone"))
    cohort_totals = (
        monthly_totals.withColumn("cohort_month", cohort_month)
        .join(
            get_first_touch_by_phone(tables.customers, tables.referrals),
            "phone",
            "left",
        )
        .groupBy(
            "cohort_month",
            F.when(F.col("first_ad").isNull(), "organic")
            .otherwise("ads")
            .alias("channel"),
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .agg(F.count("*").alias("buyers"), *sum_columns("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month", "channel").orderBy(
        "month_offset"
    )
    return cohort_totals.select(
        "cohort_month",
        "channel",
        "month_offset",
        # Every member orders in the first month, so that month's buyer count is the cohort size.
        F.first("buyers").over(cohort_window).alias("cohort_size"),
        "buyers",
        "revenue",
        F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
    )


def ad_payback(tables: Tables, tz: str = BUSINESS_TZ) -> DataFrame:
    """Find the first date cumulative revenue covers total spend, for each ad with spend."""
    spend_by_ad = (
        tables.spend.groupBy("ad_id")
        .agg(
            *sum_columns("spend"),
            F.min(F.when(F.col("spend") > 0, F.col("date"))).alias("first_spend_date"),
        )
        .where(F.col("spend") > 0)
    )
    daily_revenue = (
        order_totals(_get_orders_with_day(tables, tz), "phone", "day")
        .join(get_first_touch_by_phone(tables.customers, tables.referrals), "phone")
        .groupBy(F.col("first_ad").alias("ad_id"), "day")
        .agg(*sum_columns("revenue"))
        .withColumn(
            "so_far", F.sum("revenue").over(Window.partitionBy("ad_id").orderBy("day"))
        )
    )
    payback_date = F.min(F.when(F.col("so_far") >= F.col("spend"), F.col("day")))
    return (
        spend_by_ad.join(daily_revenue, "ad_id", "left")
        .groupBy(*spend_by_ad.columns)
        .agg(*sum_columns("revenue"), payback_date.alias("payback_date"))
        .withColumn("days_to_payback", F.datediff("payback_date", "first_spend_date"))
    )


def time_to_order(tables: Tables) -> DataFrame:
    """Estimate median and p90 hours from click to first order, and median CLV, per acquiring ad."""
    hours_to_order = micros_between("referred_at", "first_order") / to_micros(
        timedelta(hours=1)
    )
    ad_quantiles = (
        _get_phone_acquisitions(tables)
        .where(
            F.col("first_ad").isNotNull()
            & (F.col("referred_at") <= F.col("first_order"))
        )
        .groupBy("first_ad")
        .agg(
            F.count("*").alias("customers"),
            F.percentile_approx(hours_to_order, [0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "hours"
            ),
            F.percentile_approx("clv", 0.5, _QUANTILE_ACCURACY).alias("median_clv"),
        )
    )
    return ad_quantiles.select(
        "first_ad",
        "customers",
        F.get("hours", 0).alias("median_hours"),
        F.get("hours", 1).alias("p90_hours"),
        F.col("median_clv").cast("double"),
    )


def _get_phone_acquisitions(tables: Tables) -> DataFrame:
    clv_by_phone = (
        tables.orders.where(is_non_empty("phone"))
        .groupBy("phone")
        .agg(
            F.count("*").alias("orders"),
            total("revenue").alias("clv"),
            F.min("ordered_at").alias("first_order"),
            F.max("ordered_at").alias("last_order"),
        )
    )
    return clv_by_phone.join(
        get_first_touch_by_phone(tables.customers, tables.referrals), "phone", "left"
    )


def _get_orders_with_day(tables: Tables, tz: str) -> DataFrame:
    orders = tables.orders.where(
        is_non_empty("phone") & F.col("ordered_at").isNotNull()
    )
    return orders.withColumn("day", local_date("ordered_at", tz))


def _ad_or_organic() -> Column:
    return F.coalesce("first_ad", F.lit(ORGANIC)).alias("first_ad")
