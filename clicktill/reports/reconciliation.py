"""Reconciliation of attributed revenue against point-of-sale revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.functions.numbers import coalesce_zero, total, sum_columns
from clicktill.operators.credits import order_totals, owner, explode_owner_keys
from clicktill.operators.skew import lookup_join
from clicktill.operators.touches import (
    flag_touched,
    get_last_touch_ads,
    get_touched_contacts,
)
from clicktill.sources.tables import Tables


def unattributed_revenue(tables: Tables) -> DataFrame:
    """Aggregate orders and revenue by branch and attribution status, counting each order once."""
    contacts = tables.customers.select("psid", "phone").join(
        flag_touched(get_last_touch_ads(tables.referrals)), "psid", "full"
    )
    owners = (
        explode_owner_keys(contacts)
        .groupBy("owner")
        .agg(F.count("ad_id").alias("with_ad"), F.count("is_touched").alias("touched"))
    )
    sales = order_totals(
        tables.orders, owner(), F.col("psid").isNull().alias("by_phone"), "branch"
    )
    status = (
        F.when(F.col("with_ad") > 0, "attributed")
        .when(F.col("touched") > 0, "touch_without_ad")
        .when(F.col("owner").isNull(), "no_key")
        .when(F.col("by_phone") & F.col("touched").isNull(), "unknown_phone")
        .otherwise("no_touch")
    )
    return (
        lookup_join(sales, owners, "owner", "left")
        .groupBy("branch", status.alias("status"))
        .agg(*sum_columns("orders", "revenue"))
    )


def shared_phones(tables: Tables) -> DataFrame:
    """Return phones shared by multiple customers and the revenue the main report double-counts."""
    customers_with_phone = tables.customers.where(F.col("phone").isNotNull())
    shared_phone_counts = (
        customers_with_phone.join(
            flag_touched(get_last_touch_ads(tables.referrals)), "psid", "left"
        )
        .groupBy("phone")
        .agg(
            F.count("*").alias("customers"),
            F.count("is_touched").alias("touched_customers"),
            F.count_distinct("ad_id").alias("ads"),
        )
        .where(F.col("customers") > 1)
    )
    sales = order_totals(tables.orders, "phone", "psid")
    revenue = F.col("revenue")
    sales_by_phone = (
        lookup_join(sales, get_touched_contacts(tables.referrals), "psid", "left")
        .groupBy("phone")
        .agg(
            *sum_columns("orders", "revenue"),
            total(F.when(F.col("psid").isNull(), revenue)).alias("per_touched_holder"),
            total(F.when(F.col("is_touched"), revenue)).alias("per_holder"),
        )
    )
    extra_touched = F.greatest(F.col("touched_customers") - 1, F.lit(0))
    extra_customers = F.col("customers") - 1
    excess_revenue = (
        F.col("per_touched_holder") * extra_touched
        + F.col("per_holder") * extra_customers
    )
    return shared_phone_counts.join(sales_by_phone, "phone", "left").select(
        *shared_phone_counts.columns,
        coalesce_zero("orders").alias("orders"),
        coalesce_zero("revenue").alias("revenue"),
        coalesce_zero(excess_revenue).alias("excess_revenue"),
    )
