"""Last-touch return on ad spend (ROAS). Order attribution rules are in ``operators.credits``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktill.functions.numbers import coalesce_zero, ratio, roas, sum_columns
from clicktill.functions.times import local_date
from clicktill.operators import credits
from clicktill.operators.frames import union_by_name
from clicktill.operators.touches import last_touch
from clicktill.period import BUSINESS_TZ, Period
from clicktill.reports.contacts import conversations_by_ad, period_contacts
from clicktill.sources.tables import Tables

_RESTATED_METRICS = ("spend", "conversations", "orders", "revenue")


def spend_by_ad(spend: DataFrame, period: Period | None = None) -> DataFrame:
    """Sum spend and platform-reported conversations per ad, optionally within a period."""
    if period:
        spend = spend.where(period.contains_date("date"))
    return spend.groupBy("ad_id").agg(*sum_columns("spend", "results_msg"))


def revenue_by_ad(
    tables: Tables, period: Period, *, single_credit: bool = False
) -> DataFrame:
    """Sum the period's orders and revenue per last-touch ad, even if the touch follows the order.

    Orders with a shared phone can be counted multiple times unless ``single_credit`` is set.
    """
    credit_fn = credits.single_credit if single_credit else credits.shared_credit
    orders = tables.orders.where(period.contains("ordered_at"))
    return credit_fn(orders, tables.customers, tables.referrals)


def ad_attribution(
    tables: Tables, period: Period, *, single_credit: bool = False
) -> DataFrame:
    """Build the main report: spend, conversations, orders, revenue and ROAS per ad with activity."""
    return _combine_measures(
        spend_by_ad(tables.spend, period),
        conversations_by_ad(period_contacts(tables, period)),
        revenue_by_ad(tables, period, single_credit=single_credit),
    ).withColumn("roas", roas())


def attribution_summary(ad_metrics: DataFrame) -> DataFrame:
    """Aggregate :func:`ad_attribution` into one row. ROAS is total revenue over total spend."""
    totals = ad_metrics.agg(
        *sum_columns("spend", "revenue"), F.count("*").alias("ads_count")
    )
    overall_roas = ratio("revenue", "spend", 2, half_even=True)
    return totals.select("spend", "revenue", overall_roas.alias("roas"), "ads_count")


def cost_per_acquisition(ad_metrics: DataFrame) -> DataFrame:
    """Compute cost per conversation and per order for each row of :func:`ad_attribution`."""
    return ad_metrics.select(
        "ad_id",
        "conversations",
        "spend",
        "orders",
        "roas",
        ratio("spend", "conversations", 0).alias("cost_per_conversation"),
        ratio("spend", "orders", 0).alias("cost_per_order"),
    )


def single_credit_attribution(tables: Tables, period: Period) -> DataFrame:
    """Compute spend, orders, revenue and ROAS per ad without double-counting orders."""
    return _combine_measures(
        spend_by_ad(tables.spend, period).select("ad_id", "spend"),
        revenue_by_ad(tables, period, single_credit=True),
    ).withColumn("roas", roas())


def lifetime_attribution(tables: Tables, *, single_credit: bool = False) -> DataFrame:
    """Compute all-time ROAS per last-touch ad, sorted by revenue descending.

    An order counts for every contact matching its psid or phone, unless ``single_credit`` is set.
    """
    sources = tables.orders, tables.customers, tables.referrals
    if single_credit:
        last_touches = last_touch(tables.referrals, ["ad_id"])
        contact_counts = last_touches.groupBy("ad_id").agg(
            F.count("psid").alias("contacts")
        )
        ad_metrics = union_by_name(contact_counts, credits.single_credit(*sources))
        ad_metrics = ad_metrics.groupBy("ad_id").agg(
            *sum_columns("contacts", "orders", "revenue")
        )
    else:
        ad_metrics = credits.any_key_credit(*sources)
    return (
        ad_metrics.join(spend_by_ad(tables.spend), "ad_id", "left")
        .select(*ad_metrics.columns, coalesce_zero("spend").alias("spend"))
        .withColumn("roas", roas())
        .orderBy(F.desc("revenue"), "ad_id")
    )


def products_by_ad(tables: Tables, period: Period) -> DataFrame:
    """Aggregate the period's orders and revenue by ad and raw ``products`` string."""
    orders = tables.orders.where(period.contains("ordered_at"))
    return credits.shared_credit(
        orders, tables.customers, tables.referrals, by=["products"]
    )


def items_by_ad(tables: Tables, period: Period | None = None) -> DataFrame:
    """Aggregate single-credit orders and revenue by ad and item, optionally within a period.

    ``products`` is normalized for case and whitespace, then split on commas and semicolons. The
    point-of-sale feed has no item prices, so revenue is split evenly across an order's distinct
    items. Orders with no items are grouped under a null item.
    """
    normalized = F.regexp_replace(F.lower("products"), r"(?U)\s+", " ")
    items = F.array_remove(
        F.array_distinct(F.split(F.trim(normalized), " ?[,;] ?")), ""
    )
    item_revenue = F.col("revenue").cast("decimal(20,0)") / F.greatest(
        F.size("items"), F.lit(1)
    )
    orders = (
        tables.orders.where(period.contains("ordered_at")) if period else tables.orders
    )
    return (
        credits.single_credit(
            orders, tables.customers, tables.referrals, by=["products"]
        )
        .withColumn("items", items)
        .withColumn("item", F.explode_outer("items"))
        .groupBy("ad_id", "item")
        .agg(
            *sum_columns("orders"), F.sum(item_revenue).cast("double").alias("revenue")
        )
    )


def daily_roas_trend(tables: Tables, tz: str = BUSINESS_TZ) -> DataFrame:
    """Compute each ad's daily spend, daily revenue and ROAS over a trailing seven-day window."""
    orders = tables.orders.where(F.col("ordered_at").isNotNull())
    orders = orders.withColumn("day", local_date("ordered_at", tz))
    daily_metrics = _combine_measures(
        tables.spend.select("ad_id", F.col("date").alias("day"), "spend"),
        credits.shared_credit(orders, tables.customers, tables.referrals, ["day"]).drop(
            "orders"
        ),
        by=("day",),
    )
    window_7d = (
        Window.partitionBy("ad_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_metrics.withColumns(
        {
            "spend_7d": F.sum("spend").over(window_7d),
            "revenue_7d": F.sum("revenue").over(window_7d),
        }
    ).withColumn("roas_7d", roas("revenue_7d", "spend_7d"))


def restatement(before: Tables, after: Tables, period: Period) -> DataFrame:
    """Return ads whose metrics for a period differ between two snapshots of the tables."""
    reports = (
        ad_attribution(tables, period).select(
            "ad_id",
            *(F.col(name).alias(f"{name}_{suffix}") for name in _RESTATED_METRICS),
        )
        for suffix, tables in (("before", before), ("after", after))
    )
    before_cols, after_cols = (
        [f"{name}_{suffix}" for name in _RESTATED_METRICS]
        for suffix in ("before", "after")
    )
    return (
        _combine_measures(*reports)
        .where(F.array(*before_cols) != F.array(*after_cols))
        .select(
            "ad_id", *(name for pair in zip(before_cols, after_cols) for name in pair)
        )
    )


def _combine_measures(*measure_dfs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Combine per-ad measures, filling missing values with 0 and dropping null ``ad_id`` rows.

    A union followed by an aggregation needs one shuffle, whereas outer joins need one per input.
    """
    unioned_df = union_by_name(*measure_dfs).where(F.col("ad_id").isNotNull())
    keys = ("ad_id", *by)
    return unioned_df.groupBy(*keys).agg(
        *sum_columns(*(c for c in unioned_df.columns if c not in keys))
    )
