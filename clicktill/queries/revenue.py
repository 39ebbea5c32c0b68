"""Revenue attribution queries: ROAS, customer lifetime value (CLV) and reconciliation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktill.operators import credits, touches
from clicktill.period import Period
from clicktill.plans import reporting
from clicktill.queries.defaults import ATTRIBUTION_PERIOD
from clicktill.queries.inputs import read_stored_tables
from clicktill.reports import (
    ad_figures,
    attribution,
    budget,
    journeys,
    reconciliation,
    value,
)
from clicktill.sources.scratch import new_scratch_path


def ad_attribution_report(
    spark: SparkSession, data_dir: str, period: Period = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Export and return each ad's spend, conversations, orders, revenue and last-touch ROAS."""
    export_dir = new_scratch_path(spark, "export")
    return reporting.export_ad_attribution(
        spark, data_dir, export_dir, period.since, period.until, period.tz
    )


def attribution_summary(
    spark: SparkSession, data_dir: str, period: Period = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Return the attribution report totals."""
    ad_metrics = attribution.ad_attribution(read_stored_tables(spark, data_dir), period)
    return attribution.attribution_summary(ad_metrics)


def cost_per_acquisition(
    spark: SparkSession, data_dir: str, period: Period = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Compute each ad's cost per conversation and per order."""
    ad_metrics = attribution.ad_attribution(read_stored_tables(spark, data_dir), period)
    return attribution.cost_per_acquisition(ad_metrics)


def single_credit_attribution(
    spark: SparkSession, data_dir: str, period: Period = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Compute last-touch ROAS without double-counting orders."""
    return attribution.single_credit_attribution(
        read_stored_tables(spark, data_dir), period
    )


def products_by_ad(
    spark: SparkSession, data_dir: str, period: Period = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Aggregate orders and revenue by ad and raw product string."""
    return attribution.products_by_ad(read_stored_tables(spark, data_dir), period)


def items_by_ad(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Aggregate orders and revenue by ad and individual item (service or product)."""
    return attribution.items_by_ad(read_stored_tables(spark, data_dir), period)


def ad_delivery(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute each ad's unit costs for platform-reported impressions, clicks and conversations."""
    return ad_figures.ad_delivery(read_stored_tables(spark, data_dir).spend, period)


def budget_advice(
    spark: SparkSession, data_dir: str, period: Period = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Recommend a budget action (scale, keep, wait, cut or stop) for each ad, with a reason."""
    return budget.budget_advice(read_stored_tables(spark, data_dir), period)


def lifetime_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time ROAS per last-touch ad, matching orders by psid or phone."""
    return attribution.lifetime_attribution(read_stored_tables(spark, data_dir))


def daily_roas_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's daily spend, daily revenue and rolling seven-day ROAS."""
    return attribution.daily_roas_trend(read_stored_tables(spark, data_dir))


def order_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts and ads credited for each order in the attribution report."""
    tables = read_stored_tables(spark, data_dir)
    return credits.shared_credit_pairs(
        tables.orders, tables.customers, tables.referrals
    )


def order_matches_any_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders matched to each contact by lifetime attribution."""
    tables = read_stored_tables(spark, data_dir)
    return credits.any_key_pairs(tables.orders, tables.customers, tables.referrals)


def touch_before_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the last ad clicked before it was placed."""
    tables = read_stored_tables(spark, data_dir)
    return credits.touch_before_order(tables.orders, tables.customers, tables.referrals)


def touch_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ad's revenue under first-touch, last-touch and linear attribution."""
    return journeys.touch_model_comparison(read_stored_tables(spark, data_dir))


def ad_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's conversion funnel from click to second order."""
    return journeys.ad_funnel(read_stored_tables(spark, data_dir))


def journey_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a contact's probability of eventually converting from each ad touchpoint."""
    return journeys.journey_conversion_chance(read_stored_tables(spark, data_dir))


def unattributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's attributed revenue and its unattributed revenue by cause."""
    return reconciliation.unattributed_revenue(read_stored_tables(spark, data_dir))


def shared_phone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phones shared by multiple psids and how much they inflate attributed revenue."""
    return reconciliation.shared_phones(read_stored_tables(spark, data_dir))


def first_touch_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-touch ad for each phone number."""
    tables = read_stored_tables(spark, data_dir)
    return touches.get_first_touch_by_phone(tables.customers, tables.referrals)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CLV and acquisition ad of each paying customer, keyed by phone."""
    return value.customer_value(read_stored_tables(spark, data_dir))


def top_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the 500 most valuable customers."""
    return reporting.export_top_customers(
        spark, data_dir, new_scratch_path(spark, "export")
    )


def clv_by_ad_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return CLV by acquisition ad."""
    return reporting.export_clv_by_ad(
        spark, data_dir, new_scratch_path(spark, "export")
    )


def person_clv_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CLV by acquisition ad after person-level identity resolution."""
    return value.person_clv_by_ad(read_stored_tables(spark, data_dir))


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative value by month for ad-acquired and organic customer cohorts."""
    return value.acquisition_cohorts(read_stored_tables(spark, data_dir))


def ad_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's payback date, when revenue from its customers covered its spend."""
    return value.ad_payback(read_stored_tables(spark, data_dir))


def approx_time_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to order and typical customer value for each ad."""
    return value.time_to_order(read_stored_tables(spark, data_dir))
