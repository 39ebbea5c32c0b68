"""Export jobs for the main reports. Each reads a store, writes JSON and returns a DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.period import BUSINESS_TZ, Period
from clicktill.reports import attribution, contacts, coverage, topics, value
from clicktill.schemas import MESSAGES, REFERRALS, SPEND
from clicktill.sources.exports import export_json
from clicktill.sources.scratch import truncate_lineage
from clicktill.sources.store import Store
from clicktill.sources.tables import Tables


def export_contact_metrics(
    spark: SparkSession,
    store_dir: str,
    export_dir: str,
    since: date,
    until: date,
    tz: str = BUSINESS_TZ,
) -> DataFrame:
    """Export a period's active contact count and its breakdown by ad, in descending order."""
    tables = Store(spark, store_dir).tables()
    period = Period(since, until, tz)
    counts = truncate_lineage(contacts.period_contacts(tables, period))
    metrics = contacts.contact_metrics(counts, period)
    by_ad = contacts.conversations_by_ad(counts).orderBy(
        F.desc("conversations"), "ad_id"
    )
    export_json(export_dir, {"by_ad": by_ad}, metrics)
    return metrics


def export_ad_attribution(
    spark: SparkSession,
    store_dir: str,
    export_dir: str,
    since: date,
    until: date,
    tz: str = BUSINESS_TZ,
    *,
    single_credit: bool = False,
) -> DataFrame:
    """Export a period's return on ad spend (ROAS) per ad, highest revenue first, with totals."""
    tables = Store(spark, store_dir).tables()
    period = Period(since, until, tz)
    by_ad = attribution.ad_attribution(tables, period, single_credit=single_credit)
    by_ad = truncate_lineage(by_ad.orderBy(F.desc("revenue"), "ad_id"))
    summary = attribution.attribution_summary(by_ad).select(*period.labels(), "*")
    export_json(export_dir, {"by_ad": by_ad.select(*period.labels(), "*")}, summary)
    return by_ad


def export_top_customers(
    spark: SparkSession,
    store_dir: str,
    export_dir: str,
    limit: int = value.TOP_CUSTOMERS,
) -> DataFrame:
    """Export the top customers by lifetime value, in descending order."""
    customers = value.top_customers(Store(spark, store_dir).tables(), limit)
    return _export_with_count(export_dir, "customers", customers)


def export_clv_by_ad(spark: SparkSession, store_dir: str, export_dir: str) -> DataFrame:
    """Export customer lifetime value (CLV) by first-touch ad, in descending order."""
    by_ad = value.clv_by_ad(Store(spark, store_dir).tables())
    return _export_with_count(
        export_dir, "by_ad", by_ad.orderBy(F.desc("clv"), "first_ad")
    )


def export_dashboard(
    spark: SparkSession,
    store_dir: str,
    export_dir: str,
    since: date,
    until: date,
    tz: str = BUSINESS_TZ,
) -> DataFrame:
    """Export all inbox dashboard panels for a period from a single snapshot of the store."""
    tables = Store(spark, store_dir).tables()
    period = Period(since, until, tz)
    by_ad = truncate_lineage(attribution.ad_attribution(tables, period))
    period_messages = tables.messages.where(period.contains("sent_at"))
    period_tables = Tables.of(
        spark,
        {MESSAGES: period_messages, REFERRALS: tables.referrals, SPEND: tables.spend},
    )
    panels = {
        "kpis": contacts.daily_kpis(period_tables, tz).orderBy("day"),
        "fidelity": coverage.capture_fidelity(period_tables, tz).orderBy("day"),
        "topics": topics.demand_topics(period_tables, period),
        "ads": attribution.cost_per_acquisition(by_ad).orderBy(
            F.desc("conversations"), "ad_id"
        ),
        "latest": contacts.latest_conversations(tables, tz=tz),
    }
    summary = attribution.attribution_summary(by_ad).select(*period.labels(), "*")
    export_json(export_dir, panels, summary)
    return summary


def _export_with_count(export_dir: str, name: str, df: DataFrame) -> DataFrame:
    df = truncate_lineage(df)
    export_json(export_dir, {name: df}, df.groupBy().count())
    return df
