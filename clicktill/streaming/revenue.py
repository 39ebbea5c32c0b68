"""Incrementally maintain orders and revenue per last-touch ad as orders and corrections arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.functions.numbers import total, sum_columns
from clicktill.operators.credits import (
    AttributionLookups,
    build_attribution_lookups,
    credit_totals,
    order_totals,
)
from clicktill.operators.crm import parse_orders
from clicktill.operators.frames import union_by_name
from clicktill.operators.merge import keep_last
from clicktill.operators.quarantine import filter_accepted
from clicktill.schemas import CRM_PAYLOADS, ORDERS, Table
from clicktill.session import run_concurrently
from clicktill.sources.feeds import stream_feed
from clicktill.sources.scratch import cached, truncate_lineage
from clicktill.sources.store import Batch, SnapshotReader, Store
from clicktill.sources.tables import Tables
from clicktill.streaming.runner import CATCH_UP, StreamOptions, run_stream

AD_REVENUE = Table(
    "ad_revenue",
    {"ad_id": "string", "orders": "bigint", "revenue": "bigint"},
    key=("ad_id",),
)

SALES = Table(
    "sales",
    {
        name: ORDERS.columns[name]
        for name in ("order_id", "phone", "psid", "revenue", "ordered_at")
    },
    key=("order_id",),
    lineage=("last_arrival",),
    dated_by="ordered_at",
)

# The tables backing :class:`AttributionLookups`, each looked up by its first key column.
ATTRIBUTION_LOOKUPS = (
    Table("contact_ads", {"psid": "string", "ad_id": "string"}, key=("psid",)),
    Table("shared_phones", {"phone": "string", "pairs": "bigint"}, key=("phone",)),
    Table(
        "phone_ads",
        {"phone": "string", "ad_id": "string", "pairs": "bigint"},
        ("phone", "ad_id"),
    ),
)


def track_revenue_by_ad(
    spark: SparkSession,
    crm_dir: str,
    store_dir: str,
    view_dir: str,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain each ad's attributed orders and revenue in ``view_dir`` and return them.

    The view is bootstrapped from the orders in ``store_dir`` on the first run. The lookups from
    psid and phone number to ads are built at that point and never refreshed.
    """
    view = Store(spark, view_dir)
    with view.batch() as batch:
        if not batch.has_table(AD_REVENUE):
            _start(batch, Store(spark, store_dir).reader())
    payloads = stream_feed(spark, CRM_PAYLOADS, crm_dir, pace.max_files)
    run_stream(
        filter_accepted(parse_orders(payloads)),
        view,
        AD_REVENUE.name,
        _apply_micro_batch,
        pace,
    )
    return view.read(AD_REVENUE)


def _start(batch: Batch, source: SnapshotReader) -> None:
    tables = Tables(source.read)
    dataframes = source.read(ORDERS), *build_attribution_lookups(
        tables.customers, tables.referrals
    )
    write_tasks = [
        partial(batch.append, table, df)
        for table, df in zip((SALES, *ATTRIBUTION_LOOKUPS), dataframes)
    ]
    sales, *lookups = run_concurrently(batch.spark, write_tasks)
    ad_totals = credit_totals(
        order_totals(sales, "psid", "phone"), AttributionLookups(*lookups)
    )
    batch.append(AD_REVENUE, ad_totals)


def _apply_micro_batch(batch: Batch, rows: DataFrame) -> None:
    """Retract the replaced order versions from the ad totals and add the new versions."""
    with cached(rows) as orders:
        new, replaced = batch.merge(SALES, orders, partial(keep_last, table=SALES))
    net_revenue = total(F.col("revenue") * F.col("sign"))
    net_sales = truncate_lineage(
        union_by_name(
            new.withColumn("sign", F.lit(1)), replaced.withColumn("sign", F.lit(-1))
        )
        .groupBy("psid", "phone")
        .agg(total("sign").alias("orders"), net_revenue.alias("revenue"))
    )
    lookups = AttributionLookups(
        *(
            batch.matching(table, net_sales, table.key[:1])
            for table in ATTRIBUTION_LOOKUPS
        )
    )
    by_ad = union_by_name(
        batch.read(AD_REVENUE), credit_totals(net_sales, lookups)
    ).groupBy("ad_id")
    batch.replace(
        AD_REVENUE,
        by_ad.agg(*sum_columns("orders", "revenue")).where(F.col("orders") > 0),
    )
