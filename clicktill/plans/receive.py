"""Apply a batch of webhook payloads to the store: chat events, POS orders and staff links.

Streaming jobs run this once per micro-batch. Every merge is idempotent and independent of batch
order, so the same code can replay an archive.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.operators import chat, crm
from clicktill.operators.customers import (
    customer_updates_from_chat,
    customer_updates_from_links,
    merge_customers,
    order_phones,
)
from clicktill.operators.erasure import with_erased_at, apply_erasures
from clicktill.operators.frames import union_by_name
from clicktill.operators.merge import merge_messages, upsert_orders
from clicktill.operators.quarantine import filter_accepted
from clicktill.operators.referrals import to_referral_rows, assign_referral_ids
from clicktill.schemas import (
    CUSTOMERS,
    ERASURES,
    MESSAGES,
    ORDER_PHONES,
    ORDERS,
    QUARANTINE,
    REFERRAL_DELIVERIES,
    REFERRALS,
)
from clicktill.session import run_concurrently
from clicktill.sources.scratch import cached, truncate_lineage
from clicktill.sources.store import Batch
from clicktill.sources.tables import create_empty_df

Route = Literal["events", "orders", "links"]

_PARSERS = {
    "events": chat.parse_chat,
    "orders": crm.parse_orders,
    "links": crm.parse_links,
}
_REJECT_EXTRACTORS = {
    "events": chat.chat_rejects,
    "orders": crm.order_rejects,
    "links": crm.link_rejects,
}


@dataclass(frozen=True)
class ChatRules:
    """Optional corrections to chat event ingestion. The defaults match existing stored rows."""

    echo_key: Literal["sender", "recipient"] = "sender"
    """Which psid keys the page's own messages. With ``sender``, the page is stored as a customer."""

    event_platform: bool = False
    """Whether a customer first seen through a referral gets that event's platform."""


def parse_routes(payloads: Mapping[Route, DataFrame], rules: ChatRules) -> DataFrame:
    """Parse each route's payloads into one batch or streaming DataFrame with a ``route`` column."""
    items = {route: _PARSERS[route](df) for route, df in payloads.items()}
    if "events" in items and rules.echo_key == "recipient":
        items["events"] = chat.key_echoes_by_recipient(items["events"])
    return union_by_name(
        *(df.withColumn("route", F.lit(route)) for route, df in items.items())
    )


def apply_items(batch: Batch, rows: DataFrame, rules: ChatRules) -> None:
    """Merge the output of :func:`parse_routes`, counting ingested and rejected items per route."""
    valid_by_route, rejects, steps = {}, [], []
    with cached(rows):
        items = filter_erased_items(batch, rows)
        for route, is_rejected, count in (
            items.groupBy("route", F.isnotnull("fault")).count().collect()
        ):
            batch.counts[
                f"{route}_{'rejected' if is_rejected else 'ingested'}"
            ] += count
            route_items = items.where(F.col("route") == route)
            if is_rejected:
                rejects.append(_REJECT_EXTRACTORS[route](route_items))
            else:
                valid_by_route[route] = route_items

        if valid_by_route:
            steps.append(partial(_merge_customers, batch, valid_by_route, rules))
        if "orders" in valid_by_route:
            orders, count = (
                filter_accepted(valid_by_route["orders"]),
                batch.counts["orders_ingested"],
            )
            steps.append(
                partial(batch.merge, ORDERS, orders, upsert_orders, at_most=count)
            )
        if "events" in valid_by_route:
            messages = chat.chat_messages(valid_by_route["events"])
            steps.append(partial(batch.merge, MESSAGES, messages, merge_messages))
            steps.append(
                partial(
                    append_referrals,
                    batch,
                    chat.chat_referrals(valid_by_route["events"]),
                )
            )
        if rejects:
            steps.append(partial(quarantine, batch, union_by_name(*rejects)))
        run_concurrently(batch.spark, steps)


def filter_erased_items(batch: Batch, items: DataFrame) -> DataFrame:
    """Filter out parsed items covered by a previous erasure. Every load applies this first."""
    if not batch.has_table(ERASURES):
        return items
    is_order = F.col("route") == "orders" if "route" in items.columns else F.lit(False)
    return apply_erasures(items, batch.read(ERASURES), is_order)


def append_referrals(batch: Batch, referrals: DataFrame) -> None:
    """Append referrals from unprocessed deliveries.

    A redelivered click creates a new row, but reprocessing the same delivery is a no-op.
    """
    max_id = batch.marker.highest_referral_id
    if max_id is None:
        max_id = batch.read(REFERRALS).agg(F.max("id")).first()[0] or 0
    new_referrals = batch.unseen(REFERRAL_DELIVERIES, to_referral_rows(referrals))
    appended = batch.append(REFERRALS, assign_referral_ids(new_referrals, max_id))
    batch.marker.highest_referral_id = max_id + appended.count()


def quarantine(batch: Batch, rejects: DataFrame) -> None:
    """Idempotently append rejected items to the quarantine table, deduplicated by ``item_id``."""
    new_rejects = batch.unseen(QUARANTINE, rejects).dropDuplicates(["item_id"])
    if batch.has_table(ERASURES):
        new_rejects = with_erased_at(
            new_rejects, "item_id", "raw", batch.read(ERASURES)
        )
        new_rejects = new_rejects.where(
            F.col("erased_at").isNull() | (F.col("received_at") > F.col("erased_at"))
        )
    batch.append(QUARANTINE, new_rejects)


def _merge_customers(
    batch: Batch, items: Mapping[Route, DataFrame], rules: ChatRules
) -> None:
    updates = create_empty_df(batch.spark, CUSTOMERS.stored_columns)
    if "events" in items:
        events = filter_accepted(items["events"])
        updates = union_by_name(
            updates,
            customer_updates_from_chat(events, event_platform=rules.event_platform),
        )
    if "links" in items:
        updates = union_by_name(
            updates, customer_updates_from_links(filter_accepted(items["links"]))
        )

    affected_psids = updates.select("psid")
    phone_dfs = []
    steps = []
    if batch.has_table(ORDER_PHONES):
        existing_phones = batch.matching(ORDER_PHONES, updates, ["psid"])
        phone_dfs.append(existing_phones.withColumn("is_new", F.lit(False)))
    if "orders" in items:
        new_phones = batch.unseen(
            ORDER_PHONES, order_phones(filter_accepted(items["orders"]))
        )
        steps.append(partial(batch.append, ORDER_PHONES, new_phones))
        affected_psids = union_by_name(affected_psids, new_phones.select("psid"))
        phone_dfs.append(new_phones.withColumn("is_new", F.lit(True)))

    def apply_updates(stored: DataFrame, _: DataFrame) -> DataFrame:
        if not phone_dfs:
            return merge_customers(stored, updates, None)
        # Materialize the stored rows because they are read twice: to check which customers
        # existed when an order arrived, and for the merge itself.
        return merge_customers(
            truncate_lineage(stored), updates, union_by_name(*phone_dfs)
        )

    merge_step = partial(
        batch.merge,
        CUSTOMERS,
        affected_psids.distinct(),
        apply_updates,
        at_most=affected_psids.count(),
    )
    run_concurrently(batch.spark, [merge_step, *steps])
