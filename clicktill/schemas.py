"""Explicit schemas for stored tables and raw feeds. Schema inference is never used.

The tables are related by these join keys::

    ad_spend -ad_id- ad_referrals -psid- chat_customers -phone- pos_orders
                                     `-- chat_messages -conversation_id- chat_threads

A *psid* (page-scoped ID) identifies a chat user on one business page. Monetary amounts are in
whole Vietnamese dong (VND).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

MONEY = "decimal(14,0)"
ARRIVAL = "struct<received_at:timestamp,payload_id:bigint,feed:int,outer_pos:int,inner_pos:int>"

# The change-type column in merge output, and its two possible values.
CHANGE = "change"
INSERT = "insert"
UPDATE = "update"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a keyed table in the store.

    ``lineage`` lists metadata columns that record which feed item a row's values came from. They
    make merge results independent of batch order and are hidden from reports. A null lineage
    column means that the value predates all feed items.

    ``dated_by`` is the date or timestamp column used to partition and sort files for data skipping.
    If ``key_fixes_date`` is true, the key determines that date and therefore the row's partition.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    lineage: tuple[str, ...] = ()
    dated_by: str | None = None
    key_fixes_date: bool = False

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **dict.fromkeys(self.lineage, ARRIVAL)}


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a raw input feed. ``folders`` lists its optional partition columns."""

    name: str
    columns: Mapping[str, str]
    folders: tuple[str, ...] = ()


CUSTOMERS = Table(
    "chat_customers",
    {
        "psid": "string",
        "platform": "string",
        "page_id": "string",
        "name": "string",
        "phone": "string",
        "first_seen": "timestamp",
        "created_at": "timestamp",
    },
    key=("psid",),
    lineage=("first_arrival", "link_arrival", "name_arrival", "fill_arrival"),
    dated_by="created_at",
)

THREADS = Table(
    "chat_threads",
    {
        "conversation_id": "string",
        "psid": "string",
        "page_id": "string",
        "platform": "string",
        "first_message_at": "timestamp",
        "last_message_at": "timestamp",
        "message_count": "int",
        "is_new_contact": "boolean",
        "created_at": "timestamp",
    },
    key=("conversation_id",),
    lineage=("first_arrival", "last_arrival"),
    dated_by="last_message_at",
)

MESSAGES = Table(
    "chat_messages",
    {
        "message_id": "string",
        "conversation_id": "string",
        "psid": "string",
        "direction": "string",
        "body": "string",
        "sent_at": "timestamp",
        "created_at": "timestamp",
    },
    key=("message_id",),
    lineage=("first_arrival",),
    dated_by="sent_at",
)

REFERRALS = Table(
    "ad_referrals",
    {
        "id": "bigint",
        "psid": "string",
        "conversation_id": "string",
        "page_id": "string",
        "ad_id": "string",
        "ref": "string",
        "source": "string",
        "type": "string",
        "ctwa_clid": "string",
        "referred_at": "timestamp",
        "created_at": "timestamp",
    },
    key=("id",),
    lineage=("first_arrival",),
    dated_by="created_at",
)

# The referrals table, keyed by each row's source feed item.
REFERRAL_DELIVERIES = replace(REFERRALS, key=("first_arrival",), key_fixes_date=True)

ORDERS = Table(
    "pos_orders",
    {
        "order_id": "string",
        "phone": "string",
        "psid": "string",
        "revenue": MONEY,
        "products": "string",
        "branch": "string",
        "ordered_at": "timestamp",
        "created_at": "timestamp",
    },
    key=("order_id",),
    lineage=("first_arrival", "last_arrival"),
    dated_by="ordered_at",
)

SPEND = Table(
    "ad_spend",
    {
        "ad_id": "string",
        "date": "date",
        "spend": MONEY,
        "impressions": "bigint",
        "clicks": "bigint",
        "reach": "bigint",
        "results_msg": "bigint",
        "ad_name": "string",
        "synced_at": "timestamp",
    },
    key=("ad_id", "date"),
    lineage=("last_arrival",),
    dated_by="date",
    key_fixes_date=True,
)

BUSINESS_TABLES = (CUSTOMERS, THREADS, MESSAGES, REFERRALS, ORDERS, SPEND)

# History of (psid, phone) pairs across all order versions. Stored separately because corrections
# overwrite the order, and the matching customer may not arrive until a later batch.
ORDER_PHONES = Table(
    "order_phones",
    {"arrival": ARRIVAL, "psid": "string", "phone": "string"},
    key=("arrival",),
    dated_by="arrival.received_at",
    key_fixes_date=True,
)

QUARANTINE = Table(
    "quarantine",
    {
        "item_id": "string",
        "feed": "string",
        "payload_id": "bigint",
        "received_at": "timestamp",
        "position": "array<int>",
        "reason": "string",
        "raw": "string",
    },
    key=("item_id",),
    dated_by="received_at",
    key_fixes_date=True,
)

ERASURES = Table(
    "erasures", {"psid": "string", "erased_at": "timestamp"}, key=("psid",)
)

CONTACT_SKETCHES = Table(
    "contact_sketches",
    {"day": "date", "messages": "bigint", "sketch": "binary"},
    key=("day",),
)

STORE_TABLES = (*BUSINESS_TABLES, ORDER_PHONES, QUARANTINE, ERASURES, CONTACT_SKETCHES)

# Ingestion metadata added to each payload when it lands.
RECEIPT_COLUMNS = {"payload_id": "bigint", "received_at": "timestamp"}

CHAT_PAYLOADS = Feed("chat_payloads", {**RECEIPT_COLUMNS, "payload": "string"})

CRM_PAYLOADS = Feed(
    "crm_payloads", {**RECEIPT_COLUMNS, "route": "string", "payload": "string"}
)

INSIGHT_PAGES = Feed(
    "insight_pages",
    {
        **RECEIPT_COLUMNS,
        "account_id": "string",
        "data": """array<struct<
            ad_id: string, ad_name: string, date_start: string,
            spend: string, impressions: string, clicks: string, reach: string,
            actions: array<struct<action_type: string, value: string>>>>""",
    },
    folders=("account_id",),
)

HISTORY_PAGES = Feed(
    "history_pages",
    {
        **RECEIPT_COLUMNS,
        "page_id": "string",
        "platform": "string",
        "data": """array<struct<
            id: string, message_count: int,
            participants: struct<data: array<struct<id: string, name: string>>>,
            messages: struct<data: array<struct<
                id: string, message: string, created_time: string, from: struct<id: string>>>>>>""",
    },
    folders=("page_id", "platform"),
)

THREAD_LOOKUPS = Feed(
    "thread_lookups",
    {
        "psid": "string",
        "page_id": "string",
        "page_rank": "int",
        "result_pos": "int",
        "conversation_id": "string",
    },
)

TOPIC_LABELS = Feed("topic_labels", {"message_id": "string", "topic": "string"})
