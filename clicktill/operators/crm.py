"""Parse loosely typed point-of-sale (POS) and CRM JSON into clean orders and identity links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.functions.arrival import arrival_key
from clicktill.functions.json_values import as_text, first_truthy, is_scalar
from clicktill.functions.numbers import is_in_money_range, coalesce_zero, parse_money
from clicktill.functions.phones import normalize_phone
from clicktill.functions.text import is_non_empty
from clicktill.functions.times import parse_timestamp
from clicktill.operators.bodies import with_parsed_body
from clicktill.operators.frames import with_computed
from clicktill.operators.quarantine import to_quarantine_rows
from clicktill.schemas import CRM_PAYLOADS

ORDER_ROUTE, LINK_ROUTE = "orders", "link"

_ORDER_SCHEMA = """struct<
    order_id: variant, id: variant, phone: variant, psid: string, revenue: variant, total: variant,
    products: variant, items_text: string, branch: string,
    ordered_at: variant, created_at: variant>"""
_LINK_SCHEMA = "psid: string, phone: variant, name: string"
_PADDING = r"(?U)^\s+|\s+\z"


def parse_orders(payloads: DataFrame) -> DataFrame:
    """Parse ``orders`` payloads, each a single order or an array, into one row per order.

    Field names vary between POS systems. The first truthy field is selected before conversion,
    so an unparseable ``revenue`` becomes 0 instead of falling back to ``total``.
    """
    elements = F.coalesce(F.col("body").try_cast("array<variant>"), F.array("body"))
    items = with_parsed_body(_filter_by_route(payloads, ORDER_ROUTE)).select(
        "payload_id",
        "received_at",
        F.when(F.col("body").isNull(), F.col("payload")).alias("broken_body"),
        F.posexplode(elements).alias("pos", "element"),
    )
    items = with_computed(items, order=F.col("element").try_cast(_ORDER_SCHEMA))
    order = F.col("order")
    items = with_computed(
        items,
        id_text=as_text(first_truthy(order["order_id"], order["id"])),
        phone_text=as_text(first_truthy(order["phone"])),
        amount_text=as_text(first_truthy(order["revenue"], order["total"])),
        time_text=as_text(first_truthy(order["ordered_at"], order["created_at"])),
    )
    parsed_time = parse_timestamp(F.col("time_text"), allow_date=True)
    items = with_computed(
        items,
        order_id=F.regexp_replace("id_text", _PADDING, ""),
        amount=coalesce_zero(parse_money(F.col("amount_text"))),
        ordered_at=F.when(F.col("time_text").isNull(), F.col("received_at")).otherwise(
            parsed_time
        ),
    )
    reject_reason = (
        F.when(F.col("element").isNull(), "body is not valid JSON")
        .when(order.isNull(), "order is not a JSON object")
        .when(~is_non_empty("order_id"), "order has no id")
        .when(F.col("ordered_at").isNull(), "order time is not ISO 8601")
        .when(~is_in_money_range(F.col("amount")), "revenue exceeds 14 digits")
    )
    return items.select(
        "payload_id",
        "pos",
        "received_at",
        "order_id",
        normalize_phone(F.col("phone_text")).alias("phone"),
        "order.psid",
        F.col("amount").try_cast("bigint").alias("revenue"),
        F.coalesce(as_text(first_truthy(order["products"])), "order.items_text").alias(
            "products"
        ),
        "order.branch",
        "ordered_at",
        arrival_key(CRM_PAYLOADS, "pos"),
        reject_reason.alias("fault"),
        F.when(
            reject_reason.isNotNull(), F.coalesce("broken_body", F.to_json("element"))
        ).alias("raw"),
    )


def parse_links(payloads: DataFrame) -> DataFrame:
    """Parse each ``link`` payload, a staff-entered mapping of psid to phone and optional name."""
    items = with_parsed_body(
        _filter_by_route(payloads, LINK_ROUTE), _LINK_SCHEMA
    ).withColumnRenamed("body", "link")
    raw_phone = F.col("link.phone")
    phone_text = F.when(is_scalar(raw_phone), as_text(first_truthy(raw_phone)))
    reject_reason = (
        F.when(F.col("link").isNull(), "body is not a JSON object")
        .when(~is_non_empty("link.psid"), "link has no psid")
        .when(F.col("phone").isNull(), "link has no phone")
    )
    return with_computed(items, phone=normalize_phone(phone_text)).select(
        "payload_id",
        "received_at",
        "link.psid",
        "phone",
        "link.name",
        arrival_key(CRM_PAYLOADS),
        reject_reason.alias("fault"),
        F.when(reject_reason.isNotNull(), F.col("payload")).alias("raw"),
    )


def order_rejects(items: DataFrame) -> DataFrame:
    """Return quarantine rows for malformed bodies and orders with an invalid id, time or amount."""
    return to_quarantine_rows(items, CRM_PAYLOADS, "pos")


def link_rejects(items: DataFrame) -> DataFrame:
    """Return quarantine rows for malformed bodies and links missing a psid or phone."""
    return to_quarantine_rows(items, CRM_PAYLOADS)


def _filter_by_route(payloads: DataFrame, route: str) -> DataFrame:
    # Corrupt records with no route default to the orders route so they are reported only once.
    return payloads.where(F.coalesce("route", F.lit(ORDER_ROUTE)) == route)
