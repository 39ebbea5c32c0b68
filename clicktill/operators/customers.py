"""Identity resolution: create customers from chat ids and resolve their phone numbers.

Phone sources, in order of precedence: the latest staff-entered link, the value stored before feed
ingestion, then the first chat message or order that contains a phone.

Feed records are converted to *updates*: partial customer rows with an arrival key for each value
they set. Stored rows are treated as updates too, so the merge is a single aggregation per psid and
does not depend on which feed is processed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.functions.arrival import lineage_sort_key
from clicktill.functions.phones import extract_mobile_number
from clicktill.functions.text import is_non_empty
from clicktill.operators.chat import DEFAULT_PLATFORM, event_arrival_key
from clicktill.operators.frames import union_by_name, with_computed
from clicktill.operators.merge import change_type
from clicktill.operators.messages import sent_time_sort_key, filter_inbound
from clicktill.operators.ranking import first_per_key
from clicktill.operators.skew import lookup_join, ensure_parallelism
from clicktill.schemas import CUSTOMERS

_ORIGIN_COLUMNS = ("platform", "page_id", "first_seen", "created_at", "first_arrival")
_TEN_DIGITS_PATTERN = "^(?:[^0-9]*+[0-9]){10}"


def customer_updates_from_chat(
    events: DataFrame, *, event_platform: bool = False
) -> DataFrame:
    """Build customer updates from accepted chat events, including any phone the sender typed.

    A customer first seen through a referral is assigned the default platform instead of the
    event's platform, unless ``event_platform`` is set.
    """
    is_referral = F.col("referral.is_traceable")
    platform = F.col("platform")
    if not event_platform:
        platform = F.when(is_referral, DEFAULT_PLATFORM).otherwise(platform)
    return events.where(is_referral | F.col("message").isNotNull()).select(
        "psid",
        platform.alias("platform"),
        "page_id",
        F.col("event_at").alias("first_seen"),
        F.col("received_at").alias("created_at"),
        F.when(~F.col("message.is_echo"), extract_mobile_number("message.text")).alias(
            "phone"
        ),
        event_arrival_key().alias("first_arrival"),
        event_arrival_key().alias("fill_arrival"),
    )


def customer_updates_from_links(links: DataFrame) -> DataFrame:
    """Build customer updates from accepted links. A new psid creates a customer with no page."""
    return links.select(
        "psid",
        F.lit(DEFAULT_PLATFORM).alias("platform"),
        F.lit("").alias("page_id"),
        "name",
        "phone",
        F.col("received_at").alias("first_seen"),
        F.col("received_at").alias("created_at"),
        *(
            F.col("arrival").alias(f"{prefix}_arrival")
            for prefix in ("first", "link", "name")
        ),
    )


def order_phones(orders: DataFrame) -> DataFrame:
    """Return the psid and phone of every accepted order version that has both."""
    return orders.where(is_non_empty("psid") & is_non_empty("phone")).select(
        "arrival", "psid", "phone"
    )


def merge_customers(
    stored: DataFrame, updates: DataFrame, phones: DataFrame | None
) -> DataFrame:
    """Merge ``updates`` and ``phones`` (from :func:`order_phones`) and return changed customers.

    Orders never create customers, and an order's phone applies only if the customer existed when
    it arrived. An update can backdate a customer's creation, so ``phones`` must also include the
    updated psids' orders from earlier batches, distinguished by ``is_new``.
    """
    row_struct = F.struct(*CUSTOMERS.stored_columns)
    updates = union_by_name(stored.withColumn("before", row_struct), updates)
    if phones is not None:
        updates = union_by_name(updates, _customer_updates_from_orders(phones, updates))

    is_link = F.col("link_arrival").isNotNull()
    resolved = updates.groupBy("psid").agg(
        F.min_by(F.struct(*_ORIGIN_COLUMNS), lineage_sort_key("first_arrival")).alias(
            "origin"
        ),
        F.max(
            _versioned_value("name_arrival", "name", F.col("name").isNotNull())
        ).alias("named"),
        F.max(_versioned_value("link_arrival", "phone", is_link)).alias("linked"),
        F.min(
            _versioned_value("fill_arrival", "phone", is_non_empty("phone") & ~is_link)
        ).alias("filled"),
        F.any_value("before", True).alias("before"),
    )
    merged = resolved.select(
        "psid",
        "origin.*",
        "named.*",
        F.coalesce("linked.phone", "filled.phone", "before.phone").alias("phone"),
        "linked.link_arrival",
        F.when(F.col("linked").isNull(), F.col("filled.fill_arrival")).alias(
            "fill_arrival"
        ),
        "before",
    )
    return merged.where(~row_struct.eqNullSafe(F.col("before"))).select(
        *CUSTOMERS.stored_columns, change_type(F.col("before").isNotNull())
    )


def message_phones(messages: DataFrame) -> DataFrame:
    """Return messages whose body contains a mobile number, with the first match as ``phone``."""
    with_phone = with_computed(
        ensure_parallelism(messages), phone=extract_mobile_number("body")
    )
    return with_phone.where(F.col("phone").isNotNull())


def backfill_phones_from_chat(customers: DataFrame, messages: DataFrame) -> DataFrame:
    """Backfill missing phones from each customer's earliest inbound message that contains one."""
    missing_phone = customers.where(~is_non_empty("phone")).select("psid")
    # Few messages have enough digits for a phone, so prefilter before the join and full extraction.
    candidates = filter_inbound(messages).where(
        F.col("body").rlike(_TEN_DIGITS_PATTERN)
    )
    matched = candidates.join(missing_phone, "psid", "left_semi")
    with_phone = with_computed(matched, phone=extract_mobile_number("body")).dropna(
        subset="phone"
    )
    return _fill_missing_phones(
        customers, first_per_key(with_phone, ["psid"], sent_time_sort_key(), ["phone"])
    )


def backfill_phones_from_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Backfill missing customer phones from each psid's first order to arrive with a phone."""
    candidates = order_phones(orders).withColumnRenamed("arrival", "fill_arrival")
    return _fill_missing_phones(
        customers, first_per_key(candidates, ["psid"], "fill_arrival")
    )


def _fill_missing_phones(customers: DataFrame, phones: DataFrame) -> DataFrame:
    missing_phone = customers.where(~is_non_empty("phone"))
    return missing_phone.drop("phone", "fill_arrival").join(phones, "psid")


def _versioned_value(arrival_col: str, value_col: str, condition: Column) -> Column:
    """Return a struct that sorts by arrival (pre-feed values first); null unless ``condition``."""
    return F.when(condition, F.struct(arrival_col, value_col))


def _customer_updates_from_orders(phones: DataFrame, updates: DataFrame) -> DataFrame:
    first_arrivals = updates.groupBy("psid").agg(
        F.min(lineage_sort_key("first_arrival")).alias("created")
    )
    return (
        lookup_join(phones, first_arrivals, "psid")
        .where(lineage_sort_key("arrival") > F.col("created"))
        # Customers created from history, not the feeds, did not exist when earlier orders arrived.
        .where(F.col("is_new") | F.col("created.arrival").isNotNull())
        .withColumns(dict.fromkeys(("first_arrival", "fill_arrival"), F.col("arrival")))
    )
