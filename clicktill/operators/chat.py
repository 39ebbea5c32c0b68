"""Parse raw chat webhook bodies into typed events, messages and referrals, without shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.functions.arrival import arrival_key
from clicktill.functions.json_values import (
    as_text,
    first_truthy,
    is_given,
    is_truthy_with_text,
)
from clicktill.functions.text import contains_any
from clicktill.functions.times import from_epoch_millis
from clicktill.operators.bodies import with_parsed_body
from clicktill.operators.frames import with_computed
from clicktill.operators.quarantine import filter_accepted, to_quarantine_rows
from clicktill.schemas import CHAT_PAYLOADS

DEFAULT_PLATFORM = "facebook"
REFERRAL_FIELDS = ("ad_id", "ref", "source", "type", "ctwa_clid")

_EVENT_SCHEMA = """struct<
    sender: struct<id: string>, recipient: struct<id: string>, timestamp: bigint,
    referral: variant, message: map<string, variant>, postback: struct<referral: variant>>"""
_BODY_SCHEMA = f"object: string, entry: array<struct<id: string, messaging: array<{_EVENT_SCHEMA}>>>"
_POSITION_COLUMNS = ("payload_id", "entry_pos", "event_pos")


def parse_chat(payloads: DataFrame) -> DataFrame:
    """Parse payloads into one row per event, plus one per body that is not a JSON object.

    ``referral`` is the first non-empty referral on the event, its message or its postback; fields
    are not merged across them. ``message`` is null for non-message events such as receipts.
    """
    is_instagram = F.col("body.object") == "instagram"
    entries = with_parsed_body(payloads, _BODY_SCHEMA).select(
        "payload_id",
        "received_at",
        "payload",
        F.col("body").isNull().alias("is_broken"),
        F.when(is_instagram, "instagram").otherwise(DEFAULT_PLATFORM).alias("platform"),
        F.posexplode_outer("body.entry").alias("entry_pos", "entry"),
    )
    events = entries.select(
        "*", F.posexplode_outer("entry.messaging").alias("event_pos", "event")
    )
    events = events.where(F.col("is_broken") | F.col("event").isNotNull())

    reject_reason = (
        F.when(F.col("is_broken"), "body is not a JSON object")
        .when(F.col("event.sender.id").isNull(), "event has no sender")
        .when(F.col("entry.id").isNull(), "event has no page id")
    )
    json_path = F.format_string("$.entry[%d].messaging[%d]", "entry_pos", "event_pos")
    raw = F.coalesce(
        F.call_function("get_json_object", F.col("payload"), json_path), "payload"
    )
    events = with_computed(
        events,
        page_id=F.col("entry.id"),
        mid=as_text(_message_field("mid")),
        text=as_text(_message_field("text")),
        fault=reject_reason,
        raw=F.when(reject_reason.isNotNull(), raw),
    )

    millis = F.col("event.timestamp")
    event_at = F.when(millis != 0, from_epoch_millis(millis)).otherwise(
        F.col("received_at")
    )
    referrals = F.array(
        "event.referral", _message_field("referral"), "event.postback.referral"
    )
    return events.select(
        *_POSITION_COLUMNS,
        "received_at",
        "platform",
        "page_id",
        F.col("event.sender.id").alias("psid"),
        F.col("event.recipient.id").alias("recipient_id"),
        event_at.alias("event_at"),
        F.get(F.transform(F.filter(referrals, is_given), _referral_struct), 0).alias(
            "referral"
        ),
        _message_struct(F.col("mid"), F.col("text")).alias("message"),
        "fault",
        "raw",
    )


def key_echoes_by_recipient(items: DataFrame) -> DataFrame:
    """Set ``psid`` to the recipient's id for echoes, the messages sent by the page itself."""
    recipient = F.when(F.col("message.is_echo"), F.col("recipient_id"))
    return items.withColumn("psid", F.coalesce(recipient, "psid"))


def event_arrival_key() -> Column:
    return arrival_key(CHAT_PAYLOADS, "entry_pos", "event_pos")


def chat_events(items: DataFrame) -> DataFrame:
    """Return events of all types, including those missing a sender or page id."""
    return items.where(F.col("event_pos").isNotNull()).select(
        *_POSITION_COLUMNS,
        "received_at",
        "platform",
        "page_id",
        "psid",
        "recipient_id",
        "event_at",
    )


def chat_messages(items: DataFrame) -> DataFrame:
    """Return one row per message delivery, deriving missing ids from psid and epoch seconds."""
    epoch_seconds = F.expr("unix_millis(event_at) div 1000")
    synthetic_id = F.concat_ws("_", F.lit("nomid"), "psid", epoch_seconds)
    return (
        filter_accepted(items)
        .where(F.col("message").isNotNull())
        .select(
            *_POSITION_COLUMNS,
            F.coalesce("message.mid", synthetic_id).alias("message_id"),
            "psid",
            "page_id",
            "platform",
            F.when(F.col("message.is_echo"), "out").otherwise("in").alias("direction"),
            F.col("message.text").alias("body"),
            F.col("event_at").alias("sent_at"),
            "recipient_id",
            "received_at",
            event_arrival_key(),
        )
    )


def chat_referrals(items: DataFrame) -> DataFrame:
    """Return one row per referral delivery that has an ``ad_id`` or a ``ref`` tag."""
    return (
        filter_accepted(items)
        .where(F.col("referral.is_traceable"))
        .select(
            *_POSITION_COLUMNS,
            "psid",
            "page_id",
            *(f"referral.{name}" for name in REFERRAL_FIELDS),
            F.col("event_at").alias("referred_at"),
            "received_at",
            event_arrival_key(),
        )
    )


def extract_referrals(payloads: DataFrame) -> DataFrame:
    """Return :func:`chat_referrals` from raw payloads, parsing only those that may contain one."""
    # A body with a referral contains either the literal word or a Unicode-escaped letter of it.
    may_have_referral = contains_any(F.col("payload"), ("referral", r"\u006", r"\u007"))
    return chat_referrals(parse_chat(payloads.where(may_have_referral)))


def chat_rejects(items: DataFrame) -> DataFrame:
    """Return quarantine rows for malformed bodies and events missing a sender or page id."""
    return to_quarantine_rows(items, CHAT_PAYLOADS, "entry_pos", "event_pos")


def audit_events(items: DataFrame) -> DataFrame:
    """Return all referrals and text messages as received, including those dropped at ingestion."""
    kinds = F.array(
        F.when(F.col("referral").isNotNull(), "referral"),
        F.when(F.col("message.has_text"), "message"),
    )
    is_referral = F.col("kind") == "referral"
    return (
        items.withColumn("kind", F.explode(kinds))
        .where(F.col("kind").isNotNull())
        .select(
            *_POSITION_COLUMNS,
            "kind",
            "psid",
            *(
                F.when(is_referral, F.col(f"referral.{name}")).alias(name)
                for name in ("ad_id", "ref", "source")
            ),
            F.when(~is_referral, F.col("message.text")).alias("text"),
        )
    )


def _referral_struct(click: Column) -> Column:
    fields = {
        name: F.try_variant_get(click, f"$.{name}", "variant")
        for name in REFERRAL_FIELDS
    }
    referral = F.struct(
        *(as_text(value).alias(name) for name, value in fields.items()),
        first_truthy(fields["ad_id"], fields["ref"]).isNotNull().alias("is_traceable"),
    )
    return F.when(click.isNotNull(), referral)


def _message_field(name: str) -> Column:
    """Return a message field's last value. With duplicate keys, a map lookup returns the first."""
    reverse_pos = F.array_position(F.reverse(F.map_keys("event.message")), name)
    return F.get(
        F.map_values("event.message"),
        (F.size("event.message") - reverse_pos).cast("int"),
    )


def _message_struct(mid: Column, text: Column) -> Column:
    message = F.struct(
        F.when(is_truthy_with_text(mid, _message_field("mid")), mid).alias("mid"),
        text.alias("text"),
        is_truthy_with_text(text, _message_field("text")).alias("has_text"),
        is_given(_message_field("is_echo")).eqNullSafe(True).alias("is_echo"),
    )
    return F.when(F.size("event.message") > 0, message)
