"""Scrub the personal data of requested psids from raw feeds, leaving all other data unchanged.

Each ``scrub_`` function takes a feed, the distinct requested ``psid``s and, if known, their
``count``. It returns the scrubbed feed rows, with per-row counts of the items that were ``erased``
and ``kept``.

A feed is read and parsed once, into a scratch table that stores each row with the ids found in its
items. Only bodies that contain items to erase are parsed again.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.operators.bodies import with_parsed_body
from clicktill.operators.erasure import extract_quoted_strings
from clicktill.operators.frames import with_computed
from clicktill.operators.skew import make_size_aware_lookup
from clicktill.sources.scratch import materialize_scratch_table

_IDENTITY_FIELDS = ("psid", "phone", "name")


def scrub_chat(
    payloads: DataFrame, requested: DataFrame, count: int | None = None
) -> DataFrame:
    """Remove events sent or received by a requested psid. Arrays left empty are kept."""

    def scrub_entry(entry: Column, outer_idx: Column) -> Column:
        retained_events = F.filter(
            _get_variant_array(entry, "$.messaging"),
            lambda _, inner_idx: ~_is_marked_for_erasure(outer_idx, inner_idx),
        )
        scrubbed_entry = _replace_fields(
            entry, ["messaging"], F.to_variant_object(retained_events)
        )
        return F.when(retained_events.isNotNull(), scrubbed_entry).otherwise(entry)

    entries = _get_variant_array(F.col("body"), "$.entry")
    scrubbed_entries = F.to_variant_object(F.transform(entries, scrub_entry))
    body = _replace_fields(F.col("body"), ["entry"], scrubbed_entries)
    return _scrub_bodies(
        _mark_for_erasure(with_chat_items(payloads), requested, count), body
    )


def scrub_crm(
    payloads: DataFrame, requested: DataFrame, count: int | None = None
) -> DataFrame:
    """Null out psid, phone and name in every object with a requested psid, regardless of route."""
    body, outer_idx = F.col("body"), F.lit(0)

    def scrub_object(value: Column, inner_idx: Column) -> Column:
        redacted = _replace_fields(value, _IDENTITY_FIELDS, F.lit(None))
        return F.when(_is_marked_for_erasure(outer_idx, inner_idx), redacted).otherwise(
            value
        )

    marked = _mark_for_erasure(with_crm_items(payloads), requested, count)
    scrubbed_array = F.to_variant_object(
        F.transform(_get_variant_array(body, "$"), scrub_object)
    )
    return _scrub_bodies(
        marked, F.coalesce(scrubbed_array, scrub_object(body, outer_idx))
    )


def scrub_history(
    pages: DataFrame, requested: DataFrame, count: int | None = None
) -> DataFrame:
    """Remove conversations in which a requested psid is a participant or sender."""
    marked = _mark_for_erasure(with_history_items(pages), requested, count)
    outer_idx = F.lit(0)
    return marked.withColumn(
        "data",
        F.filter(
            "data", lambda _, inner_idx: ~_is_marked_for_erasure(outer_idx, inner_idx)
        ),
    )


def with_chat_items(payloads: DataFrame) -> DataFrame:
    """Add ``items``: each event's position and its sender and recipient ids."""

    def extract_events(entry: Column, outer_idx: Column) -> Column:
        events = _object_items(
            _get_variant_array(entry, "$.messaging"),
            outer_idx,
            "$.sender.id",
            "$.recipient.id",
        )
        return F.coalesce(events, F.array())

    entries = _get_variant_array(F.col("body"), "$.entry")
    return _with_body_items(payloads, F.flatten(F.transform(entries, extract_events)))


def with_crm_items(payloads: DataFrame) -> DataFrame:
    """Add ``items``: the position and psid of the root object, or each object in a root array."""
    values = F.coalesce(_get_variant_array(F.col("body"), "$"), F.array("body"))
    return _with_body_items(payloads, _object_items(values, F.lit(0), "$.psid"))


def with_history_items(pages: DataFrame) -> DataFrame:
    """Add ``items``: each conversation's position and its participant and sender ids."""
    outer_idx = F.lit(0)

    def to_item(conversation: Column, inner_idx: Column) -> Column:
        user_arrays = (
            conversation["participants"]["data"],
            conversation["messages"]["data"]["from"],
        )
        ids = F.concat(*(F.coalesce(users["id"], F.array()) for users in user_arrays))
        return F.when(conversation.isNotNull(), _item_struct(outer_idx, inner_idx, ids))

    return _with_items(pages, F.array_compact(F.transform("data", to_item)))


def find_items_to_erase(
    df: DataFrame, requested: DataFrame, count: int | None = None
) -> DataFrame:
    """Return each item's ``payload_id`` and ``place``, once per requested psid it contains."""
    item_psids = df.select("payload_id", F.inline("items")).select(
        "payload_id", "place", F.explode(F.array_distinct("ids")).alias("psid")
    )
    count = requested.count() if count is None else count
    return make_size_aware_lookup(requested, "psid", count, "left_semi")(item_psids)


def _with_body_items(payloads: DataFrame, items: Column) -> DataFrame:
    """Add ``items``, treating malformed JSON as one item whose quoted strings are candidate ids."""
    is_malformed = F.col("body").isNull() & ~F.col("payload").rlike(
        r"^[ \t\r\n]*null[ \t\r\n]*\z"
    )
    fallback_items = F.array(
        _item_struct(F.lit(0), F.lit(0), extract_quoted_strings("payload"))
    )
    return _with_items(
        with_parsed_body(payloads),
        F.when(is_malformed, fallback_items).otherwise(items),
    ).drop("body")


def _with_items(df: DataFrame, items: Column) -> DataFrame:
    return with_computed(df, items=F.coalesce(items, F.array()))


def _scrub_bodies(marked: DataFrame, scrubbed_body: Column) -> DataFrame:
    """Parse and reserialize only bodies with items to erase, nulling those with malformed JSON."""
    needs_scrub = F.col("erased") > 0
    raw_payload = F.col("payload")
    to_parse = marked.withColumns(
        {"original": raw_payload, "payload": F.when(needs_scrub, raw_payload)}
    )
    payload = F.when(needs_scrub, F.to_json(scrubbed_body)).otherwise(F.col("original"))
    return (
        with_parsed_body(to_parse, spread=False)
        .withColumn("payload", payload)
        .drop("original", "body")
    )


def _mark_for_erasure(
    df: DataFrame, requested: DataFrame, count: int | None
) -> DataFrame:
    """Add ``doomed`` (positions of items with a requested psid) and ``erased``/``kept`` counts."""
    df = materialize_scratch_table(df.withColumn("item_count", F.size("items")))
    matches_by_payload = find_items_to_erase(df, requested, count).groupBy("payload_id")
    positions_to_erase = materialize_scratch_table(
        matches_by_payload.agg(F.collect_set("place")).toDF("doomed_id", "doomed")
    )
    return (
        df.join(
            positions_to_erase,
            F.col("payload_id").eqNullSafe(F.col("doomed_id")),
            "left",
        )
        .withColumn("doomed", F.coalesce("doomed", F.array()))
        .withColumns(
            {"erased": F.size("doomed"), "kept": F.col("item_count") - F.size("doomed")}
        )
        .drop("items", "item_count")
    )


def _item_struct(outer_idx: Column, inner_idx: Column, ids: Column) -> Column:
    return F.struct(F.array(outer_idx, inner_idx).alias("place"), ids.alias("ids"))


def _is_marked_for_erasure(outer_idx: Column, inner_idx: Column) -> Column:
    return F.array_contains("doomed", F.array(outer_idx, inner_idx))


def _get_variant_array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "array<variant>")


def _object_items(values: Column, outer_idx: Column, *id_paths: str) -> Column:
    """Build an item for each JSON object in ``values``, with the ids found at ``id_paths``."""

    def to_item(value: Column, inner_idx: Column) -> Column:
        ids = F.array(*(F.try_variant_get(value, path, "string") for path in id_paths))
        return F.when(
            _fields(value).isNotNull(), _item_struct(outer_idx, inner_idx, ids)
        )

    return F.array_compact(F.transform(values, to_item))


def _fields(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _replace_fields(
    value: Column, field_names: Collection[str], replacement: Column
) -> Column:
    """Set the named fields of a JSON object to ``replacement``. Missing fields are not added."""
    fields = F.transform_values(
        _fields(value),
        lambda name, old_value: F.when(name.isin(*field_names), replacement).otherwise(
            old_value
        ),
    )
    return F.to_variant_object(fields)
