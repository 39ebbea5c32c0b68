"""Tests for parsing raw feeds into typed rows. All payloads, valid or malformed, are synthetic."""

import json

import pytest

from clicktill.operators import chat, crm, history
from clicktill.operators.quarantine import filter_accepted
from clicktill.schemas import CHAT_PAYLOADS, CRM_PAYLOADS, HISTORY_PAGES
from tests.support import (
    RECEIVED_AT,
    make_chat_body,
    create_df,
    make_payloads,
    collect_tuples,
    utc,
)


def parse_chat_bodies(spark, *bodies):
    return chat.parse_chat(create_df(spark, CHAT_PAYLOADS, make_payloads(*bodies)))


def parse_order_bodies(spark, *bodies):
    return crm.parse_orders(
        create_df(spark, CRM_PAYLOADS, make_payloads(*bodies, route="orders"))
    )


def test_missing_event_time_defaults_to_received_at(spark):
    parsed = parse_chat_bodies(
        spark, make_chat_body({"timestamp": 1782012600000}, {"timestamp": 0}, {})
    )
    expected = [(utc("2026-06-21T03:30"),), (RECEIVED_AT,), (RECEIVED_AT,)]
    assert collect_tuples(chat.chat_events(parsed), "event_at") == expected


def test_uses_first_non_empty_referral_without_merging_fields(spark):
    message_referral = {"message": {"referral": {"ad_id": "A"}}}
    body = make_chat_body(
        {"referral": {}, **message_referral},
        {"referral": {"source": "ADS"}, **message_referral},
        {"postback": {"referral": {"ad_id": "", "ref": "bio"}}},
    )
    referrals = chat.chat_referrals(parse_chat_bodies(spark, body))
    assert collect_tuples(referrals, "event_pos", "ad_id", "ref") == [
        (0, "A", None),
        (2, "", "bio"),
    ]


def test_extracts_referral_with_escaped_json_key(spark):
    text = json.dumps(make_chat_body({"referral": {"ad_id": "A"}}))
    bodies = (text.replace("referral", key) for key in (r"referral", r"referral"))
    referrals = chat.extract_referrals(
        create_df(spark, CHAT_PAYLOADS, make_payloads(*bodies))
    )
    assert collect_tuples(referrals, "ad_id") == [("A",), ("A",)]


def test_assigns_message_direction_and_id(spark):
    echo = {"sender": {"id": "p1"}, "recipient": {"id": "u1"}}
    parsed = parse_chat_bodies(
        spark,
        make_chat_body(
            {"message": {}},
            {"timestamp": 1782012600999, "message": {"attachments": []}},
            {**echo, "message": {"mid": "m", "is_echo": True, "text": ""}},
        ),
    )
    assert collect_tuples(
        chat.chat_messages(parsed), "message_id", "psid", "direction", "body"
    ) == [
        ("nomid_u1_1782012600", "u1", "in", None),
        ("m", "p1", "out", ""),
    ]
    assert (
        collect_tuples(chat.chat_messages(chat.key_echoes_by_recipient(parsed)), "psid")
        == [("u1",)] * 2
    )


def test_element_type_mismatch_does_not_affect_sibling_elements(spark):
    body = make_chat_body({"message": "text"}, {"message": {"mid": "m"}})
    body["entry"][0]["messaging"].insert(1, [7])
    body["entry"].insert(0, "junk")
    messages = chat.chat_messages(parse_chat_bodies(spark, body))
    assert collect_tuples(messages, "entry_pos", "event_pos", "message_id") == [
        (1, 2, "m")
    ]


def test_invalid_bodies_and_events_are_rejected_with_raw_content(spark):
    invalid_bodies = [
        None,
        "",
        "[]",
        "{} {}",
        "{},{}",
        "{'entry': []}",
        '{"entry": [], "x": NaN}',
    ]
    body = {
        "entry": [{"id": "p1", "messaging": [{"sender": {"id": "u1"}}, {"unknown": 1}]}]
    }
    rejects = chat.chat_rejects(parse_chat_bodies(spark, *invalid_bodies, body))
    assert collect_tuples(rejects, "position", "reason", "raw") == [
        *(([], "body is not a JSON object", text) for text in invalid_bodies),
        ([0, 1], "event has no sender", '{"unknown":1}'),
    ]


def test_order_field_fallback_is_resolved_before_casting(spark):
    parsed = parse_order_bodies(
        spark,
        [
            {"id": 7, "revenue": 0, "total": "90"},
            {"order_id": " a\t\n", "revenue": "0", "total": 90, "phone": 909123456},
            {
                "order_id": "b",
                "revenue": "5,000",
                "total": 90,
                "products": "",
                "items_text": "wax",
            },
            {"order_id": "  ", "id": "x"},
        ],
    )
    assert collect_tuples(
        filter_accepted(parsed),
        "order_id",
        "revenue",
        "phone",
        "products",
        "ordered_at",
    ) == [
        ("7", 90, None, None, RECEIVED_AT),
        ("a", 0, "0909123456", None, RECEIVED_AT),
        ("b", 0, None, "wax", RECEIVED_AT),
    ]


def test_rejects_body_that_breaks_out_of_json_wrapper(spark):
    suffixes = (
        '],"closed":true}xx',
        "]}",
        ",{}]}",
        '],"other":[1',
        '],"values":[{},{"id":"b"}',
        ",{}",
    )
    orders = parse_order_bodies(
        spark, *('{"id":"a","revenue":5}' + suffix for suffix in suffixes)
    )
    assert collect_tuples(orders, "fault") == [("body is not valid JSON",)] * len(
        suffixes
    )
    events = parse_chat_bodies(
        spark, *(json.dumps(make_chat_body({})) + suffix for suffix in suffixes)
    )
    assert collect_tuples(events, "fault") == [("body is not a JSON object",)] * len(
        suffixes
    )


def test_duplicate_json_key_uses_last_value_regardless_of_session_config(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    orders = parse_order_bodies(
        spark, '[{"id":"j"},{"id":"x","note":1,"note":2,"id":"k"}]'
    )
    assert collect_tuples(filter_accepted(orders), "order_id") == [("j",), ("k",)]
    body = json.dumps(make_chat_body({"message": {"text": "first", "again": "last"}}))
    messages = chat.chat_messages(
        parse_chat_bodies(spark, body.replace("again", "text"))
    )
    assert collect_tuples(messages, "body") == [("last",)]


def test_invalid_orders_are_rejected_individually(spark):
    orders = [
        3,
        {},
        {"id": "a", "ordered_at": "soon"},
        {"id": "b", "total": 1e14},
        {"id": "c"},
    ]
    parsed = parse_order_bodies(spark, '{"id": "cut', [], orders)
    assert collect_tuples(filter_accepted(parsed), "pos", "order_id") == [(4, "c")]
    assert [
        reason for (reason,) in collect_tuples(crm.order_rejects(parsed), "reason")
    ] == [
        "body is not valid JSON",
        "order is not a JSON object",
        "order has no id",
        "order time is not ISO 8601",
        "revenue exceeds 14 digits",
    ]


def test_link_requires_psid_and_phone(spark):
    links = [
        {"psid": "u1", "phone": phone}
        for phone in (84909123456, "0", 0, "none", [1], None)
    ]
    rows = make_payloads(*links, {"psid": "", "phone": "1"}, links[:1], route="link")
    parsed = crm.parse_links(create_df(spark, CRM_PAYLOADS, rows))
    assert collect_tuples(filter_accepted(parsed), "phone") == [("0909123456",), ("0",)]
    assert crm.link_rejects(parsed).count() == 6


def test_history_keys_inbound_and_outbound_messages_by_customer(spark):
    messages = [
        {"id": "m2", "from": {"id": "p1"}, "created_time": "2026-03-02T09:00:00+0000"},
        {"id": "m1", "created_time": "2026-03-02T08:00:00+0000"},
        {"id": "m0", "created_time": "unknown"},
    ]
    participants = [{"id": "p1"}, {"id": "u1", "name": "Lan"}]
    conversations = [
        {
            "id": "t1",
            "participants": {"data": participants},
            "messages": {"data": messages},
        },
        {"id": "t2", "participants": {"data": participants[:1]}},
    ]
    page = {
        "payload_id": 1,
        "page_id": "p1",
        "platform": "facebook",
        "data": conversations,
    }
    parsed = history.parse_history(create_df(spark, HISTORY_PAGES, [page]))
    assert collect_tuples(history.history_customers(parsed), "psid", "name") == [
        ("u1", "Lan")
    ]
    assert collect_tuples(history.history_messages(parsed), "psid", "direction") == [
        ("u1", "out"),
        ("u1", "in"),
    ]
    assert collect_tuples(
        history.history_threads(parsed), "first_message_at", "last_message_at"
    ) == [
        (utc("2026-03-02T08:00"), utc("2026-03-02T09:00")),
        (None, None),
    ]
    assert collect_tuples(history.history_rejects(parsed), "position") == [([0, 2],)]
