"""Tests for raw feed scrubbing, with a pure Python reference. All payloads are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from clicktill.operators.scrub import scrub_chat
from clicktill.queries.inputs import get_source_path
from clicktill.schemas import CHAT_PAYLOADS, CRM_PAYLOADS, HISTORY_PAGES, THREAD_LOOKUPS
from clicktill.sources.feeds import read_feed
from tests.support import collect_sorted, make_chat_body, create_df, make_payloads

FEEDS = CHAT_PAYLOADS, CRM_PAYLOADS, HISTORY_PAGES, THREAD_LOOKUPS
REQUESTED_PSIDS = ("u0", "u3", "u7")


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def list_or_empty(value):
    return value if isinstance(value, list) else []


def reference_scrub_chat(body):
    match_flags = []
    for entry in list_or_empty(get_nested(body, "entry")):
        events = list_or_empty(get_nested(entry, "messaging"))
        for event in [event for event in events if isinstance(event, dict)]:
            participant_ids = get_nested(event, "sender", "id"), get_nested(
                event, "recipient", "id"
            )
            match_flags.append(
                any(
                    participant_id in REQUESTED_PSIDS
                    for participant_id in participant_ids
                )
            )
            if match_flags[-1]:
                events.remove(event)
    return match_flags


def reference_scrub_crm(body):
    match_flags = []
    for item in [
        item for item in list_or_empty(body) or [body] if isinstance(item, dict)
    ]:
        match_flags.append(item.get("psid") in REQUESTED_PSIDS)
        if match_flags[-1]:
            item.update(dict.fromkeys(item.keys() & {"psid", "phone", "name"}))
    return match_flags


def has_requested_psid(conversation):
    participants = list_or_empty(get_nested(conversation, "participants", "data"))
    senders = [
        get_nested(message, "from")
        for message in list_or_empty(get_nested(conversation, "messages", "data"))
    ]
    return any(
        get_nested(participant, "id") in REQUESTED_PSIDS
        for participant in participants + senders
    )


def read_feed_rows(data_dir, feed):
    return pq.read_table(get_source_path(data_dir, feed)).to_pylist()


def test_falls_back_to_text_search_only_for_invalid_json(spark, all_keys_hot):
    bodies = ['{"a":"u0"', '{"a":"u00"', '{"a":"u0', '["u0"]', " null ", None]
    payloads = create_df(spark, CHAT_PAYLOADS, make_payloads(*bodies))
    erasure_requests = create_df(spark, "psid string", [("u0",)])
    assert collect_sorted(
        scrub_chat(payloads, erasure_requests),
        "payload_id",
        "erased",
        "kept",
        "payload",
    ) == [
        (0, 1, 0, None),
        *(
            (payload_id, 0, int(payload_id < 3), bodies[payload_id])
            for payload_id in range(1, 6)
        ),
    ]


@pytest.mark.parametrize("others", [0, 30], ids=["broadcast", "too many to broadcast"])
def test_scrubs_same_positions_for_duplicate_or_null_payload_ids(
    spark, all_keys_hot, others
):
    matching_body = make_chat_body({}, sender="u0")
    two_event_body = make_chat_body({}, {"timestamp": 2})
    bodies = [
        (1, matching_body),
        (1, two_event_body),
        (None, matching_body),
        (2, two_event_body),
    ]
    payloads = create_df(
        spark,
        CHAT_PAYLOADS,
        [(payload_id, None, json.dumps(body)) for payload_id, body in bodies],
    )
    erasure_requests = create_df(
        spark, "psid string", zip(["u0", *(f"other{n}" for n in range(others))])
    )
    scrubbed = collect_sorted(
        scrub_chat(payloads, erasure_requests),
        "payload_id",
        "erased",
        "kept",
        "payload",
    )
    assert [(*fields, json.loads(text)) for *fields, text in scrubbed] == [
        (1, 1, 0, make_chat_body()),
        (1, 1, 1, make_chat_body({"timestamp": 2})),
        (2, 0, 2, two_event_body),
        (None, 1, 0, make_chat_body()),
    ]
    assert scrub_chat(payloads.limit(0), erasure_requests.limit(0)).isEmpty()


def test_erases_corrupt_record_only_if_it_contains_quoted_requested_psid(
    spark, tmp_path
):
    # Synthetic JSON line, deliberately truncated.
    feed_path = tmp_path / "chat.json"
    feed_path.write_text('{"payload": "u0"\n')
    erasure_requests = create_df(spark, "psid string", [("u0",)])
    payloads = read_feed(spark, CHAT_PAYLOADS, str(feed_path))
    assert collect_sorted(
        scrub_chat(payloads, erasure_requests), "erased", "kept", "payload"
    ) == [(1, 0, None)]
    assert collect_sorted(
        scrub_chat(payloads, erasure_requests.limit(0)), "kept", "payload"
    ) == [(1, '{"payload": "u0"')]
