"""Test reports against hand-calculated results. All people, phones and orders are fictional."""

from datetime import date, timedelta

import pytest

from clicktill import Tables
from clicktill.operators import chat
from clicktill.operators.threads import compute_thread_updates
from clicktill.plans.integrity import audit_store
from clicktill.reports import attribution, inbox, journeys, value
from clicktill.reports.sessions import chat_sessions
from clicktill.schemas import (
    CHAT_PAYLOADS,
    CUSTOMERS,
    MESSAGES,
    ORDERS,
    REFERRALS,
    SPEND,
    THREADS,
)
from clicktill.sources.tables import conform_to_schema
from tests.support import (
    RECEIVED_AT,
    collect_sorted,
    make_chat_body,
    create_df,
    make_payloads,
    utc,
    write_table,
)

pytestmark = pytest.mark.usefixtures("interpreted")

SALON_TABLES = {
    CUSTOMERS: (
        "psid string, phone string, page_id string",
        [
            ("an", "01", "p1"),
            ("binh", "02", "p2"),
            ("chi", "", "p1"),
            ("dung", "04", "p1"),
        ],
    ),
    REFERRALS: (
        "id bigint, psid string, ad_id string, source string, referred_at string",
        [
            (1, "an", "A", "ADS", "2026-01-01 00:00"),
            (2, "binh", "A", "ADS", "2026-01-02 00:00"),
            (3, "chi", "A", "ADS", "2026-01-03 00:00"),
            (4, "dung", "A", "ADS", "2026-01-04 00:00"),
            (5, "binh", "B", "ADS", "2026-03-01 00:00"),
        ],
    ),
    MESSAGES: (
        "message_id string, conversation_id string, psid string, direction string, sent_at string",
        [
            ("m1", "t1", "an", "in", "2026-01-01 00:00"),
            ("m2", "t1", "an", "in", "2026-01-07 23:59"),
            ("m3", "t2", "an", "in", "2026-01-14 23:59"),
            ("m4", "t3", "binh", "in", "2026-03-02 00:00"),
            ("m5", None, "chi", "in", "2026-01-10 00:00"),
            ("m6", "t4", "dung", "out", "2026-01-04 00:00"),
        ],
    ),
    ORDERS: (
        "order_id string, phone string, revenue bigint, products string, ordered_at string",
        [
            ("o1", "01", 600, "Wax;  hot stone , wax", "2026-01-10 00:00"),
            ("o2", "01", 500, "hot stone", "2026-01-31 17:00"),
            ("o3", "02", 90, " ; ", "2026-03-05 00:00"),
            ("o4", "09", 70, "wax", "2026-01-20 00:00"),
        ],
    ),
    SPEND: (
        "ad_id string, date string, spend int, impressions int, clicks int, ad_name string",
        [
            ("A", "2026-01-01", 0, 0, None, "first name"),
            ("A", "2026-01-02", 700, 1000, None, "renamed"),
            ("A", "2026-01-03", 300, 3000, 8, None),
            ("B", "2026-06-23", 50, None, 0, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def salon(spark):
    return Tables.of(
        spark,
        {table: create_df(spark, *content) for table, content in SALON_TABLES.items()},
    )


def test_items_by_ad_splits_on_commas_and_semicolons_over_all_time(salon):
    assert collect_sorted(attribution.items_by_ad(salon)) == [
        ("A", "hot stone", 2, 800),
        ("A", "wax", 1, 300),
        ("B", None, 1, 90),
    ]


def test_ad_funnel_counts_stages_from_click_to_repeat_order(salon):
    assert collect_sorted(journeys.ad_funnel(salon)) == [
        ("A", 3, 2, 1, 1, 1),
        ("B", 1, 1, 1, 1, 0),
    ]


def test_ad_payback_uses_first_touch_attribution_and_local_date(salon):
    assert collect_sorted(value.ad_payback(salon)) == [
        ("A", 1000, date(2026, 1, 2), 1190, date(2026, 2, 1), 30),
        ("B", 50, date(2026, 6, 23), 0, None, None),
    ]


def test_acquisition_cohorts_accumulate_revenue_by_local_month(salon):
    assert collect_sorted(value.acquisition_cohorts(salon)) == [
        (date(2026, 1, 1), "ads", 0, 1, 1, 600, 600),
        (date(2026, 1, 1), "ads", 1, 1, 1, 500, 1100),
        (date(2026, 1, 1), "organic", 0, 1, 1, 70, 70),
        (date(2026, 3, 1), "ads", 0, 1, 1, 90, 90),
    ]


def test_session_and_click_attribution_expire_at_exactly_seven_days(salon):
    assert collect_sorted(
        chat_sessions(salon), "psid", "session_no", "ended_at", "messages", "ad_id"
    ) == [
        ("an", 1, utc("2026-01-07 23:59"), 2, "A"),
        ("an", 2, utc("2026-01-14 23:59"), 1, None),
        ("binh", 1, utc("2026-03-02"), 1, "B"),
        ("chi", 1, utc("2026-01-10"), 1, None),
    ]


def test_threads_are_updated_or_created_from_messages(spark, salon):
    existing_thread = {"conversation_id": "t1", "psid": "an", "message_count": 9}
    threads = create_df(
        spark, THREADS, [{**existing_thread, "last_message_at": utc("2026-01-02")}]
    )
    updates = compute_thread_updates(
        conform_to_schema(threads, THREADS.stored_columns),
        salon.messages,
        salon.customers,
        RECEIVED_AT,
    )
    columns = (
        "conversation_id",
        "page_id",
        "last_message_at",
        "message_count",
        "is_new_contact",
    )
    assert collect_sorted(updates, *columns, "created_at") == [
        ("t1", None, utc("2026-01-07 23:59"), 9, True, None),
        ("t2", "p1", utc("2026-01-14 23:59"), 1, False, RECEIVED_AT),
        ("t3", "p2", utc("2026-03-02"), 1, True, RECEIVED_AT),
    ]
    assert compute_thread_updates(
        updates, salon.messages, salon.customers, RECEIVED_AT
    ).isEmpty()


def test_reply_time_is_measured_from_first_unanswered_message(spark):
    def make_event(offset_seconds, **echo_fields):
        participants = (
            {"sender": {"id": "p1"}, "recipient": {"id": "u1"}} if echo_fields else {}
        )
        message = {"mid": f"m{offset_seconds}", **echo_fields}
        return {
            "timestamp": 1782012600000 + int(1000 * offset_seconds),
            "message": message,
            **participants,
        }

    events = (
        make_event(0),
        make_event(4),
        make_event(10, is_echo=True),
        make_event(20),
        make_event(20.5, is_echo=True),
        make_event(30),
    )
    items = chat.parse_chat(
        create_df(spark, CHAT_PAYLOADS, make_payloads(*[make_chat_body(*events)] * 2))
    )
    assert collect_sorted(inbox.reply_times(chat.chat_messages(items))) == [
        ("p1", date(2026, 6, 21), 3, 2, 5.25, 10)
    ]


def test_webhook_outages_only_include_gaps_over_30_minutes(spark):
    timestamps = [
        RECEIVED_AT + timedelta(seconds=s)
        for s in (0, 1800, 3600.5, 3600.5, 3660, 3660.5)
    ]
    outages = inbox.webhook_outages(
        create_df(spark, CHAT_PAYLOADS, enumerate(timestamps))
    )
    assert collect_sorted(outages) == [(timestamps[1], timestamps[2], 1800, 3)]


def test_audit_store_writes_each_failing_row(spark, tmp_path):
    write_table(tmp_path, CUSTOMERS, [("an", "Facebook", None), ("an", "facebook", "")])
    write_table(
        tmp_path, ORDERS, [("o1", None, "an"), ("o2", None, "An"), (None, None, None)]
    )
    report = audit_store(spark, str(tmp_path), str(tmp_path / "findings"))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "findings"))) == [
        ("chat_customers", "page_id", "required", "an", None),
        ("chat_customers", "platform", "allowed", "an", "Facebook"),
        *[("chat_customers", "psid", "key", "an", "an")] * 2,
        ("pos_orders", "order_id", "key", None, None),
        ("pos_orders", "psid", "reference", "o2", "An"),
    ]
    assert report.count() == 21
    assert ("pos_orders", "psid", "reference", 2, 1) in collect_sorted(report)
