"""Tests for the main reports on a dataset small enough to verify by hand. Chats are synthetic."""

from datetime import date

import pytest

from clicktill import Period, Tables
from clicktill.operators.customers import backfill_phones_from_chat
from clicktill.reports import attribution, budget, contacts, coverage, topics, value
from clicktill.schemas import CUSTOMERS, MESSAGES, ORDERS, REFERRALS, SPEND
from tests.support import collect_sorted, create_df, collect_tuples, utc

PERIOD = Period(date(2026, 6, 20), date(2026, 6, 21))
SCHEMAS = {
    CUSTOMERS: "psid string, phone string",
    REFERRALS: "id bigint, psid string, ad_id string, source string, referred_at string",
    MESSAGES: "message_id string, psid string, direction string, body string, sent_at string",
    ORDERS: "order_id string, phone string, psid string, revenue bigint, ordered_at string",
    SPEND: "ad_id string, date string, spend bigint, results_msg bigint",
}
SCENARIO = {
    CUSTOMERS: [
        ("u1", "0900000001"),
        ("u2", "0900000002"),
        ("u3", "0900000002"),
        ("u4", None),
        ("u5", ""),
        ("u6", "0900000006"),
    ],
    REFERRALS: [
        (1, "u1", "A", "ADS", "2026-06-10 02:00"),
        (2, "u1", "B", "ADS", "2026-06-20 02:00"),
        (3, "u2", "A", "ADS", "2026-06-19 17:00"),
        (4, "u3", "A", "ADS", "2026-06-20 05:00"),
        (5, "u4", None, "SHORTLINK", "2026-06-21 03:00"),
        (6, "u5", None, "ADS", "2026-06-21 04:00"),
        (7, "u6", "C", "ADS", "2026-06-25 00:00"),
        (8, "u1", "C", "ADS", None),
    ],
    MESSAGES: [
        ("m1", "u1", "in", "xin bảng giá", "2026-06-10 02:00"),
        ("m2", "u1", "in", "đặt lịch", "2026-06-20 02:00"),
        ("m3", "u2", "in", "giá combo", "2026-06-19 17:00"),
        ("m4", "u3", "in", None, "2026-06-20 05:00"),
        ("m5", "u4", "out", "hotline 0911111111", "2026-06-21 02:00"),
        ("m6", "u4", "in", "sđt +84 90 000 0004", "2026-06-21 03:00"),
        ("m7", "u5", "in", "địa chỉ", "2026-06-21 16:59:59"),
        ("m8", "u4", "in", "0900000044", "2026-06-21 17:00"),
    ],
    ORDERS: [
        ("o1", "0900000001", None, 1000, "2026-06-20 06:00"),
        ("o2", "0900000002", None, 500, "2026-06-21 06:00"),
        ("o3", None, "u1", 200, "2026-06-21 07:00"),
        ("o4", "0900000009", None, 700, "2026-06-21 08:00"),
        ("o5", "0900000006", "u6", 300, "2026-06-20 09:00"),
        ("o6", "0900000001", None, 401, "2026-06-21 17:00"),
    ],
    SPEND: [
        ("A", "2026-06-10", 600, 1),
        ("A", "2026-06-20", 300, 2),
        ("A", "2026-06-21", 100, None),
        ("B", "2026-06-20", 900, 1),
        ("D", "2026-06-21", 250, 1),
    ],
}


def create_tables(spark, rows_by_table):
    return Tables.of(
        spark,
        {t: create_df(spark, SCHEMAS[t], rows) for t, rows in rows_by_table.items()},
    )


@pytest.fixture(scope="module")
def tables(spark):
    return create_tables(spark, SCENARIO)


def test_contact_metrics(tables):
    counts = contacts.period_contacts(tables, PERIOD)
    metrics = contacts.contact_metrics(counts, PERIOD)
    assert collect_tuples(metrics) == [
        (PERIOD.since, PERIOD.until, PERIOD.tz, 5, 4, 1, 3)
    ]
    by_ad = contacts.conversations_by_ad(counts)
    assert collect_sorted(by_ad) == [("A", 2, 2), ("B", 1, 0), (None, 1, 1)]


def test_shared_phone_double_counts_revenue_but_not_orders(tables):
    by_ad = attribution.ad_attribution(tables, PERIOD)
    assert collect_sorted(by_ad) == [
        ("A", 400, 2, 2, 2, 1, 1000, 2.5),
        ("B", 900, 1, 1, 0, 2, 1200, 1.33),
        ("C", 0, 0, 0, 0, 1, 300, None),
        ("D", 250, 1, 0, 0, 0, 0, 0.0),
    ]
    assert collect_tuples(attribution.attribution_summary(by_ad)) == [
        (1550, 2500, 1.61, 4)
    ]


def test_single_credit_counts_each_order_once(tables):
    by_ad = attribution.ad_attribution(tables, PERIOD, single_credit=True)
    assert collect_sorted(by_ad, "ad_id", "revenue", "roas")[0] == ("A", 500, 1.25)
    lifetime = attribution.lifetime_attribution(tables, single_credit=True)
    assert collect_tuples(lifetime, "ad_id", "revenue") == [
        ("B", 1601),
        ("A", 500),
        ("C", 300),
        (None, 0),
    ]


def test_roas_rounds_half_up_per_ad_and_half_even_in_summary(spark):
    tables = create_tables(
        spark,
        {
            REFERRALS: [(1, "u1", "A", "ADS", None)],
            ORDERS: [("o1", None, "u1", 1, "2026-06-20")],
            SPEND: [("A", "2026-06-20", 8, None)],
        },
    )
    by_ad = attribution.ad_attribution(tables, PERIOD)
    assert (
        by_ad.first().roas,
        attribution.attribution_summary(by_ad).first().roas,
    ) == (0.13, 0.12)


def test_lifetime_attribution_lists_highest_revenue_first(tables):
    assert collect_tuples(attribution.lifetime_attribution(tables)) == [
        ("B", 1, 3, 1601, 900, 1.78),
        ("A", 2, 1, 1000, 1000, 1.0),
        ("C", 1, 1, 300, 0, None),
        (None, 1, 0, 0, 0, None),
    ]


def test_coverage_sorts_by_date_descending(tables):
    assert collect_tuples(coverage.daily_coverage(tables)) == [
        (date(2026, 6, 21), 2, 1, 50.0),
        (date(2026, 6, 20), 2, 2, 100.0),
        (date(2026, 6, 19), 1, 1, 100.0),
        (date(2026, 6, 10), 1, 1, 100.0),
    ]
    assert collect_tuples(coverage.overall_coverage(tables)) == [(5, 4, 80.0)]


def test_contact_lists_are_ordered(tables):
    assert collect_tuples(contacts.contacts_by_ad(tables)) == [
        ("A", 2),
        (None, 1),
        ("B", 1),
        ("C", 1),
    ]
    assert collect_tuples(
        contacts.attributed_contacts(tables), "psid", "ad_id", "first_message"
    ) == [
        ("u6", "C", None),
        ("u5", None, "địa chỉ"),
        ("u3", "A", None),
        ("u1", "B", "xin bảng giá"),
        ("u2", "A", "giá combo"),
    ]


def test_lifetime_value_uses_first_touch_attribution(tables):
    assert collect_tuples(value.top_customers(tables, limit=2)) == [
        ("0900000001", "A", 2, 1401, utc("2026-06-20T06:00"), utc("2026-06-21T17:00")),
        ("0900000009", None, 1, 700, utc("2026-06-21T08:00"), utc("2026-06-21T08:00")),
    ]
    assert collect_sorted(value.clv_by_ad(tables)) == [
        (value.ORGANIC, 1, 700, 700, 1),
        ("A", 2, 1901, 951, 3),
        ("C", 1, 300, 300, 1),
    ]


def test_backfill_uses_earliest_phone_from_inbound_messages(tables):
    backfilled = backfill_phones_from_chat(tables.customers, tables.messages)
    assert collect_tuples(backfilled, "psid", "phone") == [("u4", "0900000004")]


def test_demand_topics_accepts_custom_keywords(tables):
    keywords = {"silent": ["zzz"], "asks": ["giá", "combo", "lịch"]}
    ranking = topics.demand_topics(tables, PERIOD, keywords)
    assert collect_tuples(ranking) == [("asks", 2, 2, 1), ("silent", 0, 0, 2)]


def test_budget_advice_requires_sufficient_data(spark):
    ads = {"star": (1000, 30), "usual": (1000, 10), "poor": (2000, 4), "dud": (600, 0)}
    ads["lucky"] = (10, 1)
    tables = create_tables(
        spark,
        {
            REFERRALS: [(n, ad, ad, "ADS", None) for n, ad in enumerate(ads)],
            SPEND: [(ad, "2026-06-20", spend, None) for ad, (spend, _) in ads.items()],
            ORDERS: [
                (f"{ad}{n}", None, ad, 200, "2026-06-20")
                for ad, (_, order_count) in ads.items()
                for n in range(order_count)
            ],
        },
    )
    assert collect_sorted(
        budget.budget_advice(tables, PERIOD), "ad_id", "advice", "suggested_spend"
    ) == [
        ("dud", "stop", 0),
        ("lucky", "wait", 10),
        ("poor", "cut", 1000),
        ("star", "scale", 1200),
        ("usual", "keep", 1000),
    ]
    high_target_advice = budget.budget_advice(
        tables, PERIOD, budget.BudgetPolicy(target_roas=5)
    )
    assert dict(collect_tuples(high_target_advice, "ad_id", "advice"))["usual"] == "cut"
