"""Tests that shared results are computed once, including edge cases. IDs and phones are synthetic."""

import pytest

from clicktill import Store
from clicktill.operators.credits import shared_credit
from clicktill.plans.receive import ChatRules, apply_items, parse_routes
from clicktill.schemas import CHAT_PAYLOADS, CRM_PAYLOADS, CUSTOMERS, REFERRALS
from tests.support import (
    collect_sorted,
    make_chat_body,
    create_df,
    with_read_counter,
    make_payloads,
    get_query_plan,
    write_table,
)

SALES = "psid string, phone string, revenue bigint"
HOLDERS = "psid string, phone string"


@pytest.fixture
def clicks(spark):
    ads = enumerate([("u1", "A"), ("u2", "B"), (None, "C")])
    rows = [
        {"id": n, "psid": psid, "ad_id": ad, "source": "ADS"} for n, (psid, ad) in ads
    ]
    return create_df(spark, REFERRALS, rows)


def test_shared_credit_does_not_rescan_inputs_to_detect_hot_keys(spark, clicks):
    order_rows = [
        ("u1", "01", 10),
        ("u1", "01", 10),
        ("u2", None, 7),
        (None, "01", 100),
        (None,) * 3,
    ]
    customer_rows = [("u1", "01"), ("u1", "01"), (None, "01"), ("u2", None)]
    orders_read, customers_read = (spark.sparkContext.accumulator(0) for _ in range(2))
    orders = with_read_counter(create_df(spark, SALES, order_rows), orders_read)
    customers = with_read_counter(
        create_df(spark, HOLDERS, customer_rows), customers_read
    )
    assert collect_sorted(shared_credit(orders, customers, clicks)) == [
        ("A", 3, 260),
        ("B", 1, 7),
    ]
    assert orders_read.value <= 2 * len(order_rows)
    assert customers_read.value <= 2 * len(customer_rows)
    assert shared_credit(orders.limit(0), customers.limit(0), clicks).isEmpty()


@pytest.mark.parametrize(
    ("sales", "holders", "credit"),
    [
        ([("u1", f"0{n}", 1) for n in range(9)], [("u1", "01")], ("A", 9, 9)),
        ([(f"u{n}", "01", 1) for n in range(2, 9)], [("u1", "01")], ("B", 1, 1)),
        ([(None, "01", 5)], [(f"u{n}", "01") for n in range(2, 9)], ("B", 1, 5)),
    ],
    ids=["psid of many orders", "phone of many orders", "phone of many customers"],
)
def test_shared_credit_salts_each_type_of_hot_key(
    spark, all_keys_hot, clicks, sales, holders, credit
):
    by_ad = shared_credit(
        create_df(spark, SALES, sales), create_df(spark, HOLDERS, holders), clicks
    )
    assert "_salt" in get_query_plan(by_ad)
    assert collect_sorted(by_ad) == [credit]


def test_batch_scans_customers_once_to_merge_and_once_to_rewrite(
    spark, tmp_path, monkeypatch
):
    existing_customers = [
        {"psid": "u1"},
        {"psid": "u2"},
        {"psid": "u2"},
        {"psid": None},
    ]
    write_table(tmp_path, CUSTOMERS, existing_customers)
    chat_body = make_chat_body({"message": {"mid": "m1"}}, sender="u3")
    order = {"order_id": "o1", "psid": "u1", "phone": "0900000001"}
    feeds = {
        "events": create_df(
            spark, CHAT_PAYLOADS, make_payloads(chat_body, chat_body, None)
        ),
        "orders": create_df(
            spark, CRM_PAYLOADS, make_payloads(order, order, route="orders")
        ),
    }
    store = Store(spark, str(tmp_path))
    customers_read = spark.sparkContext.accumulator(0)
    with store.batch() as batch:
        original_read = batch.read

        def counting_read(table, partitions=None):
            df = original_read(table, partitions)
            return with_read_counter(df, customers_read) if table is CUSTOMERS else df

        monkeypatch.setattr(batch, "read", counting_read)
        apply_items(batch, parse_routes(feeds, ChatRules()), ChatRules())
    assert customers_read.value <= 2 * len(existing_customers)
    assert collect_sorted(store.read(CUSTOMERS), "psid", "phone") == [
        ("u1", "0900000001"),
        *((psid, None) for psid in ("u2", "u2", "u3", None)),
    ]
