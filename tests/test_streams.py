"""Tests that stream output is independent of batch boundaries, batch order, restarts and replays.

All chat messages and phone numbers are synthetic.
"""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clicktill import Store
from clicktill.operators import threads
from clicktill.plans.bootstrap import start_store
from clicktill.plans.maintenance import repair_conversation_ids
from clicktill.plans.receive import ChatRules
from clicktill.plans.replay import replay_referrals
from clicktill.queries.sql import load_statement
from clicktill.schemas import (
    CHAT_PAYLOADS,
    CRM_PAYLOADS,
    CUSTOMERS,
)
from clicktill.streaming import receiver
from tests.support import (
    create_arrow_table,
    collect_sorted,
    make_chat_body,
    create_df,
    make_payloads,
    run_sql,
    collect_tuples,
    write_table,
)

pytestmark = pytest.mark.usefixtures("interpreted")


class LandingZone:
    """Lands edge-case data in three interleaved chunks to simulate out-of-order arrival."""

    def __init__(self, source_dir: str, folder: Path) -> None:
        self.source_dir, self.folder = source_dir, folder

    def path(self, feed) -> str:
        (self.folder / feed.name).mkdir(exist_ok=True)
        return str(self.folder / feed.name)

    def land(self, feed, *chunk_ids: int) -> str:
        source_table = pq.read_table(f"{self.source_dir}/{feed.name}.parquet")
        for chunk_id in chunk_ids:
            chunk = source_table.take(list(range(chunk_id, len(source_table), 3)))
            pq.write_table(chunk, f"{self.path(feed)}/{chunk_id}.parquet")
        return self.path(feed)

    def expected(self, query_name: str):
        return run_sql(self.source_dir, load_statement(query_name))


@pytest.fixture
def view_dir(tmp_path):
    return str(tmp_path / "view")


def test_order_does_not_backfill_phone_for_customer_added_later(
    spark, tmp_path, view_dir
):
    order_payloads = make_payloads(
        {"id": "o1", "psid": "u1", "phone": "0900000001"}, route="orders"
    )
    receiver.ingest_orders(
        spark, write_table(tmp_path, CRM_PAYLOADS, order_payloads), view_dir
    )
    with Store(spark, view_dir).batch() as batch:
        batch.append(CUSTOMERS, create_df(spark, "psid string", [("u1",)]))
    chat_payloads = make_payloads(
        make_chat_body({"message": {"text": "alo"}}), first_id=1
    )
    receiver.ingest_chat(
        spark, write_table(tmp_path, CHAT_PAYLOADS, chat_payloads), view_dir
    )
    assert collect_tuples(Store(spark, view_dir).read(CUSTOMERS), "psid", "phone") == [
        ("u1", None)
    ]


@pytest.mark.parametrize(
    ("rules", "customers"),
    [
        (ChatRules(), [("p1", "instagram"), ("u1", "facebook")]),
        (ChatRules(echo_key="recipient", event_platform=True), [("u1", "instagram")]),
    ],
)
def test_chat_rules(spark, tmp_path, view_dir, rules, customers):
    echo = {
        "sender": {"id": "p1"},
        "recipient": {"id": "u1"},
        "message": {"is_echo": True},
    }
    body = make_chat_body(
        {"message": {"referral": {"ad_id": "A"}}}, echo, platform="instagram"
    )
    chat_dir = write_table(tmp_path, CHAT_PAYLOADS, make_payloads(body))
    assert receiver.ingest_chat(spark, chat_dir, view_dir, rules=rules) == {
        "events_ingested": 2
    }
    assert (
        collect_sorted(Store(spark, view_dir).read(CUSTOMERS), "psid", "platform")
        == customers
    )


def write_chat_message(chat_dir, payload_id, sender):
    event = {"timestamp": time.time_ns() // 10**6, "message": {"mid": f"m{payload_id}"}}
    rows = make_payloads(make_chat_body(event, sender=sender), first_id=payload_id)
    pq.write_table(
        create_arrow_table(CHAT_PAYLOADS, rows), f"{chat_dir}/{payload_id}.parquet"
    )
