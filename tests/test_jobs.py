"""Tests for batch job outputs, reported metrics and idempotency."""

import json
from datetime import date
from decimal import Decimal

import pytest
from clicktill.cli import JOBS, main
from clicktill.plans import bootstrap, replay
from clicktill.plans.end_to_end import refresh_and_report_clv, refresh_and_report_roas
from clicktill.plans.erasure import erase_customers
from clicktill.plans.spend import upgrade_spend_table
from clicktill.queries.defaults import AS_OF
from clicktill.queries.inputs import get_source_path, read_store_table
from clicktill.schemas import (
    CHAT_PAYLOADS,
    CUSTOMERS,
    MESSAGES,
    ORDERS,
    REFERRALS,
    SPEND,
)
from clicktill.streaming.receiver import ingest_chat, ingest_history, ingest_orders
from tests.support import (
    RECEIVED_AT,
    collect_sorted,
    make_chat_body,
    create_df,
    make_payloads,
    collect_tuples,
    write_table,
)

pytestmark = pytest.mark.usefixtures("interpreted")


def read_export(export_dir, name):
    latest = max(export_dir.iterdir())
    parts = sorted((latest / name).glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def test_ingests_only_messages_received_after_erasure(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    erase_customers(
        spark, store_dir, create_df(spark, "psid string", [("u1",)]), at=RECEIVED_AT
    )
    bodies = (
        make_chat_body({"message": {"mid": mid}})
        for mid in ("until then", "afterwards")
    )
    ingest_chat(
        spark, write_table(tmp_path, CHAT_PAYLOADS, make_payloads(*bodies)), store_dir
    )
    assert collect_tuples(
        read_store_table(spark, store_dir, MESSAGES), "message_id"
    ) == [("afterwards",)]


def test_late_referral_preserves_existing_ids_and_ranks_by_arrival(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    for payload_id, ad_id in ((2, "late"), (1, "early")):
        click = {
            "timestamp": 1782012600000,
            "referral": {"ad_id": ad_id, "source": "ADS"},
        }
        rows = make_payloads(make_chat_body(click), first_id=payload_id)
        chat_dir = write_table(tmp_path / ad_id, CHAT_PAYLOADS, rows)
        replay.replay_referrals(spark, chat_dir, store_dir)
    store = bootstrap.start_store(spark, store_dir)
    assert collect_sorted(store.table("ad_referrals"), "id", "ad_id") == [
        (1, "late"),
        (2, "early"),
    ]
    assert collect_tuples(store.table("last_touch"), "ad_id") == [("late",)]


def test_spend_schema_upgrade_is_idempotent(spark, tmp_path):
    day = date(2026, 1, 5)
    legacy_schema = "ad_id string, date date, spend decimal(14,0), impressions bigint"
    create_df(spark, legacy_schema, [("A", day, Decimal(7), None)]).write.parquet(
        get_source_path(tmp_path, SPEND)
    )
    assert upgrade_spend_table(spark, str(tmp_path), AS_OF)
    assert not upgrade_spend_table(spark, str(tmp_path))
    assert collect_tuples(read_store_table(spark, str(tmp_path), SPEND)) == [
        ("A", day, 7, *[None] * 5, AS_OF)
    ]


def test_named_views_reflect_writes_from_another_session(spark, tmp_path):
    store = bootstrap.start_store(spark, str(tmp_path / "store"))
    query = "WITH touched AS (SELECT * FROM LAST_TOUCH) SELECT psid, ad_id, '{}' FROM touched"
    assert store.sql(query).isEmpty()
    write_table(
        tmp_path, REFERRALS, [{"id": 1, "psid": "u1", "ad_id": "A", "source": "ADS"}]
    )
    for _ in range(2):
        bootstrap.import_tables(spark.newSession(), str(tmp_path), store.folder.uri)
    assert collect_tuples(store.sql(query)) == [("u1", "A", "{}")]
    assert store.table("ad_referrals").count() == 1


def test_clv_export_sorts_ads_by_clv_descending(spark, tmp_path):
    write_table(tmp_path, CUSTOMERS, [{"psid": "u1", "phone": "01"}])
    write_table(
        tmp_path, REFERRALS, [{"id": 1, "psid": "u1", "ad_id": "A", "source": "ADS"}]
    )
    orders = [("o1", "01", 100), ("o2", "01", 50), ("o3", "02", 200), ("o4", "03", 1)]
    write_table(
        tmp_path,
        ORDERS,
        [
            (order_id, phone, None, Decimal(revenue))
            for order_id, phone, revenue in orders
        ],
    )
    main(
        [
            "report-clv",
            "--store-dir",
            str(tmp_path),
            "--export-dir",
            str(tmp_path / "out"),
        ]
    )
    assert read_export(tmp_path / "out", "by_ad") == [
        {
            "first_ad": "(organic/unknown)",
            "customers": 2,
            "clv": 201,
            "avg_clv": 101,
            "orders": 2,
        },
        {"first_ad": "A", "customers": 1, "clv": 150, "avg_clv": 150, "orders": 2},
    ]


@pytest.mark.parametrize("job", JOBS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "-dir" in capsys.readouterr().out
