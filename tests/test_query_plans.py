"""Tests that physical plans use the pushdown, pruning and join strategies large tables need."""

import re
from datetime import date

import pytest

from clicktill import Store
from clicktill.operators.threads import pending_psids
from clicktill.plans.bootstrap import import_tables
from clicktill.plans.maintenance import repair_conversation_ids
from clicktill.queries.catalog import QUERIES
from clicktill.schemas import MESSAGES, ORDERS, SPEND
from tests.support import collect_sorted, create_df, jobs_run, get_query_plan


def test_pushes_down_period_filters_and_prunes_text_columns(spark, samples):
    plan = get_query_plan(
        QUERIES["cost_per_acquisition"](spark, str(samples / "sf0.001"))
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    for predicate in (
        "LessThan(sent_at",
        "LessThan(ordered_at",
        "LessThanOrEqual(date",
        "source,ADS",
    ):
        assert predicate in pushed_filters
    assert not re.search("ReadSchema: .*(body|products)", plan)


@pytest.fixture(scope="module")
def partitioned(spark, samples, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    import_tables(spark, str(samples / "sf0.001"), store_dir)
    return Store(spark, store_dir).reader()


@pytest.mark.parametrize("table", [MESSAGES, ORDERS], ids=lambda table: table.name)
def test_key_lookup_prunes_partitions_and_avoids_shuffle(
    partitioned, all_keys_hot, table
):
    incoming = create_df(
        partitioned.spark, table, [partitioned.read(table).select(*table.key).first()]
    )
    matched = partitioned.matching(table, incoming)
    assert "hashpartitioning" not in get_query_plan(matched)
    assert (
        matched.count()
        == len(matched.inputFiles())
        == 1
        < len(partitioned.folders(table))
    )


@pytest.mark.parametrize("at_most", [5, 1000], ids=["broadcast", "shuffled"])
def test_unseen_scans_once_and_keeps_null_and_duplicate_keys(
    partitioned, all_keys_hot, at_most
):
    spark = partitioned.spark
    existing_id = partitioned.read(MESSAGES).first().message_id
    incoming = create_df(
        spark, "message_id string", zip([existing_id, existing_id, "new", "new", None])
    )
    with jobs_run(spark) as eager_jobs:
        unmatched = partitioned.unseen(MESSAGES, incoming, at_most)
    assert not eager_jobs
    assert get_query_plan(unmatched, "simple").count("FileScan") == 1
    assert collect_sorted(unmatched) == [("new",), ("new",), (None,)]
    assert partitioned.unseen(MESSAGES, incoming.limit(0), 0).isEmpty()


def test_spend_refresh_scans_only_incoming_date_range(spark, partitioned):
    incoming = create_df(
        spark, SPEND, [("A", date(2026, 6, 20)), ("A", date(2026, 6, 21))]
    )
    matched = partitioned.matching(SPEND, incoming)
    assert (
        "GreaterThanOrEqual(date,2026-06-20), LessThan(date,2026-06-22)"
        in get_query_plan(matched)
    )
    assert len(matched.inputFiles()) == 1
