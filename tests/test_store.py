"""Tests that batches commit atomically, rewrite only changed partitions and preserve existing files."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from clicktill import Store
from clicktill.plans.maintenance import compact_store
from clicktill.schemas import CUSTOMERS, ORDERS
from clicktill.sources.scratch import new_scratch_path
from clicktill.sources.store import PARTITION_DAYS_SETTING
from tests.support import collect_sorted, create_df, settings, utc, write_table


def create_customers_df(spark, **names_by_psid):
    return create_df(spark, "psid string, name string", names_by_psid.items())


def read_customer_names(source):
    return collect_sorted(source.read(CUSTOMERS), "psid", "name")


@pytest.fixture
def store(spark, tmp_path):
    write_table(tmp_path / "a store", CUSTOMERS, [{"psid": "a", "name": "old"}])
    return Store(spark, str(tmp_path / "a store"))


def test_reads_plain_parquet_and_treats_missing_tables_as_empty(store):
    assert read_customer_names(store) == [("a", "old")]
    assert store.read(ORDERS).dtypes == list(ORDERS.columns.items())
    assert store.read(ORDERS).isEmpty()


def test_missing_store_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no store at"):
        Store(spark, str(tmp_path / "typo")).tables()


def create_customers_by_join_date(spark, **days):
    rows = [
        {"psid": psid, "created_at": day and utc(day)} for psid, day in days.items()
    ]
    return create_df(spark, CUSTOMERS, rows)


def test_updates_are_last_write_wins_with_snapshot_isolation(spark, store):
    snapshot = store.reader()
    with store.batch() as batch:
        batch.append(CUSTOMERS, create_customers_df(spark, b="new"))
        replaced = batch.update(
            CUSTOMERS, create_customers_df(spark, a="first", b="changed")
        ).replaced
        assert collect_sorted(replaced, "psid", "name") == [("a", "old"), ("b", "new")]
        assert read_customer_names(batch) == [("a", "first"), ("b", "changed")]
        assert read_customer_names(store) == [("a", "old")]
    with store.batch() as batch:
        batch.update(CUSTOMERS, create_customers_df(spark, a=None))
    assert read_customer_names(store) == [("a", None), ("b", "changed")]
    assert read_customer_names(snapshot) == [("a", "old")]


def test_failed_write_leaves_tables_unchanged(spark, store):
    failing_df = spark.range(1).selectExpr("raise_error('disk full') AS order_id")
    with pytest.raises(Exception, match="disk full"), store.batch() as batch:
        batch.append(CUSTOMERS, create_customers_df(spark, b="new"))
        batch.append(ORDERS, failing_df)
    assert read_customer_names(store) == [("a", "old")]


def test_rewrites_only_changed_partitions(spark, tmp_path, either_path):
    store = Store(spark, str(tmp_path))
    days = {
        "a": "2026-01-01",
        "b": "2026-01-02",
        "c": "2026-01-03",
        "d": None,
        "e": "0001-01-01",
    }
    with settings(spark, {PARTITION_DAYS_SETTING: "1"}), store.batch() as batch:
        batch.append(CUSTOMERS, create_customers_by_join_date(spark, **days))
    before = store.reader().marker.folders[CUSTOMERS.name]
    changes = {
        "a": "2026-01-02",
        "d": "2026-01-04",
        **{f"new{n}": None for n in range(30)},
    }
    with store.batch() as batch:
        batch.update(CUSTOMERS, create_customers_by_join_date(spark, **changes))
    after = store.reader().marker.folders[CUSTOMERS.name]

    assert collect_sorted(store.read(CUSTOMERS)) == collect_sorted(
        create_customers_by_join_date(spark, **days | changes)
    )
    assert sorted(after) == ["2026-01-02", "2026-01-03", "2026-01-04", "undated"]
    assert after["2026-01-03"] == before["2026-01-03"]
    assert after["2026-01-02"][:1] == before["2026-01-02"]


def test_concurrent_write_fails_without_overwriting_earlier_commit(spark, store):
    with pytest.raises(
        FileExistsError, match="one writing process"
    ), store.batch() as slow_batch:
        slow_batch.update(CUSTOMERS, create_customers_df(spark, a="slow"))
        with store.batch() as fast_batch:
            fast_batch.update(CUSTOMERS, create_customers_df(spark, a="quick"))
    assert read_customer_names(store) == [("a", "quick")]


def test_cloned_store_is_updated_independently_of_source(spark, store, tmp_path):
    with store.batch() as batch:
        batch.update(CUSTOMERS, create_customers_df(spark, a="source"))
    clone = Store(spark, str(tmp_path / "other")).start_from(store)
    with clone.batch() as batch:
        batch.update(CUSTOMERS, create_customers_df(spark, a="own"))
    assert read_customer_names(clone.start_from(store)) == [("a", "own")]
    assert read_customer_names(store) == [("a", "source")]


def test_compaction_leaves_one_folder_per_partition_and_old_paths_unused(
    spark, store, tmp_path
):
    for psid in "bcd":
        with store.batch() as batch:
            batch.append(CUSTOMERS, create_customers_df(spark, **{psid: "new"}))
    compact_store(spark, store.folder.uri)
    assert len(store.reader().folders(CUSTOMERS)) == 1

    unused = {Path(path.removeprefix("file:")) for path in store.unused_paths()}
    assert (
        len(unused) == 4 and tmp_path / "a store" / "chat_customers.parquet" in unused
    )
    shutil.copytree(
        tmp_path / "a store",
        tmp_path / "purged",
        ignore=lambda folder, names: [
            name for name in names if Path(folder, name) in unused
        ],
    )
    expected = [("a", "old"), ("b", "new"), ("c", "new"), ("d", "new")]
    assert read_customer_names(Store(spark, str(tmp_path / "purged"))) == expected


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "export")
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_scratch_path(mock_spark, "export").startswith("hdfs:///shared/export-")
