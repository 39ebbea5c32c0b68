"""Tests that cleanup deletes released scratch tables and never deletes other data."""

from clicktill.operators.components import connected_components
from clicktill.sources.files import Folder
from clicktill.sources.scratch import (
    release_scratch_tables,
    materialize_scratch_table,
    get_checkpoint_dir,
)
from tests.support import collect_sorted


def list_scratch_folders(spark):
    return set(Folder(spark, get_checkpoint_dir(spark)).names("scratch-*"))


def test_release_deletes_scratch_table_and_preserves_derived_table(spark):
    before = list_scratch_folders(spark)
    source = materialize_scratch_table(spark.range(3))
    derived = materialize_scratch_table(source.where("id > 0"))
    release_scratch_tables(source, source, derived.select("id"))
    assert len(list_scratch_folders(spark) - before) == 1
    assert collect_sorted(derived) == [(1,), (2,)]


def test_cleanup_never_deletes_input_files(spark, tmp_path):
    path = str(tmp_path / "scratch-given")
    spark.range(2).write.parquet(path)
    input_df = spark.read.parquet(path)
    release_scratch_tables(input_df)
    Folder(spark, path).remove_if_scratch()
    assert collect_sorted(input_df) == [(0,), (1,)]


def test_connected_components_cleans_up_intermediate_tables(spark):
    before = list_scratch_folders(spark)
    roots = connected_components(
        spark.range(8).selectExpr("id", "id + 1 AS next"), "id", "next"
    )
    assert collect_sorted(roots) == [(node, 0) for node in range(1, 9)]
    assert len(list_scratch_folders(spark) - before) == 1
