"""Checkpoints and scratch tables for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clicktill.sources.files import Folder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may fall back to a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under :func:`get_checkpoint_dir`."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the DataFrame's lineage with an eager, reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def materialize_scratch_table(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. The files are deleted on application exit.

    Slower than :func:`truncate_lineage`, but gives Spark accurate size statistics for choosing a
    join strategy, whereas a checkpoint inherits an estimate that grows with every upstream join.
    """
    spark = rows.sparkSession
    scratch_dir = Folder(spark, get_checkpoint_dir(spark)).new_scratch()
    rows.write.parquet(f"{scratch_dir}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _scratch_folders[table] = scratch_dir
    return table


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize_scratch_table`.

    Released tables must not be read again. Other DataFrames are ignored.
    """
    for table in tables:
        if scratch_dir := _scratch_folders.pop(table, None):
            Folder(table.sparkSession, scratch_dir).remove_if_scratch()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
