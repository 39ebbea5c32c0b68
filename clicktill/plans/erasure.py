"""Process customers' requests to erase their chat data."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.operators.erasure import with_erased_at
from clicktill.operators.frames import union_by_name
from clicktill.operators.skew import lookup_join
from clicktill.schemas import (
    CUSTOMERS,
    ERASURES,
    MESSAGES,
    ORDER_PHONES,
    ORDERS,
    QUARANTINE,
    REFERRALS,
    THREADS,
    Table,
)
from clicktill.session import run_concurrently
from clicktill.sources.scratch import materialize_scratch_table
from clicktill.sources.store import Batch, Store

_PII_TABLES = (CUSTOMERS, THREADS, MESSAGES, REFERRALS, ORDERS)
_AUXILIARY_TABLES = (ORDER_PHONES, QUARANTINE)


def erase_customers(
    spark: SparkSession, store_dir: str, requests: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Delete all rows for the requested psids, except orders, whose psid and phone are nulled.

    Other customers who share a phone are not erased, and revenue totals do not change. The psids
    are recorded with timestamp ``at`` (default: now), and later loads drop any of their data
    received up to that time. Rewritten partitions are verified before commit, so afterwards no live
    file contains the data and :meth:`clicktill.Store.unused_paths` lists the files that still do.

    Returns ``rows_before``, ``rows_affected`` and ``rows_after`` for each of the five PII tables.
    """
    erased_at = F.lit(at or datetime.now(UTC)).alias("erased_at")
    requested = materialize_scratch_table(
        requests.select("psid").dropna().distinct().select("psid", erased_at)
    )
    with Store(spark, store_dir).batch() as batch:
        erasures_by_psid = union_by_name(batch.read(ERASURES), requested).groupBy(
            "psid"
        )
        batch.replace(
            ERASURES, erasures_by_psid.agg(F.max("erased_at").alias("erased_at"))
        )
        tables = *_PII_TABLES, *filter(batch.has_table, _AUXILIARY_TABLES)
        reports = run_concurrently(
            spark, [partial(_erase_from_table, batch, t, requested) for t in tables]
        )
    return union_by_name(*reports[: len(_PII_TABLES)])


def _erase_from_table(batch: Batch, table: Table, requested: DataFrame) -> DataFrame:
    def mark_for_erasure(df: DataFrame) -> DataFrame:
        if table is QUARANTINE:
            return with_erased_at(df, "item_id", "raw", requested)
        return lookup_join(df, requested, "psid", "left")

    by_partition = mark_for_erasure(batch.read(table)).groupBy(
        batch.partition_of(table)
    )
    partition_counts = by_partition.agg(F.count("*"), F.count("erased_at")).collect()
    rows_before, rows_affected = (
        sum(row[col_idx] for row in partition_counts) for col_idx in (1, 2)
    )
    if affected_partitions := {
        partition for partition, _, match_count in partition_counts if match_count
    }:
        df, is_unaffected = (
            mark_for_erasure(batch.read(table, affected_partitions)),
            F.col("erased_at").isNull(),
        )
        if table is ORDERS:
            redacted_columns = {
                name: F.when(is_unaffected, F.col(name)) for name in ("psid", "phone")
            }
            df = df.withColumns(redacted_columns)
        rewritten = batch.rewrite(
            table,
            df if table is ORDERS else df.where(is_unaffected),
            affected_partitions,
        )
        if not mark_for_erasure(rewritten).where(~is_unaffected).isEmpty():
            raise RuntimeError(
                f"requested psids remain in {table.name}; nothing was changed"
            )
    return batch.spark.range(1).select(
        F.lit(table.name).alias("table_name"),
        F.lit(rows_before).cast("bigint").alias("rows_before"),
        F.lit(rows_affected).cast("bigint").alias("rows_affected"),
        F.lit(batch.read(table).count()).cast("bigint").alias("rows_after"),
    )
